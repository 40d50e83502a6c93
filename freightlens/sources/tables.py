"""Typed readers and writers for the shipment, fuel, change-feed and extract tables.

Every reader takes a path and applies a declared schema, so Parquet binds columns by
name and no inference pass reads the data twice. Column pruning and filters still
reach the Parquet scan, because a reader returns a plain lazy scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of the shipment table, in table order, with their types.
SHIPMENT_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("order_item_id", T.LongType()),
    ("order_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("order_date_raw", T.StringType()),
    ("ship_date_raw", T.StringType()),
    ("shipping_mode", T.StringType()),
    ("delivery_status", T.StringType()),
    ("late_risk", T.IntegerType()),
    ("real_days", T.IntegerType()),
    ("scheduled_days", T.IntegerType()),
    ("product_price", T.DoubleType()),
    ("quantity", T.IntegerType()),
    ("discount", T.DoubleType()),
    ("sales", T.DoubleType()),
    ("benefit", T.DoubleType()),
    ("profit_ratio", T.DoubleType()),
    ("department", T.StringType()),
    ("category", T.StringType()),
    ("product_name", T.StringType()),
    ("market", T.StringType()),
    ("order_type", T.StringType()),
    ("customer_segment", T.StringType()),
    ("order_region", T.StringType()),
    ("order_country", T.StringType()),
    ("order_city", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("extract_ts", T.TimestampNTZType()),
)

# Columns of the fuel ratings table, in table order, with their types.
FUEL_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("model_year", T.IntegerType()),
    ("make", T.StringType()),
    ("model", T.StringType()),
    ("vehicle_class", T.StringType()),
    ("engine_size", T.DoubleType()),
    ("cylinders", T.IntegerType()),
    ("transmission", T.StringType()),
    ("fuel_type", T.StringType()),
    ("fuel_city", T.DoubleType()),
    ("fuel_hwy", T.DoubleType()),
    ("fuel_comb", T.DoubleType()),
    ("mpg", T.IntegerType()),
    ("co2", T.IntegerType()),
)

# Columns of the shipment status change feed.
STATUS_UPDATE_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("change_seq", T.LongType()),
    ("order_item_id", T.LongType()),
    ("change_type", T.StringType()),
    ("delivery_status", T.StringType()),
    ("late_risk", T.IntegerType()),
    ("real_days", T.IntegerType()),
    ("ship_date_raw", T.StringType()),
    ("updated_at", T.TimestampNTZType()),
)

# Columns of the raw extract files, one row per text line.
EXTRACT_LINE_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("file_name", T.StringType()),
    ("line_no", T.IntegerType()),
    ("line", T.BinaryType()),
)


def struct_of(fields: Iterable[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SHIPMENT_SCHEMA = struct_of(SHIPMENT_FIELDS)
FUEL_SCHEMA = struct_of(FUEL_FIELDS)
STATUS_UPDATE_SCHEMA = struct_of(STATUS_UPDATE_FIELDS)
EXTRACT_LINE_SCHEMA = struct_of(EXTRACT_LINE_FIELDS)


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns that its schema declares."""


def table_path(folder: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet under a declared schema, checking that each column exists.

    The file schema is consulted (footer metadata only) so that a missing column
    raises by name instead of silently reading as null. Every read is checked,
    since a table may change between two of them.
    """
    found = {f.name for f in spark.read.parquet(path).schema.fields}
    missing = [f.name for f in schema.fields if f.name not in found]
    if missing:
        raise MissingColumnsError(f"{path} lacks columns: {', '.join(missing)}")
    return spark.read.schema(schema).parquet(path)


def read_shipments(spark: SparkSession, path: str) -> DataFrame:
    """The shipment table (one row per exported order item), typed."""
    return read_typed(spark, path, SHIPMENT_SCHEMA)


def read_fuel(spark: SparkSession, path: str) -> DataFrame:
    """The fuel ratings table (one row per rated vehicle variant), typed."""
    return read_typed(spark, path, FUEL_SCHEMA)


def read_status_updates(spark: SparkSession, path: str) -> DataFrame:
    """The shipment status change feed, typed."""
    return read_typed(spark, path, STATUS_UPDATE_SCHEMA)


def read_extract_lines(spark: SparkSession, path: str) -> DataFrame:
    """The raw CSV extract lines, typed."""
    return read_typed(spark, path, EXTRACT_LINE_SCHEMA)


def read_table(spark: SparkSession, path: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Read a curated Parquet table back, whole or projected to ``columns``."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns is not None else df


def write_table(df: DataFrame, path: str, partition_by: Iterable[str] | None = None) -> None:
    """Write a table as Parquet, replacing any earlier output at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Make tables available to ``spark.sql`` under the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count and column count of each named table, one row per table.

    Each count is one aggregate over a column-pruned scan (Parquet answers it
    from footers); the per-table rows are combined with ``unionByName``.
    """
    rows = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.col("row_count"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
        )
        for name, df in tables.items()
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def working_set(df: DataFrame, columns: Iterable[str], partitions: int | None = None) -> DataFrame:
    """Project, optionally rebalance, and persist a table for repeated use.

    Rows are unchanged. The caller releases it with ``unpersist()``. Storage is
    memory-and-disk, so an evicted or lost block is recomputed from lineage.
    """
    from pyspark import StorageLevel

    out = df.select(*columns)
    if partitions is not None:
        out = out.repartition(partitions)
    return out.persist(StorageLevel.MEMORY_AND_DISK)


# DuckDB SQL over the raw tables: row and column counts of both inputs.
TABLE_PROFILE_SQL = """
SELECT 'shipment_lines' AS table_name, count(*) AS row_count, 28 AS column_count FROM shipment_lines
UNION ALL
SELECT 'fuel_ratings', count(*), 13 FROM fuel_ratings
"""
