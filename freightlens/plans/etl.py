"""Curated shipment, warehouse and tracking tables, and the job that publishes them.

The full tables carry parsed times; the compact ones leave times (and coordinates)
out. A compact table is not a projection of the full one: rows are dropped for nulls
in each table's own columns, so the compact tables can hold more rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightlens.functions.dates import with_timestamps
from freightlens.functions.labels import delay_days, delay_label, tracking_status
from freightlens.operators.reports import warehouse_table
from freightlens.operators.rows import complete_rows
from freightlens.sources.tables import read_table, write_table

# Columns of the full curated shipment table, before its two derived columns.
SHIPMENT_TABLE_COLUMNS = (
    "order_id",
    "customer_id",
    "shipping_mode",
    "delivery_status",
    "late_risk",
    "real_days",
    "scheduled_days",
    "sales",
    "order_region",
    "order_country",
    "order_city",
    "order_ts",
    "ship_ts",
)
SHIPMENT_TABLE_COMPACT_COLUMNS = SHIPMENT_TABLE_COLUMNS[:-2]

# Columns of the full curated tracking table, before its status.
TRACKING_TABLE_COLUMNS = (
    "order_id",
    "latitude",
    "longitude",
    "order_region",
    "order_country",
    "order_city",
    "shipping_mode",
    "delivery_status",
    "late_risk",
    "order_ts",
    "ship_ts",
)
TRACKING_TABLE_COMPACT_COLUMNS = (
    "order_id",
    "order_region",
    "order_country",
    "order_city",
    "shipping_mode",
    "delivery_status",
    "real_days",
    "scheduled_days",
    "late_risk",
)

TABLE_NAMES = ("shipments", "warehouse", "tracking")


def shipment_table(s: DataFrame, compact: bool = False) -> DataFrame:
    """Complete shipment rows with a delay label (and, unless compact, times and delay days).

    An unparsable raw date counts as missing in the full table; the compact table
    never looks at dates.
    """
    if compact:
        rows = complete_rows(s, SHIPMENT_TABLE_COMPACT_COLUMNS)
        return rows.withColumn("delay_status", delay_label())
    rows = complete_rows(with_timestamps(s), SHIPMENT_TABLE_COLUMNS)
    return rows.withColumns({"delay_flag": delay_label(), "delay_days": delay_days()})


def tracking_table(s: DataFrame, compact: bool = False) -> DataFrame:
    """Complete location and movement rows with a tracking status."""
    if compact:
        rows = complete_rows(s, TRACKING_TABLE_COMPACT_COLUMNS)
    else:
        rows = complete_rows(with_timestamps(s), TRACKING_TABLE_COLUMNS)
    return rows.withColumn("tracking_status", tracking_status())


def curated_tables(s: DataFrame, compact: bool = False) -> dict[str, DataFrame]:
    """The three curated tables, by name."""
    return {
        "shipments": shipment_table(s, compact),
        "warehouse": warehouse_table(s, compact),
        "tracking": tracking_table(s, compact),
    }


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table to ``out_dir/<name>``, replacing earlier output; count them back.

    Each write is its own committed job, so a failed run can leave old and new tables
    side by side; rerunning replaces every table and repairs that. The counts come
    from reading the written tables, which Parquet answers from file footers.
    """
    base = out_dir.rstrip("/")
    for name, df in tables.items():
        write_table(df, f"{base}/{name}")
    counts = [
        read_table(spark, f"{base}/{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in tables
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def run_etl(spark: SparkSession, s: DataFrame, out_dir: str, compact: bool = False) -> DataFrame:
    """Build, write and count the curated shipment, warehouse and tracking tables."""
    return publish_tables(spark, curated_tables(s, compact), out_dir)


ROW_COUNT_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())]
)


def _complete_sql(columns: tuple[str, ...], doubles: tuple[str, ...]) -> str:
    """DuckDB condition: none of ``columns`` is null, and no double among them is NaN."""
    conds = [f"{c} IS NOT NULL" for c in columns] + [f"NOT isnan({c})" for c in doubles if c in columns]
    return " AND ".join(conds)


def _curated_sql() -> dict[str, str]:
    from freightlens.functions.sql_text import parse_raw_date_sql

    dated = (
        f"SELECT *, {parse_raw_date_sql('order_date_raw')} AS order_ts, "
        f"{parse_raw_date_sql('ship_date_raw')} AS ship_ts FROM shipment_lines"
    )
    doubles = ("sales", "latitude", "longitude")
    delay = "CASE WHEN late_risk = 1 THEN 'delayed' ELSE 'not_delayed' END"
    track = (
        "CASE WHEN delivery_status = 'Late delivery' THEN 'delayed' "
        "WHEN delivery_status = 'Shipping canceled' THEN 'cancelled' ELSE 'moving_or_completed' END"
    )
    return {
        "shipments": (
            f"SELECT {', '.join(SHIPMENT_TABLE_COLUMNS)}, {delay} AS delay_flag, "
            f"real_days - scheduled_days AS delay_days FROM ({dated}) "
            f"WHERE {_complete_sql(SHIPMENT_TABLE_COLUMNS, doubles)}"
        ),
        "shipments_compact": (
            f"SELECT {', '.join(SHIPMENT_TABLE_COMPACT_COLUMNS)}, {delay} AS delay_status FROM shipment_lines "
            f"WHERE {_complete_sql(SHIPMENT_TABLE_COMPACT_COLUMNS, doubles)}"
        ),
        "tracking": (
            f"SELECT {', '.join(TRACKING_TABLE_COLUMNS)}, {track} AS tracking_status FROM ({dated}) "
            f"WHERE {_complete_sql(TRACKING_TABLE_COLUMNS, doubles)}"
        ),
        "tracking_compact": (
            f"SELECT {', '.join(TRACKING_TABLE_COMPACT_COLUMNS)}, {track} AS tracking_status FROM shipment_lines "
            f"WHERE {_complete_sql(TRACKING_TABLE_COMPACT_COLUMNS, doubles)}"
        ),
    }


_CURATED = _curated_sql()

# DuckDB SQL over the raw tables for the curated tables and the ETL jobs.
CURATED_SHIPMENTS_SQL = _CURATED["shipments"]
CURATED_SHIPMENTS_COMPACT_SQL = _CURATED["shipments_compact"]
TRACKING_TABLE_SQL = _CURATED["tracking"]
TRACKING_TABLE_COMPACT_SQL = _CURATED["tracking_compact"]

CURATED_ETL_JOB_SQL = f"""
SELECT 'shipments' AS table_name, count(*) AS row_count FROM ({CURATED_SHIPMENTS_SQL})
UNION ALL SELECT 'warehouse', count(DISTINCT department) + max(CASE WHEN department IS NULL THEN 1 ELSE 0 END)
  FROM shipment_lines
UNION ALL SELECT 'tracking', count(*) FROM ({TRACKING_TABLE_SQL})
"""

APP_REPORT_ETL_JOB_SQL = f"""
SELECT 'shipments' AS table_name, count(*) AS row_count FROM ({CURATED_SHIPMENTS_COMPACT_SQL})
UNION ALL SELECT 'warehouse', count(DISTINCT department) + max(CASE WHEN department IS NULL THEN 1 ELSE 0 END)
  FROM shipment_lines
UNION ALL SELECT 'tracking', count(*) FROM ({TRACKING_TABLE_COMPACT_SQL})
"""
