"""The current shipment items stored by order month, refreshed load by load.

A load replaces only the months whose items it adds, changes or moves; the files of all
other months stay as they are. Spark overwrites those months' partitions. Their new
contents are first written beside the table, as a load of their own, so a run that stops
while partitions are being replaced is finished by the next one and loses nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightlens.functions.dates import order_month
from freightlens.functions.measures import exact_sum, half_up_round
from freightlens.operators.joins import written_once
from freightlens.operators.versions import LATEST_ITEM_VERSIONS_SQL, latest_item_versions
from freightlens.plans.workspace import remove_own
from freightlens.sources.tables import SHIPMENT_FIELDS, struct_of
from freightlens.streaming.upserts import folder_ids

MONTH = "month"
# Month of the items whose order date does not parse.
UNKNOWN = "unknown"

STORE_SCHEMA = struct_of((*SHIPMENT_FIELDS, (MONTH, T.StringType())))

# Folders of the store: the table, the loads' new contents, and which loads are in the table.
TABLE, LOADS, DONE, LOAD_ID = "items", "loads", "done", "load"


def read_stored(spark: SparkSession, store: str) -> DataFrame:
    """The stored items with their ``month``. A month that lost its last item holds one row without an item."""
    return spark.read.schema(STORE_SCHEMA).parquet(f"{store}/{TABLE}").where("order_item_id is not null")


def _replace_months(spark: SparkSession, store: str, load: int) -> None:
    """Put a load's months into the table and note that it is done. Doing it twice changes nothing."""
    contents = spark.read.schema(STORE_SCHEMA).parquet(f"{store}/{LOADS}/{LOAD_ID}={load}")
    # A large month is written by several tasks, small ones by one each.
    rows = contents.hint("rebalance", MONTH)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(f"{store}/{TABLE}")
    spark.range(1).write.mode("overwrite").parquet(f"{store}/{DONE}/{LOAD_ID}={load}")


def refresh(spark: SparkSession, rows: DataFrame, store: str) -> list[str]:
    """Bring the exported ``rows`` into the store; returns the months it rewrote, in order.

    An item is added if it is new, and replaced if its ``extract_ts`` is greater than the
    stored one. The same load again changes nothing and rewrites no month. One refresh of
    a store may run at a time.
    """
    written, done = (set(folder_ids(spark, f"{store}/{kind}", LOAD_ID)) for kind in (LOADS, DONE))
    for load in sorted(written - done):
        _replace_months(spark, store, load)
    loads = written | done
    new = latest_item_versions(rows).withColumn(MONTH, F.coalesce(order_month("order_date_raw"), F.lit(UNKNOWN)))
    if not loads:
        changes, left = new, None
        months = []
    else:
        stored = read_stored(spark, store)
        before = stored.select("order_item_id", F.col("extract_ts").alias("_stored_ts"), F.col(MONTH).alias("_stored_month"))
        changes = new.join(before, "order_item_id", "left").where("_stored_ts is null or extract_ts > _stored_ts")
        changes = written_once(changes, "changed_items")
        # Calendar months are few, and naming them lets Spark read no others.
        touched = changes.select(F.explode(F.array(MONTH, "_stored_month")).alias(MONTH)).where(f"{MONTH} is not null").distinct()
        months = sorted(r[0] for r in touched.collect())
        left = stored.where(F.col(MONTH).isin(months)).join(changes.select("order_item_id"), "order_item_id", "left_anti")
        if not months:
            return []
    contents = changes.select(*STORE_SCHEMA.names)
    if left is not None:
        # Overwriting leaves out partitions without rows, so each month gets a row without an item.
        holders = spark.createDataFrame([(m,) for m in months], f"{MONTH} string")
        contents = contents.unionByName(left.select(*STORE_SCHEMA.names)).unionByName(holders, allowMissingColumns=True)
    load = max(loads, default=-1) + 1
    contents.write.mode("overwrite").parquet(f"{store}/{LOADS}/{LOAD_ID}={load}")
    _replace_months(spark, store, load)
    remove_own(spark, f"{store}/{LOADS}/{LOAD_ID}={load}")
    return months or sorted(r[0] for r in read_stored(spark, store).select(MONTH).distinct().collect())


def month_report(spark: SparkSession, store: str, rewritten: list[str]) -> DataFrame:
    """Per stored month: its items, their sales, and whether it is among the ``rewritten``."""
    by_month = read_stored(spark, store).groupBy(MONTH).agg(F.count(F.lit(1)).alias("item_count"), exact_sum("sales").alias("_sales"))
    return by_month.select(MONTH, "item_count", half_up_round("_sales").alias("total_sales"), F.col(MONTH).isin(rewritten).alias("rewritten"))


def _refreshed_months_sql() -> str:
    from freightlens.functions.sql_text import parse_raw_date_sql, sum_half_up

    month = f"coalesce(strftime({parse_raw_date_sql('order_date_raw')}, '%Y-%m'), '{UNKNOWN}')"
    versions = LATEST_ITEM_VERSIONS_SQL.replace("FROM shipment_lines", "FROM shipment_lines WHERE extract_ts < TIMESTAMP '2018-01-01'")
    return f"""
WITH before AS (SELECT *, {month} AS month FROM ({versions})),
after AS (SELECT *, {month} AS month FROM ({LATEST_ITEM_VERSIONS_SQL})),
moved AS (
  SELECT b.month AS old, a.month AS new FROM after a LEFT JOIN before b ON a.order_item_id = b.order_item_id
  WHERE b.extract_ts IS NULL OR a.extract_ts > b.extract_ts
)
SELECT month, count(*) AS item_count, {sum_half_up("sales")} AS total_sales,
       month IN (SELECT old FROM moved WHERE old IS NOT NULL UNION SELECT new FROM moved) AS rewritten
FROM after GROUP BY month
"""


# DuckDB SQL over the raw tables: the stored months after a load up to 2018 and one of the rest.
REFRESH_CHANGED_MONTHS_SQL = _refreshed_months_sql()
