"""Continuously maintained delivery-status counts and monthly trend.

Both are stateful streaming aggregations: Spark keeps one running row per group in
the state store under the checkpoint folder, so counts survive stops and restarts
and a restarted query never counts a row twice. Each micro-batch emits the complete
(small) result, written as that batch's snapshot; readers take the newest snapshot.
No watermark is set: a row exported long after its order still updates its month,
and the state is bounded by the number of statuses and calendar months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions.dates import parse_raw_date
from freightlens.functions.measures import count_true, exact_sum, half_up_round, late_flag_set
from freightlens.operators.reports import MONTHLY_TREND_SQL
from freightlens.streaming.source import BATCH_COLUMN, run_until_caught_up, write_batch


def delivery_counts_state(rows: DataFrame) -> DataFrame:
    """Running per-status rows, late rows and exact sales of a shipment stream."""
    return rows.groupBy("delivery_status").agg(
        F.count(F.lit(1)).alias("order_count"),
        count_true(late_flag_set()).alias("late_count"),
        exact_sum("sales").alias("sales_sum"),
    )


def monthly_trend_state(rows: DataFrame) -> DataFrame:
    """Running per-order-month rows, late rows and exact sales of a shipment stream."""
    dated = rows.select(
        F.date_format(parse_raw_date("order_date_raw"), "yyyy-MM").alias("month"), "late_risk", "sales"
    ).where(F.col("month").isNotNull())
    return dated.groupBy("month").agg(
        F.count(F.lit(1)).alias("shipment_count"),
        count_true(late_flag_set()).alias("late_count"),
        exact_sum("sales").alias("sales_sum"),
    )


def maintain_snapshots(state: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Run a streaming aggregation, writing its complete result per micro-batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, batch_id)

    return run_until_caught_up(state, handle, checkpoint, output_mode="complete", available_now=available_now)


def latest_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest complete snapshot written by :func:`maintain_snapshots`."""
    snaps = spark.read.parquet(out_dir)
    newest = snaps.agg(F.max(BATCH_COLUMN).alias("_newest"))
    return snaps.join(F.broadcast(newest), F.col(BATCH_COLUMN) == F.col("_newest")).drop(BATCH_COLUMN, "_newest")


def delivery_counts_result(snapshot: DataFrame) -> DataFrame:
    """Final per-status counts, with sales rounded half up to 2 places."""
    return snapshot.select(
        "delivery_status", "order_count", "late_count", half_up_round(F.col("sales_sum")).alias("total_sales")
    )


def monthly_trend_result(snapshot: DataFrame) -> DataFrame:
    """Final per-month trend, oldest first, with sales rounded half up."""
    return snapshot.select(
        "month", "shipment_count", "late_count", half_up_round(F.col("sales_sum")).alias("total_sales")
    ).orderBy("month")


def _delivery_counts_sql() -> str:
    from freightlens.functions.sql_text import LATE, sum_half_up

    return (
        f"SELECT delivery_status, count(*) AS order_count, {LATE} AS late_count, "
        f"{sum_half_up('sales')} AS total_sales FROM shipment_lines GROUP BY delivery_status"
    )


# DuckDB SQL over the raw tables for the final results once all input is in.
STREAM_DELIVERY_COUNTS_SQL = _delivery_counts_sql()
STREAM_MONTHLY_TREND_SQL = MONTHLY_TREND_SQL
