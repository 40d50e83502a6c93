"""Approximate distinct counts and percentiles per group.

Both use mergeable sketches (HyperLogLog++ and Greenwald-Khanna summaries) that Spark
aggregates map-side, so a group's values are never gathered in one place; the
shuffle carries one fixed-size sketch per group and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard error of the distinct-count sketch: 1% keeps every group within
# a few percent of the exact count, at about 12 KB of registers per group.
DISTINCT_RSD = 0.01

# Rank accuracy of the percentile sketch: the returned value's rank is within n/10000
# of the exact rank.
PERCENTILE_ACCURACY = 10_000


def approx_customers_by_region(s: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null customers per order region (0 when all are null)."""
    return s.groupBy("order_region").agg(
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers")
    )


def approx_sales_percentiles_by_department(s: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of line sales per department.

    Departments without any non-null sales are absent. Both percentiles come from
    one sketch, and each is a value that occurs in the group.
    """
    q = F.percentile_approx("sales", [0.5, 0.9], accuracy)
    return (
        s.where(F.col("sales").isNotNull() & ~F.isnan("sales"))
        .groupBy("department")
        .agg(q.alias("q"))
        .select("department", F.col("q")[0].alias("sales_p50"), F.col("q")[1].alias("sales_p90"))
    )
