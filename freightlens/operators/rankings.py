"""Top-k cuts and chart data built on the grouped reports.

Every cut is ``orderBy().limit(k)`` over grouped rows, which Spark plans as a top-k
that keeps ``k`` rows per task; nothing sorts the full table. Ties are broken by the
group key, so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions.measures import exact_sum, half_up_round
from freightlens.functions.sql_text import exact_sum_double, sum_half_up
from freightlens.operators.reports import (
    delays_by_mode,
    delivery_performance,
    monthly_trend,
    region_counts,
    sales_by_department,
    sales_by_mode,
)


def top_by(df: DataFrame, value: str, key: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``value`` (null last), ties by ``key`` ascending."""
    return df.orderBy(F.col(value).desc_nulls_last(), F.col(key).asc_nulls_last()).limit(k)


def top_then_ascending(df: DataFrame, value: str, key: str, k: int) -> DataFrame:
    """The head of :func:`top_by`, listed smallest first for a horizontal bar chart."""
    return top_by(df, value, key, k).orderBy(F.col(value).asc_nulls_first(), F.col(key).desc_nulls_first())


def top_modes_by_sales(s: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` shipping modes with the largest unrounded total sales."""
    return top_by(sales_by_mode(s), "total_sales", "shipping_mode", k)


TOP_MODES_BY_SALES_SQL = f"""
SELECT shipping_mode, {exact_sum_double("sales")} AS total_sales
FROM shipment_lines GROUP BY shipping_mode
ORDER BY total_sales DESC NULLS LAST, shipping_mode ASC NULLS LAST
LIMIT 5
"""


def top_departments_by_sales(s: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` departments with the largest unrounded total sales."""
    return top_by(sales_by_department(s), "total_sales", "department", k)


TOP_DEPARTMENTS_BY_SALES_SQL = f"""
SELECT department, {exact_sum_double("sales")} AS total_sales
FROM shipment_lines GROUP BY department
ORDER BY total_sales DESC NULLS LAST, department ASC NULLS LAST
LIMIT 5
"""


def first_regions(s: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` rows of the region counts, by region name (null first)."""
    return region_counts(s).limit(k)


FIRST_REGIONS_SQL = """
SELECT order_region, count(*) AS shipment_count
FROM shipment_lines GROUP BY order_region
ORDER BY order_region ASC NULLS FIRST
LIMIT 5
"""


def top_departments_by_quantity(s: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` departments with the largest total quantity, listed smallest first."""
    totals = s.groupBy("department").agg(F.sum("quantity").alias("total_quantity"))
    return top_then_ascending(totals, "total_quantity", "department", k)


TOP_DEPARTMENTS_BY_QUANTITY_SQL = """
SELECT * FROM (
  SELECT department, CAST(sum(quantity) AS BIGINT) AS total_quantity
  FROM shipment_lines GROUP BY department
  ORDER BY total_quantity DESC NULLS LAST, department ASC NULLS LAST
  LIMIT 10
) ORDER BY total_quantity ASC NULLS FIRST, department DESC NULLS FIRST
"""


def top_regions_by_sales(s: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` regions with the largest rounded total sales, listed smallest first."""
    totals = s.groupBy("order_region").agg(half_up_round(exact_sum("sales")).alias("total_sales"))
    return top_then_ascending(totals, "total_sales", "order_region", k)


TOP_REGIONS_BY_SALES_SQL = f"""
SELECT * FROM (
  SELECT order_region, {sum_half_up("sales")} AS total_sales
  FROM shipment_lines GROUP BY order_region
  ORDER BY total_sales DESC NULLS LAST, order_region ASC NULLS LAST
  LIMIT 10
) ORDER BY total_sales ASC NULLS FIRST, order_region DESC NULLS FIRST
"""


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows, for a quick look; a limit, with no sort over the table."""
    return df.limit(n)


def chart_series(report: DataFrame, label: str, value: str) -> DataFrame:
    """Label and value pairs behind a chart, in the report's order."""
    return report.select(label, value)


def orders_by_status_series(s: DataFrame) -> DataFrame:
    """Rows per delivery status, in the delivery performance order."""
    return chart_series(delivery_performance(s), "delivery_status", "order_count")


def delays_by_mode_series(s: DataFrame) -> DataFrame:
    """Late rows per shipping mode, in the delays-by-mode order."""
    return chart_series(delays_by_mode(s), "shipping_mode", "delayed_count")


def shipments_by_month_series(s: DataFrame) -> DataFrame:
    """Rows per order month, oldest first."""
    return chart_series(monthly_trend(s), "month", "shipment_count")


def fuel_co2_points(f: DataFrame) -> DataFrame:
    """Each distinct (fuel_comb, co2) pair with both present, and its vehicle count.

    Instead of pulling every point to one machine for a scatter plot, identical
    points are counted where they lie; the result is bounded by distinct pairs.
    """
    present = f.where(
        F.col("fuel_comb").isNotNull() & ~F.isnan("fuel_comb") & F.col("co2").isNotNull()
    )
    return present.groupBy("fuel_comb", "co2").agg(F.count(F.lit(1)).alias("vehicle_count"))


FUEL_CO2_POINTS_SQL = """
SELECT fuel_comb, co2, count(*) AS vehicle_count
FROM fuel_ratings
WHERE fuel_comb IS NOT NULL AND NOT isnan(fuel_comb) AND co2 IS NOT NULL
GROUP BY fuel_comb, co2
"""

ORDERS_BY_STATUS_SERIES_SQL = """
SELECT delivery_status, count(*) AS order_count
FROM shipment_lines GROUP BY delivery_status
ORDER BY order_count DESC, delivery_status ASC NULLS LAST
"""

DELAYS_BY_MODE_SERIES_SQL = """
SELECT shipping_mode, count(*) AS delayed_count
FROM shipment_lines WHERE late_risk = 1 GROUP BY shipping_mode
ORDER BY delayed_count DESC, shipping_mode ASC NULLS LAST
"""
