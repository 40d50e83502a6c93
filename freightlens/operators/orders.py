"""Order fulfilment and daily workload, from the current version of each order item."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.dates import parse_raw_date
from freightlens.functions.measures import count_true, exact_sum, half_up_round, late_flag_set
from freightlens.functions.sql_text import parse_raw_date_sql, sum_half_up
from freightlens.operators.versions import LATEST_ITEM_VERSIONS_SQL, latest_item_versions

CANCELLED = "Shipping canceled"


def order_fulfilment(s: DataFrame) -> DataFrame:
    """One row per order: size, value, late and cancelled items, and whether all came on time.

    An item with an unknown late flag or status does not count as on time.
    """
    items = latest_item_versions(
        s.select("order_item_id", "extract_ts", "order_id", "quantity", "sales", "late_risk", "delivery_status", "ship_date_raw")
    )
    fine = (F.col("late_risk") == 0) & (F.col("delivery_status") != CANCELLED)
    orders = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("quantity").alias("total_quantity"),
        exact_sum("sales").alias("sales"),
        count_true(late_flag_set()).alias("late_items"),
        count_true(F.col("delivery_status") == CANCELLED).alias("cancelled_items"),
        F.max(parse_raw_date("ship_date_raw")).alias("last_ship_ts"),
        F.bool_and(F.coalesce(fine, F.lit(False))).alias("on_time_in_full"),
    )
    total = half_up_round(F.col("sales")).alias("total_sales")
    return orders.select("order_id", "item_count", "total_quantity", total, *orders.columns[4:])


def department_backlog_by_day(s: DataFrame) -> DataFrame:
    """Items ordered, shipped and still waiting per department and day with either.

    Items need both dates. The running totals go over the grouped days alone.
    """
    items = latest_item_versions(s.select("order_item_id", "extract_ts", "department", "order_date_raw", "ship_date_raw"))
    days = items.select("department", *(parse_raw_date(f"{x}_date_raw").cast("date").alias(x) for x in ("order", "ship"))).dropna(subset=["order", "ship"])
    event = lambda day, ordered: F.struct(F.col(day).alias("day"), F.lit(ordered).alias("ordered"))
    events = days.select("department", F.inline(F.array(event("order", True), event("ship", False))))
    grouped = events.groupBy("department", "day").agg(
        count_true(F.col("ordered")).alias("ordered_items"), count_true(~F.col("ordered")).alias("shipped_items")
    )
    so_far = Window.partitionBy("department").orderBy("day")
    return grouped.withColumn("backlog", F.sum(F.col("ordered_items") - F.col("shipped_items")).over(so_far))


# DuckDB SQL over the raw tables for the queries above.
ORDER_FULFILMENT_SQL = f"""
SELECT order_id, count(*) AS item_count, sum(quantity) AS total_quantity, {sum_half_up("sales")} AS total_sales,
       count(*) FILTER (WHERE late_risk = 1) AS late_items,
       count(*) FILTER (WHERE delivery_status = '{CANCELLED}') AS cancelled_items,
       max({parse_raw_date_sql("ship_date_raw")}) AS last_ship_ts,
       bool_and(coalesce(late_risk = 0 AND delivery_status <> '{CANCELLED}', false)) AS on_time_in_full
FROM ({LATEST_ITEM_VERSIONS_SQL}) GROUP BY order_id
"""

DEPARTMENT_BACKLOG_BY_DAY_SQL = f"""
WITH items AS (
  SELECT department, CAST({parse_raw_date_sql("order_date_raw")} AS DATE) AS ordered,
         CAST({parse_raw_date_sql("ship_date_raw")} AS DATE) AS shipped
  FROM ({LATEST_ITEM_VERSIONS_SQL})
),
whole AS (SELECT * FROM items WHERE ordered IS NOT NULL AND shipped IS NOT NULL),
days AS (SELECT department, ordered AS day, 1 AS o, 0 AS s FROM whole UNION ALL SELECT department, shipped, 0, 1 FROM whole)
SELECT department, day, sum(o) AS ordered_items, sum(s) AS shipped_items,
       sum(sum(o) - sum(s)) OVER (PARTITION BY department ORDER BY day) AS backlog
FROM days GROUP BY department, day
"""
