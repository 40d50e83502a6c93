"""Grouped shipment and fuel reports.

Each report is one ``groupBy().agg()``: Spark aggregates partially inside every map
task (so a hot key such as a dominant department costs one partial row per task, not
a skewed shuffle) and merges the partials after a single shuffle on the group key.
Measures are exact decimal sums rounded half up (:mod:`freightlens.functions.measures`).
Sorting happens on the grouped rows only, whose number is the number of distinct keys.

Group keys compare exactly as stored: case, spaces and accents matter, and a null key
is its own group. Every row counts, exact repeats included.

Each ``*_SQL`` constant states the same report for DuckDB over the raw tables; the
tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.dates import parse_raw_date
from freightlens.functions.measures import (
    count_true,
    exact_sum,
    half_up_pct,
    half_up_quotient,
    half_up_round,
    late_flag_set,
    mean_parts,
    rounded_mean,
)
from freightlens.functions.sql_text import (
    LATE,
    exact_sum_double,
    mean_half_up,
    parse_raw_date_sql,
    pct_half_up,
    ratio_half_up,
    sum_half_up,
)


def _rows() -> Column:
    return F.count(F.lit(1))


def _late() -> Column:
    return count_true(late_flag_set())


def delivery_performance(s: DataFrame) -> DataFrame:
    """Per delivery status: rows, share of all rows, mean real and scheduled days, sales.

    The share's denominator is a window sum over the grouped rows, so the table is
    scanned once (a scalar subquery would scan it twice).
    """
    g = s.groupBy("delivery_status").agg(
        _rows().alias("order_count"),
        *mean_parts("real_days", "real"),
        *mean_parts("scheduled_days", "sched"),
        exact_sum("sales").alias("_sales"),
    )
    with_total = g.withColumn("_total", F.sum("order_count").over(Window.partitionBy()))
    return with_total.select(
        "delivery_status",
        "order_count",
        half_up_pct(F.col("order_count"), F.col("_total")).alias("order_pct"),
        rounded_mean("real").alias("avg_real_days"),
        rounded_mean("sched").alias("avg_scheduled_days"),
        half_up_round(F.col("_sales")).alias("total_sales"),
    ).orderBy(F.col("order_count").desc(), F.col("delivery_status").asc_nulls_last())


DELIVERY_PERFORMANCE_SQL = f"""
SELECT delivery_status,
       count(*) AS order_count,
       {pct_half_up("count(*)", "(SELECT count(*) FROM shipment_lines)")} AS order_pct,
       {mean_half_up("real_days")} AS avg_real_days,
       {mean_half_up("scheduled_days")} AS avg_scheduled_days,
       {sum_half_up("sales")} AS total_sales
FROM shipment_lines
GROUP BY delivery_status
ORDER BY order_count DESC, delivery_status ASC NULLS LAST
"""


def department_utilization(s: DataFrame) -> DataFrame:
    """Per department: rows, quantity, sales, mean sales, late rows and late share."""
    g = s.groupBy("department").agg(
        _rows().alias("order_count"),
        F.sum("quantity").alias("total_quantity"),
        *mean_parts("sales", "sales"),
        _late().alias("late_orders"),
    )
    return g.select(
        "department",
        "order_count",
        "total_quantity",
        half_up_round(F.col("_sales_sum")).alias("total_sales"),
        rounded_mean("sales").alias("avg_sales"),
        "late_orders",
        half_up_pct("late_orders", "order_count").alias("late_pct"),
    ).orderBy(F.col("total_quantity").desc_nulls_last(), F.col("department").asc_nulls_last())


DEPARTMENT_UTILIZATION_SQL = f"""
SELECT department,
       count(*) AS order_count,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       {sum_half_up("sales")} AS total_sales,
       {mean_half_up("sales")} AS avg_sales,
       {LATE} AS late_orders,
       {pct_half_up(LATE, "count(*)")} AS late_pct
FROM shipment_lines
GROUP BY department
ORDER BY total_quantity DESC NULLS LAST, department ASC NULLS LAST
"""


def late_shipments(s: DataFrame) -> DataFrame:
    """Rows whose late flag is 1, unchanged; null and 0 flags are dropped."""
    return s.where(late_flag_set())


def delays_by_mode(s: DataFrame) -> DataFrame:
    """Late rows per shipping mode: count, mean real and scheduled days, sales."""
    g = late_shipments(s).groupBy("shipping_mode").agg(
        _rows().alias("delayed_count"),
        *mean_parts("real_days", "real"),
        *mean_parts("scheduled_days", "sched"),
        exact_sum("sales").alias("_sales"),
    )
    return g.select(
        "shipping_mode",
        "delayed_count",
        rounded_mean("real").alias("avg_real_days"),
        rounded_mean("sched").alias("avg_scheduled_days"),
        half_up_round(F.col("_sales")).alias("delayed_sales"),
    ).orderBy(F.col("delayed_count").desc(), F.col("shipping_mode").asc_nulls_last())


DELAYS_BY_MODE_SQL = f"""
SELECT shipping_mode,
       count(*) AS delayed_count,
       {mean_half_up("real_days")} AS avg_real_days,
       {mean_half_up("scheduled_days")} AS avg_scheduled_days,
       {sum_half_up("sales")} AS delayed_sales
FROM shipment_lines
WHERE late_risk = 1
GROUP BY shipping_mode
ORDER BY delayed_count DESC, shipping_mode ASC NULLS LAST
"""


def delays_by_region(s: DataFrame) -> DataFrame:
    """Late rows per order region: count, sales and mean real days."""
    g = late_shipments(s).groupBy("order_region").agg(
        _rows().alias("delayed_count"),
        exact_sum("sales").alias("_sales"),
        *mean_parts("real_days", "real"),
    )
    return g.select(
        "order_region",
        "delayed_count",
        half_up_round(F.col("_sales")).alias("delayed_sales"),
        rounded_mean("real").alias("avg_real_days"),
    ).orderBy(F.col("delayed_count").desc(), F.col("order_region").asc_nulls_last())


DELAYS_BY_REGION_SQL = f"""
SELECT order_region,
       count(*) AS delayed_count,
       {sum_half_up("sales")} AS delayed_sales,
       {mean_half_up("real_days")} AS avg_real_days
FROM shipment_lines
WHERE late_risk = 1
GROUP BY order_region
ORDER BY delayed_count DESC, order_region ASC NULLS LAST
"""


def _fuel_measures(f: DataFrame, key: str, with_mpg: bool) -> DataFrame:
    parts = [*mean_parts("fuel_comb", "comb")]
    if with_mpg:
        parts += mean_parts("mpg", "mpg")
    parts += mean_parts("co2", "co2")
    g = f.groupBy(key).agg(_rows().alias("vehicle_count"), *parts)
    cols = [key, "vehicle_count", rounded_mean("comb").alias("avg_fuel_comb")]
    if with_mpg:
        cols.append(rounded_mean("mpg").alias("avg_mpg"))
    cols.append(rounded_mean("co2").alias("avg_co2"))
    return g.select(*cols)


def fuel_by_class(f: DataFrame) -> DataFrame:
    """Per vehicle class: vehicles and mean combined consumption, mpg and CO2."""
    return _fuel_measures(f, "vehicle_class", with_mpg=True).orderBy(
        F.col("avg_fuel_comb").desc_nulls_last(), F.col("vehicle_class").asc_nulls_last()
    )


FUEL_BY_CLASS_SQL = f"""
SELECT vehicle_class,
       count(*) AS vehicle_count,
       {mean_half_up("fuel_comb")} AS avg_fuel_comb,
       {mean_half_up("mpg")} AS avg_mpg,
       {mean_half_up("co2")} AS avg_co2
FROM fuel_ratings
GROUP BY vehicle_class
ORDER BY avg_fuel_comb DESC NULLS LAST, vehicle_class ASC NULLS LAST
"""


def fuel_by_make(f: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` makes with the highest rounded mean combined consumption.

    ``orderBy().limit(k)`` plans as a top-k (``TakeOrderedAndProject``): each task
    keeps only its best ``k`` grouped rows.
    """
    return (
        _fuel_measures(f, "make", with_mpg=False)
        .orderBy(F.col("avg_fuel_comb").desc_nulls_last(), F.col("make").asc_nulls_last())
        .limit(k)
    )


FUEL_BY_MAKE_TOP10_SQL = f"""
SELECT make,
       count(*) AS vehicle_count,
       {mean_half_up("fuel_comb")} AS avg_fuel_comb,
       {mean_half_up("co2")} AS avg_co2
FROM fuel_ratings
GROUP BY make
ORDER BY avg_fuel_comb DESC NULLS LAST, make ASC NULLS LAST
LIMIT 10
"""


def regional_report(s: DataFrame) -> DataFrame:
    """Per order region: shipments, sales, mean sales and days, late rows and share."""
    g = s.groupBy("order_region").agg(
        _rows().alias("shipment_count"),
        *mean_parts("sales", "sales"),
        *mean_parts("real_days", "real"),
        *mean_parts("scheduled_days", "sched"),
        _late().alias("late_count"),
    )
    return g.select(
        "order_region",
        "shipment_count",
        half_up_round(F.col("_sales_sum")).alias("total_sales"),
        rounded_mean("sales").alias("avg_sales"),
        rounded_mean("real").alias("avg_real_days"),
        rounded_mean("sched").alias("avg_scheduled_days"),
        "late_count",
        half_up_pct("late_count", "shipment_count").alias("late_pct"),
    ).orderBy(F.col("total_sales").desc_nulls_last(), F.col("order_region").asc_nulls_last())


REGIONAL_REPORT_SQL = f"""
SELECT order_region,
       count(*) AS shipment_count,
       {sum_half_up("sales")} AS total_sales,
       {mean_half_up("sales")} AS avg_sales,
       {mean_half_up("real_days")} AS avg_real_days,
       {mean_half_up("scheduled_days")} AS avg_scheduled_days,
       {LATE} AS late_count,
       {pct_half_up(LATE, "count(*)")} AS late_pct
FROM shipment_lines
GROUP BY order_region
ORDER BY total_sales DESC NULLS LAST, order_region ASC NULLS LAST
"""


def monthly_trend(s: DataFrame) -> DataFrame:
    """Per calendar month of the parsed order time: rows, late rows and sales.

    Rows whose raw order date does not parse are left out. A row exported long after
    its order still counts in its order month. Months are ``yyyy-MM`` strings, so the
    text order is the calendar order.
    """
    dated = s.select(
        F.date_format(parse_raw_date("order_date_raw"), "yyyy-MM").alias("month"),
        "late_risk",
        "sales",
    ).where(F.col("month").isNotNull())
    g = dated.groupBy("month").agg(
        _rows().alias("shipment_count"), _late().alias("late_count"), exact_sum("sales").alias("_sales")
    )
    return g.select(
        "month", "shipment_count", "late_count", half_up_round(F.col("_sales")).alias("total_sales")
    ).orderBy("month")


MONTHLY_TREND_SQL = f"""
SELECT strftime({parse_raw_date_sql("order_date_raw")}, '%Y-%m') AS month,
       count(*) AS shipment_count,
       {LATE} AS late_count,
       {sum_half_up("sales")} AS total_sales
FROM shipment_lines
WHERE {parse_raw_date_sql("order_date_raw")} IS NOT NULL
GROUP BY 1
ORDER BY month
"""


def mode_stats(s: DataFrame) -> DataFrame:
    """Per shipping mode: rows, mean and total sales, mean real days (unsorted)."""
    g = s.groupBy("shipping_mode").agg(
        _rows().alias("order_count"), *mean_parts("sales", "sales"), *mean_parts("real_days", "real")
    )
    return g.select(
        "shipping_mode",
        "order_count",
        rounded_mean("sales").alias("avg_sales"),
        half_up_round(F.col("_sales_sum")).alias("total_sales"),
        rounded_mean("real").alias("avg_real_days"),
    )


MODE_STATS_SQL = f"""
SELECT shipping_mode,
       count(*) AS order_count,
       {mean_half_up("sales")} AS avg_sales,
       {sum_half_up("sales")} AS total_sales,
       {mean_half_up("real_days")} AS avg_real_days
FROM shipment_lines
GROUP BY shipping_mode
"""


def department_average(s: DataFrame) -> DataFrame:
    """Per department (null included): the exact mean of sales, rounded half up."""
    return (
        s.groupBy("department")
        .agg(*mean_parts("sales", "sales"))
        .select("department", rounded_mean("sales").alias("dept_avg_sales"))
    )


DEPARTMENT_AVERAGE_SQL = f"""
SELECT department, {mean_half_up("sales")} AS dept_avg_sales
FROM shipment_lines
GROUP BY department
"""


def late_rate_by_mode(s: DataFrame) -> DataFrame:
    """Per shipping mode: late rows, all rows and the late percentage.

    Two counters per mode, aggregated map-side; no mode's flags are ever gathered
    into one list.
    """
    g = s.groupBy("shipping_mode").agg(_late().alias("late_count"), _rows().alias("shipment_count"))
    return g.select(
        "shipping_mode",
        "late_count",
        "shipment_count",
        half_up_pct("late_count", "shipment_count").alias("late_pct"),
    )


LATE_RATE_BY_MODE_SQL = f"""
SELECT shipping_mode,
       {LATE} AS late_count,
       count(*) AS shipment_count,
       {pct_half_up(LATE, "count(*)")} AS late_pct
FROM shipment_lines
GROUP BY shipping_mode
"""


def sales_by_key(s: DataFrame, key: str) -> DataFrame:
    """Per ``key``: the exact, unrounded sum of sales as the nearest double."""
    return s.groupBy(key).agg(exact_sum("sales").cast("double").alias("total_sales"))


def sales_by_mode(s: DataFrame) -> DataFrame:
    """Total sales per shipping mode, unrounded."""
    return sales_by_key(s, "shipping_mode")


def sales_by_department(s: DataFrame) -> DataFrame:
    """Total sales per department, unrounded."""
    return sales_by_key(s, "department")


SALES_BY_MODE_SQL = f"""
SELECT shipping_mode, {exact_sum_double("sales")} AS total_sales
FROM shipment_lines GROUP BY shipping_mode
"""

SALES_BY_DEPARTMENT_SQL = f"""
SELECT department, {exact_sum_double("sales")} AS total_sales
FROM shipment_lines GROUP BY department
"""


def region_counts(s: DataFrame) -> DataFrame:
    """Rows per order region, by region name (code point order, null first)."""
    return (
        s.groupBy("order_region")
        .agg(_rows().alias("shipment_count"))
        .orderBy(F.col("order_region").asc_nulls_first())
    )


REGION_COUNTS_SQL = """
SELECT order_region, count(*) AS shipment_count
FROM shipment_lines GROUP BY order_region
ORDER BY order_region ASC NULLS FIRST
"""


def shipment_counts(s: DataFrame) -> DataFrame:
    """One row: all rows and late rows (zeros for an empty table)."""
    return s.agg(_rows().alias("total_rows"), _late().alias("late_rows"))


SHIPMENT_COUNTS_SQL = f"""
SELECT count(*) AS total_rows, {LATE} AS late_rows FROM shipment_lines
"""


def warehouse_table(s: DataFrame, compact: bool = False) -> DataFrame:
    """Curated warehouse table: per department over all rows.

    Rows, quantity, total and mean sales and, unless ``compact``, the mean late flag
    as a 0-1 fraction over non-null flags.
    """
    parts = [_rows().alias("order_count"), F.sum("quantity").alias("total_quantity"), *mean_parts("sales", "sales")]
    if not compact:
        parts += mean_parts("late_risk", "late")
    cols = [
        "department",
        "order_count",
        "total_quantity",
        half_up_round(F.col("_sales_sum")).alias("total_sales"),
        rounded_mean("sales").alias("avg_sales"),
    ]
    if not compact:
        cols.append(rounded_mean("late").alias("avg_late_risk"))
    return s.groupBy("department").agg(*parts).select(*cols)


WAREHOUSE_TABLE_SQL = f"""
SELECT department,
       count(*) AS order_count,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       {sum_half_up("sales")} AS total_sales,
       {mean_half_up("sales")} AS avg_sales,
       {mean_half_up("late_risk")} AS avg_late_risk
FROM shipment_lines GROUP BY department
"""

WAREHOUSE_TABLE_COMPACT_SQL = f"""
SELECT department,
       count(*) AS order_count,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       {sum_half_up("sales")} AS total_sales,
       {mean_half_up("sales")} AS avg_sales
FROM shipment_lines GROUP BY department
"""


def late_rate_by_segment(s: DataFrame) -> DataFrame:
    """Per market and customer segment: rows, late rows and late share.

    A two-key grouping; the hot reseller account sits inside one segment and is
    absorbed by the map-side partial counts.
    """
    g = s.groupBy("market", "customer_segment").agg(_rows().alias("shipment_count"), _late().alias("late_count"))
    return g.select(
        "market",
        "customer_segment",
        "shipment_count",
        "late_count",
        half_up_pct("late_count", "shipment_count").alias("late_pct"),
    ).orderBy(F.col("market").asc_nulls_last(), F.col("customer_segment").asc_nulls_last())


LATE_RATE_BY_SEGMENT_SQL = f"""
SELECT market, customer_segment,
       count(*) AS shipment_count,
       {LATE} AS late_count,
       {pct_half_up(LATE, "count(*)")} AS late_pct
FROM shipment_lines
GROUP BY market, customer_segment
ORDER BY market ASC NULLS LAST, customer_segment ASC NULLS LAST
"""


def fuel_trend_by_year(f: DataFrame) -> DataFrame:
    """Per model year and vehicle class: vehicles, mean combined consumption and CO2."""
    g = f.groupBy("model_year", "vehicle_class").agg(
        _rows().alias("vehicle_count"), *mean_parts("fuel_comb", "comb"), *mean_parts("co2", "co2")
    )
    return g.select(
        "model_year",
        "vehicle_class",
        "vehicle_count",
        rounded_mean("comb").alias("avg_fuel_comb"),
        rounded_mean("co2").alias("avg_co2"),
    ).orderBy(F.col("model_year").asc_nulls_last(), F.col("vehicle_class").asc_nulls_last())


FUEL_TREND_BY_YEAR_SQL = f"""
SELECT model_year, vehicle_class,
       count(*) AS vehicle_count,
       {mean_half_up("fuel_comb")} AS avg_fuel_comb,
       {mean_half_up("co2")} AS avg_co2
FROM fuel_ratings
GROUP BY model_year, vehicle_class
ORDER BY model_year ASC NULLS LAST, vehicle_class ASC NULLS LAST
"""


def delay_days_by_mode(s: DataFrame) -> DataFrame:
    """Histogram of delay days (real minus scheduled) per shipping mode.

    One row per mode and delay-day value (null when either day count is missing),
    with the rows having it. Independent of the late flag.
    """
    g = s.groupBy("shipping_mode", (F.col("real_days") - F.col("scheduled_days")).alias("delay_days")).agg(
        _rows().alias("shipment_count")
    )
    return g.orderBy(F.col("shipping_mode").asc_nulls_last(), F.col("delay_days").asc_nulls_last())


DELAY_DAYS_BY_MODE_SQL = """
SELECT shipping_mode, real_days - scheduled_days AS delay_days, count(*) AS shipment_count
FROM shipment_lines
GROUP BY 1, 2
ORDER BY shipping_mode ASC NULLS LAST, delay_days ASC NULLS LAST
"""


def late_rate_by_customer(s: DataFrame) -> DataFrame:
    """Per customer: rows, late rows, late share and exact total sales.

    One row per customer (null customer included), so the result grows with the
    customer base; it is a hash aggregation whose map-side partials absorb the hot
    reseller account, and it is left unsorted.
    """
    g = s.groupBy("customer_id").agg(
        _rows().alias("shipment_count"), _late().alias("late_count"), exact_sum("sales").alias("_sales")
    )
    return g.select(
        "customer_id",
        "shipment_count",
        "late_count",
        half_up_pct("late_count", "shipment_count").alias("late_pct"),
        half_up_round(F.col("_sales")).alias("total_sales"),
    )


LATE_RATE_BY_CUSTOMER_SQL = f"""
SELECT customer_id,
       count(*) AS shipment_count,
       {LATE} AS late_count,
       {pct_half_up(LATE, "count(*)")} AS late_pct,
       {sum_half_up("sales")} AS total_sales
FROM shipment_lines
GROUP BY customer_id
"""


def order_to_ship_hours_by_mode(s: DataFrame) -> DataFrame:
    """Per shipping mode: rows with both times parsable and the mean hours from order to shipping.

    The mean is exact over whole seconds and rounded half up to 2 places. Times have
    no zone, so the difference never depends on a session time zone.
    """
    timed = s.select(
        "shipping_mode",
        F.timestamp_diff("SECOND", parse_raw_date("order_date_raw"), parse_raw_date("ship_date_raw")).alias(
            "_seconds"
        ),
    ).where(F.col("_seconds").isNotNull())
    g = timed.groupBy("shipping_mode").agg(_rows().alias("timed_count"), F.sum("_seconds").alias("_seconds_sum"))
    return g.select(
        "shipping_mode",
        "timed_count",
        half_up_quotient(F.col("_seconds_sum"), F.col("timed_count") * 3600).alias("avg_hours"),
    ).orderBy(F.col("shipping_mode").asc_nulls_last())


ORDER_TO_SHIP_HOURS_BY_MODE_SQL = f"""
WITH timed AS (
  SELECT shipping_mode,
         epoch({parse_raw_date_sql("ship_date_raw")}) - epoch({parse_raw_date_sql("order_date_raw")}) AS seconds
  FROM shipment_lines
)
SELECT shipping_mode,
       count(*) AS timed_count,
       {ratio_half_up("CAST(sum(seconds) AS HUGEINT)", "(count(*) * 3600)")} AS avg_hours
FROM timed
WHERE seconds IS NOT NULL
GROUP BY shipping_mode
ORDER BY shipping_mode ASC NULLS LAST
"""
