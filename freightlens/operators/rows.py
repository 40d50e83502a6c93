"""Row-level projections, filters and expansions over the shipment table.

All are narrow transformations: they run inside the scan's tasks with no shuffle, and
their column lists prune the Parquet read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions.dates import parse_raw_date
from freightlens.functions.sql_text import parse_raw_date_sql

# Columns of the first-look overview of the shipment table.
OVERVIEW_COLUMNS = (
    "order_id",
    "delivery_status",
    "late_risk",
    "shipping_mode",
    "department",
    "order_region",
    "sales",
)


def project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Column subset, in the given order."""
    return df.select(*columns)


def project_shipments(s: DataFrame, columns: Sequence[str] = OVERVIEW_COLUMNS) -> DataFrame:
    """Shipment rows projected to ``columns`` (the overview columns by default)."""
    return project(s, columns)


def shipment_overview(s: DataFrame) -> DataFrame:
    """Every shipment row projected to the overview columns."""
    return project(s, OVERVIEW_COLUMNS)


def preview_rows(s: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` overview rows (a limit with no sort)."""
    return shipment_overview(s).limit(n)


def complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project to ``columns``, then drop rows with a null or NaN in any of them.

    Nulls outside the projection and empty strings never drop a row.
    """
    return df.select(*columns).dropna(how="any")


def dated_shipments(s: DataFrame) -> DataFrame:
    """Rows whose raw order date parses."""
    return s.where(parse_raw_date("order_date_raw").isNotNull())


def order_months(s: DataFrame) -> DataFrame:
    """Per row: item id and the ``yyyy-MM`` month of the order time (null if unparsable)."""
    return s.select("order_item_id", F.date_format(parse_raw_date("order_date_raw"), "yyyy-MM").alias("month"))


def parse_order_timestamps(s: DataFrame) -> DataFrame:
    """Per row: item id, parsed order time and parsed shipping time (lenient)."""
    return s.select(
        "order_item_id",
        parse_raw_date("order_date_raw").alias("order_ts"),
        parse_raw_date("ship_date_raw").alias("ship_ts"),
    )


def expand_mode_keys(s: DataFrame) -> DataFrame:
    """Two key-value rows per shipment: ``(mode, 1)`` and ``(mode + "_total", 1)``.

    A generator inside the scan's tasks (``explode`` of a two-element array), so the
    doubling never crosses a shuffle. A null mode gives two null keys.
    """
    mode = F.col("shipping_mode")
    return s.select(
        F.explode(F.array(mode, F.concat(mode, F.lit("_total")))).alias("mode_key"),
        F.lit(1).alias("value"),
    )


# DuckDB SQL over the raw tables for the row transforms above.
SHIPMENT_OVERVIEW_SQL = """
SELECT order_id, delivery_status, late_risk, shipping_mode, department, order_region, sales
FROM shipment_lines
"""

LATE_SHIPMENTS_SQL = """
SELECT * FROM shipment_lines WHERE late_risk = 1
"""

PARSE_ORDER_TIMESTAMPS_SQL = f"""
SELECT order_item_id,
       {parse_raw_date_sql("order_date_raw")} AS order_ts,
       {parse_raw_date_sql("ship_date_raw")} AS ship_ts
FROM shipment_lines
"""

ORDER_MONTHS_SQL = f"""
SELECT order_item_id, strftime({parse_raw_date_sql("order_date_raw")}, '%Y-%m') AS month
FROM shipment_lines
"""

EXPAND_MODE_KEYS_SQL = """
SELECT shipping_mode AS mode_key, 1 AS value FROM shipment_lines
UNION ALL
SELECT shipping_mode || '_total' AS mode_key, 1 AS value FROM shipment_lines
"""
