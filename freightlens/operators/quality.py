"""Data-quality profile of the shipment table.

One aggregation pass computes every column's null count and rule violations at once;
the single result row is then unpivoted with ``stack`` into one row per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions.dates import parse_raw_date
from freightlens.functions.measures import count_true

# The exact values each categorical column may hold.
SHIPPING_MODES = ("Standard Class", "Second Class", "First Class", "Same Day")
DELIVERY_STATUSES = ("Late delivery", "Advance shipping", "Shipping on time", "Shipping canceled")


def invalid_rule(column: str):
    """Condition for a non-null value that breaks the column's rule, or None."""
    c = F.col(column)
    if column in ("order_date_raw", "ship_date_raw"):
        return parse_raw_date(c).isNull()
    if column == "shipping_mode":
        return ~c.isin(*SHIPPING_MODES)
    if column == "delivery_status":
        return ~c.isin(*DELIVERY_STATUSES)
    if column == "late_risk":
        return ~c.isin(0, 1)
    return None


def quality_profile(df: DataFrame) -> DataFrame:
    """Per column of ``df``: ``null_count`` and ``invalid_count`` (non-null rule breaks).

    Nulls are the row count minus each column's non-null count, so most columns cost
    one plain counter; only the five columns with rules carry a second one.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, name in enumerate(df.columns):
        aggs.append(F.count(F.col(name)).alias(f"n{i}"))
        rule = invalid_rule(name)
        if rule is not None:
            aggs.append(count_true(F.col(name).isNotNull() & rule).alias(f"b{i}"))
    one = df.agg(*aggs)
    pairs = ", ".join(
        f"'{name}', _rows - n{i}, {f'b{i}' if invalid_rule(name) is not None else 'CAST(0 AS BIGINT)'}"
        for i, name in enumerate(df.columns)
    )
    return one.selectExpr(f"stack({len(df.columns)}, {pairs}) AS (column_name, null_count, invalid_count)")


def _profile_sql() -> str:
    from freightlens.functions.sql_text import parse_raw_date_sql
    from freightlens.sources.tables import SHIPMENT_FIELDS

    def rule(c: str) -> str:
        if c in ("order_date_raw", "ship_date_raw"):
            return f"{parse_raw_date_sql(c)} IS NULL"
        if c == "shipping_mode":
            return f"{c} NOT IN ({', '.join(repr(v) for v in SHIPPING_MODES)})"
        if c == "delivery_status":
            return f"{c} NOT IN ({', '.join(repr(v) for v in DELIVERY_STATUSES)})"
        if c == "late_risk":
            return f"{c} NOT IN (0, 1)"
        return "FALSE"

    parts = [
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND {rule(c)}) AS invalid_count FROM shipment_lines"
        for c, _ in SHIPMENT_FIELDS
    ]
    return "\nUNION ALL\n".join(parts)


# DuckDB SQL over the raw tables: nulls and rule breaks per column.
SHIPMENT_QUALITY_PROFILE_SQL = _profile_sql()
