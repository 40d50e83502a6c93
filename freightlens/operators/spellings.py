"""One spelling for category values that differ only in case or surrounding spaces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.operators.joins import written_once
from freightlens.sources.tables import SHIPMENT_FIELDS

SPELLED_COLUMNS = (
    "shipping_mode", "delivery_status", "department", "category", "market", "order_type", "customer_segment", "order_region",
    "order_country", "order_city",
)


def common_spellings(s: DataFrame, columns: tuple[str, ...] = SPELLED_COLUMNS) -> DataFrame:
    """``column_name``, ``value`` and ``spelling`` of each value that another spelling outnumbers.

    Values are counted without their surrounding spaces; ties go to the first in code
    point order.
    """
    pairs = F.array(*(F.struct(F.lit(c).alias("column_name"), F.trim(c).alias("value")) for c in columns))
    counts = s.select(F.inline(pairs)).where("value is not null").groupBy("column_name", "value").count()
    spellings = counts.groupBy("column_name", F.lower("value").alias("folded")).agg(
        F.min(F.struct(-F.col("count"), "value")).getField("value").alias("spelling"), F.collect_list("value").alias("values")
    )
    return spellings.select("column_name", F.explode("values").alias("value"), "spelling").where("value != spelling")


def unify_category_spellings(s: DataFrame, columns: tuple[str, ...] = SPELLED_COLUMNS) -> DataFrame:
    """Every row, its category texts trimmed and in the spelling that most rows use; nulls stay."""
    spellings = written_once(common_spellings(s, columns))
    rows = s
    for c in columns:
        of = spellings.where(F.col("column_name") == c).select(F.col("value").alias("_value"), "spelling")
        rows = rows.withColumn(c, F.trim(c)).join(of, F.col(c) == F.col("_value"), "left")
        rows = rows.withColumn(c, F.coalesce("spelling", c)).drop("_value", "spelling")
    return rows.select(*s.columns)


def _spelled(c: str) -> str:
    """DuckDB expression: the most common spelling of a column's value."""
    return (
        f"(SELECT arg_min(v, (-n, v)) FROM (SELECT trim({c}, ' ') AS v, count(*) AS n FROM shipment_lines GROUP BY 1) "
        f"WHERE lower(v) = lower(trim(s.{c}, ' '))) AS {c}"
    )


# DuckDB SQL over the raw tables.
UNIFY_CATEGORY_SPELLINGS_SQL = (
    f"SELECT {', '.join(_spelled(c) if c in SPELLED_COLUMNS else c for c, _ in SHIPMENT_FIELDS)} FROM shipment_lines s"
)
