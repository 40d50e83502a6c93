"""Parsing of the raw ``M/d/yyyy H:mm`` order and shipping date texts.

A raw date is valid only if it is exactly month/day/four-digit-year, a space, hour and
a two-digit minute: month, day and hour have one or two digits, the day exists in that
month, the hour is 0-23 and the minute 0-59. Anything else (surrounding spaces,
seconds, two-digit years, ISO text, the empty string) is missing. The result is a
``timestamp_ntz``: raw times carry no zone, so a session time zone never shifts them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The accepted raw date shape: M/d/yyyy H:mm, nothing before or after.
RAW_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def raw_date_is_valid(c: str | Column) -> Column:
    """True when the text parses as a raw date, false otherwise (null for null)."""
    return F.when(_col(c).isNotNull(), parse_raw_date(c).isNotNull())


def parse_raw_date(c: str | Column) -> Column:
    """Parse one raw date column leniently: malformed or null text gives null.

    The pattern check comes first; the five numbers are then cut out with
    ``substring_index`` (no second regular expression) and assembled with
    ``try_make_timestamp_ntz``, which rejects impossible days, hours and minutes.
    """
    text = _col(c)
    month = F.substring_index(text, "/", 1)
    day = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    year = F.substring_index(F.substring_index(text, " ", 1), "/", -1)
    clock = F.substring_index(text, " ", -1)
    hour = F.substring_index(clock, ":", 1)
    minute = F.substring_index(clock, ":", -1)
    parts = [p.try_cast("int") for p in (year, month, day, hour, minute)]
    return F.when(text.rlike(RAW_DATE_PATTERN), F.try_make_timestamp_ntz(*parts, F.lit(0)))


def with_timestamps(df: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``order_ts`` and ``ship_ts`` parsed from the two raw date columns.

    With ``strict=True`` the rows are checked first and the call raises when any raw
    date is present but malformed (see :func:`malformed_raw_dates`).
    """
    if strict:
        assert_raw_dates_valid(df)
    return df.withColumns(
        {
            "order_ts": parse_raw_date("order_date_raw"),
            "ship_ts": parse_raw_date("ship_date_raw"),
        }
    )


def with_month(df: DataFrame, ts: str = "order_ts", name: str = "month") -> DataFrame:
    """Add the ``yyyy-MM`` calendar month of a timestamp column (null stays null)."""
    return df.withColumn(name, F.date_format(F.col(ts), "yyyy-MM"))


def order_month(c: str | Column = "order_date_raw") -> Column:
    """``yyyy-MM`` of a raw order date, or null when it does not parse."""
    return F.date_format(parse_raw_date(c), "yyyy-MM")


RAW_DATE_COLUMNS = ("order_date_raw", "ship_date_raw")


def malformed_raw_dates(df: DataFrame, key: str = "order_item_id") -> DataFrame:
    """Every raw date value that is present but does not parse.

    One row per input row and raw date column: ``key``, ``column_name`` and
    ``raw_value`` exactly as stored. A single pass over the table: both columns are
    unpivoted with ``stack`` and filtered, so no shuffle is needed.
    """
    pairs = df.select(
        key,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"))
                    for c in RAW_DATE_COLUMNS
                ]
            )
        ).alias("p"),
    ).select(key, "p.column_name", "p.raw_value")
    return pairs.where(F.col("raw_value").isNotNull() & parse_raw_date("raw_value").isNull())


class MalformedDateError(ValueError):
    """Raised by a strict run when raw dates do not parse."""


def assert_raw_dates_valid(df: DataFrame, key: str = "order_item_id") -> None:
    """Fail a strict run when any raw date is present but malformed."""
    bad = malformed_raw_dates(df, key).limit(5).collect()
    if bad:
        shown = ", ".join(f"{r['column_name']}={r['raw_value']!r} ({key} {r[key]})" for r in bad)
        raise MalformedDateError(f"malformed raw dates, for example: {shown}")


def _malformed_sql() -> str:
    from freightlens.functions.sql_text import parse_raw_date_sql

    parts = [
        f"SELECT order_item_id, '{c}' AS column_name, {c} AS raw_value FROM shipment_lines "
        f"WHERE {c} IS NOT NULL AND {parse_raw_date_sql(c)} IS NULL"
        for c in RAW_DATE_COLUMNS
    ]
    return "\nUNION ALL\n".join(parts)


# DuckDB SQL over the raw tables: every present but malformed raw date.
VALIDATE_SHIPMENT_DATES_SQL = _malformed_sql()
