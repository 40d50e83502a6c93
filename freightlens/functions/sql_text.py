"""DuckDB expression text with the same exact rounding as :mod:`freightlens.functions.measures`.

The DuckDB SQL kept beside each report is written for DuckDB over the raw tables,
so tests can check the Spark plan against an independent engine. These builders keep
that SQL short: exact sums are taken in micro-units as ``HUGEINT`` and every rounded
quotient uses integer floor division, so both engines agree at half-way values.
"""

from __future__ import annotations


def micro_units(x: str) -> str:
    """A numeric value as an exact integer number of millionths."""
    return f"CAST(CAST({x} AS DECIMAL(20,6)) * 1000000 AS HUGEINT)"


def ratio_half_up(n: str, d: str) -> str:
    """``n / d`` rounded half away from zero to 2 places, as DOUBLE; null for ``d = 0``."""
    return (
        f"(CASE WHEN ({d}) IS NULL OR ({d}) = 0 OR ({n}) IS NULL THEN NULL "
        f"WHEN ({n}) >= 0 THEN CAST((200 * ({n}) + ({d})) // (2 * ({d})) AS DOUBLE) / 100 "
        f"ELSE -CAST((-200 * ({n}) + ({d})) // (2 * ({d})) AS DOUBLE) / 100 END)"
    )


def mean_half_up(x: str) -> str:
    """Aggregate: exact mean of ``x`` rounded half up, null for no values."""
    return ratio_half_up(f"sum({micro_units(x)})", f"(count({x}) * 1000000)")


def sum_half_up(x: str) -> str:
    """Aggregate: exact sum of ``x`` rounded half up, null for no values."""
    return ratio_half_up(f"sum({micro_units(x)})", "1000000")


def pct_half_up(n: str, d: str) -> str:
    """``100 * n / d`` rounded half up."""
    return ratio_half_up(f"(100 * ({n}))", d)


def exact_sum_double(x: str) -> str:
    """Aggregate: exact sum of ``x``, unrounded, as the nearest DOUBLE."""
    return f"CAST(sum(CAST({x} AS DECIMAL(20,6))) AS DOUBLE)"


LATE = "count(*) FILTER (WHERE late_risk = 1)"

# Raw date text that parses as M/d/yyyy H:mm into a real calendar time, else null.
RAW_DATE_PATTERN_SQL = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$"


def parse_raw_date_sql(x: str) -> str:
    """DuckDB expression parsing a raw date strictly, null when malformed."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '{RAW_DATE_PATTERN_SQL}') "
        f"THEN try_strptime({x}, '%m/%d/%Y %H:%M') END)"
    )
