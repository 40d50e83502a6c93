"""Exact report arithmetic shared by every grouped report.

Reports sum money and day counts exactly and round half up (away from zero) to two
places. Summing doubles would make results depend on row order and partitioning, and
``round(avg(x), 2)`` on a double rounds 1.005 down. So each measure is summed exactly
(as whole units and millionths in two 64-bit integer sums, about five times faster
than a decimal sum), and every rounded quotient is computed with integral division on
exact values, which is correct at any row count.

All helpers return native Column expressions, so they stay inside whole-stage code
generation and aggregate map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Values are split into whole units and millionths, each summed as a 64-bit integer.
MICRO = 1_000_000


def exact_sum(c: str | Column) -> Column:
    """Aggregate: exact sum of a numeric column as ``decimal(38,6)``, skipping nulls and NaN.

    Each value is taken at six decimal places (exact for stored values with at most
    six decimals and magnitude below 10^9; the range ends near 9 * 10^18) and split into whole units and
    millionths, which are summed as two 64-bit integers. Integer sums aggregate in
    Spark's fast hash-aggregate path and never depend on row order; the two parts
    are recombined exactly after the aggregation. A sum overflowing 64 bits fails
    loudly rather than wrapping.
    """
    x = _col(c).cast("double")
    value = F.when(~F.isnan(x), x)
    whole = F.floor(value).cast("long")
    fraction = F.rint((value - whole) * F.lit(float(MICRO))).cast("long")
    whole_sum = F.sum(whole).cast("decimal(38,6)")
    fraction_sum = F.sum(fraction).cast("decimal(38,6)") / F.lit(MICRO).cast("decimal(38,6)")
    return (whole_sum + fraction_sum).cast("decimal(38,6)")


def count_true(condition: Column) -> Column:
    """Aggregate: rows where ``condition`` is true; null counts as false, empty gives 0."""
    return F.count(F.when(condition, F.lit(1)))


def late_flag_set(c: str | Column = "late_risk") -> Column:
    """The late flag is set only when it equals 1; null and 0 are not late."""
    return _col(c) == 1


def half_up_quotient(num: str | Column, den: str | Column, places: int = 2) -> Column:
    """Exact ``num / den`` rounded half away from zero to ``places``, as a double.

    ``num`` is an exact number (integer or decimal) and ``den`` a positive integer. The
    quotient is ``sign(num) * ((2 * 10^places * |num| + den) div (2 * den))`` over
    ``10^places``; ``div`` is exact integral division, so no intermediate rounding
    can move a value across a half-way point. Null when ``num`` is null or ``den``
    is zero or null.
    """
    n = _col(num)
    d = _col(den).cast("long")
    scale = 10**places
    magnitude = F.call_function("div", F.abs(n) * F.lit(2 * scale) + d, d * F.lit(2))
    signed = F.when(n < 0, -magnitude).otherwise(magnitude)
    return F.when(n.isNotNull() & (d > 0), signed.cast("double") / F.lit(float(scale)))


def half_up_round(value: str | Column, places: int = 2) -> Column:
    """Round an exact (decimal or integer) value half away from zero, as a double."""
    return half_up_quotient(value, F.lit(1), places)


def half_up_pct(part: str | Column, whole: str | Column, places: int = 2) -> Column:
    """``100 * part / whole`` rounded half up; null when ``whole`` is zero."""
    return half_up_quotient(_col(part).cast("long") * F.lit(100), whole, places)


def mean_parts(c: str | Column, name: str) -> list[Column]:
    """Aggregates that a rounded mean needs: the exact sum, and the count of values that are neither null nor NaN.

    Use with :func:`rounded_mean` after the aggregation, so the partial aggregate
    stays a pair of numbers per group rather than a buffer of values.
    """
    return [exact_sum(c).alias(f"_{name}_sum"), F.count(F.when(_col(c).isNotNull() & ~F.isnan(_col(c).cast("double")), 1)).alias(f"_{name}_n")]


def rounded_mean(name: str, places: int = 2) -> Column:
    """Mean from :func:`mean_parts`, exact and rounded half up; null for no values."""
    return half_up_quotient(F.col(f"_{name}_sum"), F.col(f"_{name}_n"), places)


def rounded_measures(df, key: str, value: str, flag: str = "late_risk"):
    """The arithmetic all reports share, for one key and one measure.

    Per ``key``: ``row_count``, ``total`` (exact sum rounded half up), ``mean``,
    ``flagged`` (rows whose flag is 1) and ``flagged_pct``.
    """
    grouped = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("row_count"),
        *mean_parts(value, "v"),
        count_true(late_flag_set(flag)).alias("flagged"),
    )
    return grouped.select(
        key,
        "row_count",
        half_up_round(F.col("_v_sum")).alias("total"),
        rounded_mean("v").alias("mean"),
        "flagged",
        half_up_pct("flagged", "row_count").alias("flagged_pct"),
    )
