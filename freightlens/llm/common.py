"""Column helpers and table hand-over shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlens.plans.workspace import run_folder

# White space between words, beside the plain space.
SPACES = "\t\n\x0b\x0c\r"

# Elements summed in one go by :func:`starts_from_lengths`.
_CHUNK = 512


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of ``folder``."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    This cuts the lineage, survives lost executors, and tells the planner the table's
    true size, so that it broadcasts the table only when its bytes are known to be few.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(rows: DataFrame, job: str, *order: str | Column) -> DataFrame:
    """``rows`` with ``number``, their place from 0 in the given order over the whole table.

    All tasks sort a range each. Only the number of rows in each range is brought together.
    """
    place = F.monotonically_increasing_id()
    placed = saved(rows.orderBy(*order).select("*", F.shiftright(place, 33).alias("range"), (place % 2**33).alias("at")), job)
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("range").count().select("range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    return placed.join(F.broadcast(starts), "range").withColumn("number", F.col("start") + F.col("at")).drop("range", "start", "at")


def whole_text(column: str | Column = "text") -> Column:
    """The text, with a missing one read as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def words_of(text: Column) -> Column:
    """The text's words: its longest runs of characters that are not white space."""
    for space in SPACES:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.filter(F.split(text, " "), lambda w: w != "")


def row_key(doc_id: Column, text: Column) -> Column:
    """A key for one document row; only rows alike in id and text share it."""
    return F.struct(doc_id.alias("doc_id"), F.xxhash64(text).alias("hash"))


def total(numbers: Column) -> Column:
    """Sum of an array of longs."""
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda a, x: a + x)


def _running(numbers: Column) -> Column:
    """Running sums that start at 0: one more element than ``numbers``."""
    return F.aggregate(
        numbers,
        F.array(F.lit(0).cast("bigint")),
        lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)),
    )


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.element_at(F.transform(F.array(value), use), 1)


def starts_from_lengths(lengths: Column) -> Column:
    """For each element, the sum of those before it.

    Sums run inside chunks, then over the chunks' totals, so a text with very many
    matches does not cost the square of their number.
    """

    def by_chunk(xs: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(xs), F.lit(1)), F.lit(_CHUNK))
        chunks = F.transform(firsts, lambda i: _running(F.slice(xs, i, _CHUNK)))
        return let(
            chunks,
            lambda cs: let(
                _running(F.transform(cs, lambda c: F.element_at(c, -1))),
                lambda bases: F.flatten(
                    F.transform(
                        cs,
                        lambda c, k: F.transform(F.slice(c, 1, F.size(c) - 1), lambda s: s + F.get(bases, k)),
                    )
                ),
            ),
        )

    return let(lengths, by_chunk)


def match_spans(text: Column, pattern: str, checked: int = 0) -> Column:
    """Spans of the leftmost non-overlapping matches of a Java regular expression.

    Returns an array of ``(start, end, size, value)``: code points, end exclusive, the
    length of group ``checked``, and the matched text. A text without a match gives an
    empty array and costs one search.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sizes = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(checked)), F.length)
    gaps = F.transform(F.split(text, pattern, -1), F.length)

    def spans(xs: Column) -> Column:
        steps = F.transform(xs, lambda x: (x["gap"] + F.length(x["value"])).cast("bigint"))
        return let(
            starts_from_lengths(steps),
            lambda before: F.transform(
                xs,
                lambda x, k: F.struct(
                    (F.get(before, k) + x["gap"]).alias("start"),
                    (F.get(before, k) + x["gap"] + F.length(x["value"])).alias("end"),
                    x["size"].cast("bigint").alias("size"),
                    x["value"].alias("value"),
                ),
            ),
        )

    zipped = F.filter(
        F.arrays_zip(found.alias("value"), sizes.alias("size"), gaps.alias("gap")), lambda x: x["value"].isNotNull()
    )
    none = F.array().cast("array<struct<start:bigint,end:bigint,size:bigint,value:string>>")
    return F.when(text.rlike(pattern), spans(zipped)).otherwise(none)
