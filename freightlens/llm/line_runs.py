"""Removing repeated runs of lines with a suffix array built by prefix doubling.

Each text is a sequence of line ids, and every suffix of it gets a rank. Ranks first
compare one line; each round compares twice as many, by the ranks of the two halves.
Ranks are numbered in sorted order, so suffixes that share their first lines stand side
by side and form an interval. An interval whose shared lines hold enough words is a
repeated run: its first place in the corpus stays, and the lines of its later copies go.

Two sorts of run are looked at: the shortest with enough words from each line on, and the
shortest up to each line. Every line of a longer repeated run lies in one of them, so
together they join up to the longest repeated runs.

Only line hashes and positions are shuffled, and a suffix drops out as soon as nothing
else begins like it. A frequent line is one row wherever ranks are settled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlens.llm.common import let, read_documents, row_key, saved, starts_from_lengths, whole_text, words_of

# Words that a repeated run must hold before its later copies go.
MIN_WORDS = 50

# Doublings that cover any run of MIN_WORDS lines, each with a word.
DOUBLINGS = (MIN_WORDS - 1).bit_length()


def _run_lengths(words: Column) -> Column:
    """For each line, how many lines from it on hold ``MIN_WORDS`` words; null if the text ends before."""

    def search(sums: Column) -> Column:
        def shortest(i: Column) -> Column:
            # The most lines that stay below the limit, built up from large steps to small ones.
            below = F.lit(0)
            for k in reversed(range(DOUBLINGS)):
                ahead = F.get(sums, i + below + 2**k) - F.get(sums, i)
                below = below + F.when(ahead < MIN_WORDS, 2**k).otherwise(0)
            return F.when(F.get(sums, i + below + 1).isNotNull(), below + 1)

        return F.transform(F.sequence(F.lit(0), F.size(sums) - 2), shortest)

    sums = F.concat(starts_from_lengths(words), F.array(F.aggregate(words, F.lit(0).cast("bigint"), lambda a, x: a + x)))
    return F.when(F.size(words) > 0, let(sums, search))


def _longest_lengths(least: Column) -> Column:
    """For each line, the lines of the longest run from it on that is the shortest up to its last line.

    ``least`` comes from :func:`_run_lengths`. Runs between the two lengths are all the shortest
    up to their last line, since the next line begins none that ends so early.
    """
    return F.transform(least, lambda x, i: F.when(x.isNotNull(), F.greatest(x, F.coalesce(F.get(least, i + 1), F.size(least) - i))))


def line_table(docs: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """One row per line with a word: ``key``, ``at``, its ``line`` number, ``hash``, and the
    ``least`` and ``most`` lines of the runs that begin here."""
    text = whole_text(docs[text_col])
    lines = F.transform(
        F.split(text, "\n"),
        lambda x, i: F.struct(i.alias("line"), F.xxhash64(x).alias("hash"), F.size(words_of(x)).cast("bigint").alias("words")),
    )
    rows = docs.select(row_key(docs[id_col], text).alias("key"), F.filter(lines, lambda x: x["words"] > 0).alias("lines"))
    rows = rows.distinct().withColumn("least", _run_lengths(F.transform("lines", lambda x: x["words"])))
    rows = rows.withColumn("most", _longest_lengths(F.col("least")))
    rows = rows.select("key", F.posexplode(F.arrays_zip("lines", "least", "most")).alias("at", "x"))
    return rows.select("key", "at", "x.lines.line", "x.lines.hash", "x.least", "x.most")


def _ranked(groups: DataFrame, *by: str) -> DataFrame:
    """Groups that hold several suffixes, numbered in sorted order as ``rank``."""
    several = groups.where("count > 1").drop("count").orderBy(*by)
    return saved(several.withColumn("rank", F.monotonically_increasing_id()), "line-ranks")


def suffix_ranks(lines: DataFrame) -> DataFrame:
    """``lines`` that occur more than once, with ``rank0``, ``rank1``, and so on.

    Two suffixes have the same ``rank<k>`` when they share their first ``2 ** k`` lines,
    and ranks sort as those lines do. It is null where no other suffix begins alike.
    """
    ranks = _ranked(lines.groupBy("hash").count(), "hash").withColumnRenamed("rank", "rank0")
    suffixes = saved(lines.join(ranks, "hash").drop("hash"), "line-suffixes")
    longest = suffixes.agg(F.max("most")).first()[0] or 1
    for k in range(longest.bit_length() - 1):
        ahead = Window.partitionBy("key").orderBy("at").rangeBetween(2**k, 2**k)
        halves = suffixes.withColumn("half", F.max(f"rank{k}").over(ahead))
        groups = halves.where(F.col(f"rank{k}").isNotNull() & F.col("half").isNotNull()).groupBy(f"rank{k}", "half").count()
        ranks = _ranked(groups, f"rank{k}", "half").withColumnRenamed("rank", f"rank{k + 1}")
        suffixes = saved(halves.join(ranks, [f"rank{k}", "half"], "left").drop("half"), "line-suffixes")
    return suffixes


def later_copies(suffixes: DataFrame) -> DataFrame:
    """``key`` and ``lines``: the numbers of the lines that stand in later copies of a run.

    A run of ``length`` lines is named by the ranks of its first and its last ``2 ** k``
    lines, which together cover it.
    """
    levels = sorted((c for c in suffixes.columns if c.startswith("rank")), key=lambda c: int(c[4:]))
    suffixes = suffixes.select("key", "at", "line", "least", "most", F.array(*levels).alias("ranks"))
    level = F.floor(F.log2(F.col("length") + 0.5)).cast("int")
    starts = suffixes.where("least is not null").withColumn("length", F.explode(F.sequence("least", "most"))).withColumn("level", level)
    starts = starts.withColumn("first", F.get("ranks", F.col("level"))).where("first is not null")
    starts = starts.select("key", F.col("at").alias("start"), "length", "level", "first", (F.col("at") + F.col("length") - F.pow(F.lit(2), "level").cast("int")).alias("at"))
    runs = starts.join(suffixes.select("key", "at", "ranks"), ["key", "at"]).withColumn("last", F.get("ranks", F.col("level")))
    runs = saved(runs.where("last is not null").select("key", "start", "length", "first", "last"), "line-runs")
    name = ["length", "first", "last"]
    origins = runs.groupBy(*name).agg(F.min(F.struct("key", "start")).alias("origin"), F.count("*").alias("n")).where("n > 1")
    copies = runs.join(origins, name).where(F.struct("key", "start") > F.col("origin"))
    copies = copies.select("key", F.col("start").alias("at"), (F.col("start") + F.col("length")).alias("end"))
    so_far = Window.partitionBy("key").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    covered = suffixes.select("key", "at", "line").join(copies, ["key", "at"], "left").withColumn("reach", F.max("end").over(so_far))
    return covered.where("reach > at").groupBy("key").agg(F.collect_list("line").alias("lines"))


def without_repeated_runs(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Each row of ``docs`` as column ``doc``, with ``kept_text``, ``n_lines`` and ``n_removed``.

    The first place of a run is the one in the document with the smallest id (null
    first), and there the one nearest the start. Lines without a word belong to no run
    and stay. Rows alike in id and text count as one document and keep the same lines.
    A null text stays null; a text whose every line goes becomes empty.
    """
    key = row_key(docs[id_col], whole_text(docs[text_col]))
    found = later_copies(suffix_ranks(saved(line_table(docs, text_col, id_col), "line-table")))
    found = saved(found.withColumnRenamed("key", "of"), "line-copies")
    rows = docs.select(F.struct("*").alias("doc"), docs[text_col].alias("text"), key.alias("key"))
    # Always the same join: whether the list of copies fits in memory must not change the plan.
    rows = rows.join(found.hint("merge"), rows["key"].eqNullSafe(found["of"]), "left")
    lines = F.split("text", "\n")
    left = lambda xs: F.transform(F.array_except(F.sequence(F.lit(0), F.size(xs) - 1), F.col("lines")), lambda i: F.get(xs, i))
    return rows.select(
        "doc",
        F.when(F.col("lines").isNull(), F.col("text")).otherwise(F.array_join(let(lines, left), "\n")).alias("kept_text"),
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
        F.coalesce(F.array_size("lines"), F.lit(0)).alias("n_removed"),
    )


def document_line_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without later copies of repeated line runs."""
    rows = without_repeated_runs(read_documents(spark, folder).select("doc_id", "text"))
    return rows.select("doc.doc_id", F.col("kept_text").alias("text"), "n_lines", "n_removed")
