"""Mixing sources to target token weights by entropy balancing.

Every source gets a target number of words. Among all ways to reweight documents that
meet the targets, the one nearest to the corpus as it stands (least relative entropy,
each word counted once) gives each document the rate ``exp(tilt)`` of its source, where
the tilts minimise a convex dual. Rates become whole copies: each document is taken
``floor(rate)`` times, and some documents once more until the source's target is met.

Documents are only ever reduced to sums per source, or per source and slice, so a
source holding a third of all rows is no slower than the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlens.llm.common import read_documents, saved, whole_text, words_of

# A source's target stops at this multiple of its size, and so does each document.
MOST_COPIES = 3

NEWTON_STEPS = 60

# Slices into which a source's documents are dealt while its last copies are handed out.
SLICES = 1024
ROUNDS = 4


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from documents' ``source`` and ``size``.

    Sources in code-point order, null last, weigh 1, 2, 3, 1, and so on, and share all
    words by weight. No target exceeds ``MOST_COPIES`` times its source's size; what is
    above goes to the others by weight. That settles where every source gets the lesser
    of its bound and one common level times its weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sums = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sums = sums.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
    sums = sums.withColumn("bound", MOST_COPIES * F.col("source_size"))
    by_bound = Window.orderBy(F.col("bound") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = by_bound.rowsBetween(Window.unboundedPreceding, -1)
    bound_before = F.coalesce(F.sum("bound").over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = (F.sum("source_size").over(everything) - bound_before) / weight_left
    sums = sums.withColumn("level", level)
    # The level holds from the first source that stays below its bound.
    free = F.when(F.col("level") * F.col("weight") <= F.col("bound"), F.struct(F.col("bound") / F.col("weight"), "level"))
    sums = sums.withColumn("common", F.min(free).over(everything)["level"])
    target = F.least(F.col("bound").cast("double"), F.coalesce("common", "level") * F.col("weight"))
    return sums.select("source", "source_size", target.alias("target"))


def source_rate(size: Column, target: Column) -> Column:
    """Copies per document of a source, ``exp(tilt)``.

    Newton's method finds the tilt that minimises the dual ``size * exp(tilt) - target *
    tilt``; its start at 0, the untilted corpus, converges from either side.
    """
    step = lambda tilt, _: tilt - 1 + target / (size * F.exp(tilt))
    tilt = F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(0.0), step)
    return F.when((size > 0) & (target > 0), F.exp(tilt)).otherwise(0.0)


def _slice(hand_out: int) -> Column:
    return F.pmod(F.xxhash64("draw", F.lit(hand_out)), F.lit(SLICES))


def _copies(hand_outs: int) -> Column:
    """Whole copies of a document after the first ``hand_outs`` rounds of last copies."""
    extra = F.lit(False)
    for k in range(hand_outs):
        extra = extra | ((F.col("size") <= F.col(f"room{k}")) & (_slice(k) <= F.col(f"cut{k}")))
    return F.col("whole") + F.when(extra & (F.col("whole") < MOST_COPIES), 1).otherwise(0)


def mixing_plan(sizes: DataFrame) -> DataFrame:
    """One row per source: its target and what settles the copies of its documents.

    ``sizes`` has each document's ``source``, ``size`` and ``draw``, a number that
    depends on the document alone. After whole copies, each round deals the documents
    that still fit into slices by ``draw`` and gives one more copy to as many leading
    slices as the source has room for; the next round fills what is left.
    """
    plan = source_targets(sizes)
    rate = source_rate(F.col("source_size"), F.col("target"))
    plan = plan.withColumn("whole", F.floor(rate + 1e-9))
    plan = saved(plan.withColumn("room0", F.col("target") - F.col("whole") * F.col("source_size")), "mixing-plan")
    for k in range(ROUNDS):
        fits = with_plan(sizes, plan).where((F.col("size") <= F.col(f"room{k}")) & (_copies(k) == F.col("whole")) & (F.col("whole") < MOST_COPIES))
        slices = fits.groupBy("source", _slice(k).alias("slice"), F.col(f"room{k}").alias("room")).agg(F.sum("size").alias("words"))
        filled = slices.withColumn("filled", F.sum("words").over(Window.partitionBy("source").orderBy("slice")))
        cuts = filled.where("filled <= room").groupBy("source").agg(F.max("slice").alias("cut"), F.max("filled").alias("filled"))
        cuts = cuts.withColumnRenamed("source", "of")
        plan = plan.join(cuts, plan["source"].eqNullSafe(cuts["of"]), "left").drop("of")
        plan = plan.withColumn(f"cut{k}", F.coalesce("cut", F.lit(-1)))
        plan = plan.withColumn(f"room{k + 1}", F.col(f"room{k}") - F.coalesce("filled", F.lit(0)))
        plan = saved(plan.drop("cut", "filled"), "mixing-plan")
    return plan


def with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Each row beside its source's plan. The plan's size is known, so a small one is broadcast."""
    plan = plan.withColumnRenamed("source", "planned")
    return rows.join(plan, rows["source"].eqNullSafe(plan["planned"]), "left").drop("planned")


def sized(docs: DataFrame, text_col: str = "text", source_col: str = "source", id_col: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` as column ``doc``, with their ``source``, ``size`` in words and ``draw``."""
    text = whole_text(docs[text_col])
    return docs.select(
        F.struct("*").alias("doc"),
        docs[source_col].alias("source"),
        F.size(words_of(text)).cast("bigint").alias("size"),
        F.xxhash64(docs[id_col], text).alias("draw"),
    )


def mixed(docs: DataFrame, text_col: str = "text", source_col: str = "source", id_col: str = "doc_id") -> DataFrame:
    """``docs`` mixed to the targets: each row as often as the mix takes it, columns unchanged.

    Texts without words add nothing to any target and are left out. Rows alike in id,
    text and source are taken equally often. An empty table stays empty.
    """
    rows = sized(docs, text_col, source_col, id_col)
    plan = mixing_plan(saved(rows.drop("doc"), "mixing-sizes"))
    taken = with_plan(rows, plan).where(F.col("size") > 0).withColumn("copies", _copies(ROUNDS).cast("int"))
    return taken.select(F.explode(F.array_repeat("doc", F.col("copies"))).alias("doc")).select("doc.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size, its source's size and target, and the words the mix takes of it."""
    docs = read_documents(spark, folder).select("doc_id", "text", "source")
    sizes = saved(sized(docs).withColumn("doc", F.struct("doc.doc_id")), "mixing-sizes")
    rows = with_plan(sizes, mixing_plan(sizes))
    return rows.select(
        "doc.doc_id", "size", "source_size", "target", (_copies(ROUNDS) * F.col("size")).cast("bigint").alias("taken")
    )
