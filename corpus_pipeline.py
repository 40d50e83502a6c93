"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes the documents its predecessor kept and returns documents with the same
columns; the last returns their piece ids. Every stage is written to the shared folder
and read back, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.llm import line_runs, mixing, near_copies, pieces, quality
from freightlens.llm.common import read_documents, saved


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.keep_good(docs)


def no_repeated_runs(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without later copies of repeated line runs; those left without a word go.

    ``n_chars`` follows the new text where lines were removed.
    """
    rows = line_runs.without_repeated_runs(docs)
    changed = F.col("n_removed") > 0
    new = {"text": F.col("kept_text"), "n_chars": F.when(changed, F.length("kept_text")).otherwise(F.col("doc.n_chars"))}
    left = rows.where(~changed | F.col("kept_text").rlike(r"[^\x20\x09-\x0D]"))
    types = dict(docs.dtypes)
    return left.select(*(new[c].cast(types[c]).alias(c) if c in new else F.col("doc")[c].alias(c) for c in docs.columns))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near copies."""
    return near_copies.without_copies(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's id, source and pieces."""
    return pieces.encoded(docs, pieces.default_model()).select("doc.doc_id", "doc.source", "pieces")


STAGES = [
    ("quality rules", good_quality),
    ("line dedup", no_repeated_runs),
    ("near-duplicate removal", one_of_each),
    ("source mixing", mixed_sources),
    ("tokenisation", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
