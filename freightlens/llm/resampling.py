"""Drawing documents that resemble a target, by importance resampling.

Every run of neighbouring words is a feature, hashed to one of a fixed number of buckets.
A bucket's gain is the log of how much more frequent it is in the target than in the
corpus, and a document's weight is the sum over its features. Adding Gumbel noise to the
weights and keeping the highest scores draws documents without replacement, each with a
chance in proportion to its importance.

Features are counted over many texts at once: texts are joined with a separator, one
pass of a regular expression finds all their words, and each word's place tells its text.
Runs that would cross from one text to the next are masked before the counts.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.llm.common import numbered, read_documents, saved, whole_text
from freightlens.llm.pieces import groups

BUCKETS = 10_000

# Documents need this many words to be drawn.
LEAST_WORDS = 20

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def features(texts: list[bytes], longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of one word, two words, and so on: each run's text and its hash.

    The hash is the CRC-32 of the run's lower-case words, joined by a space.
    """
    joined = b"\n".join(texts).lower()
    ends = np.cumsum([len(text) + 1 for text in texts])
    spans = np.array([m.span() for m in _WORD.finditer(joined)], np.int64).reshape(-1, 2)
    words = [joined[a:b] for a, b in spans.tolist()]
    of = np.searchsorted(ends, spans[:, 0], side="right")
    hashes = list(map(zlib.crc32, words))
    yield of, np.array(hashes, np.int64)
    for size in range(2, longest + 1):
        # A checksum goes on from that of the words before.
        hashes = list(map(zlib.crc32, words[size - 1 :], map(zlib.crc32, repeat(b" "), hashes)))
        whole = of[: len(hashes)] == of[size - 1 :]
        yield of[size - 1 :][whole], np.array(hashes, np.int64)[whole]


def bucket_counts(docs: DataFrame, longest: int = 1, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(BUCKETS, np.int64)
        for rows in batches:
            for texts in groups(rows["text"]):
                for _, hashes in features(list(texts), longest):
                    counts += np.bincount(hashes % BUCKETS, minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"bucket": used, "n": counts[used]})

    rows = docs.select(whole_text(docs[text_col]).cast("binary").alias("text")).mapInPandas(count, "bucket int, n long")
    counts = np.zeros(BUCKETS, np.int64)
    # At most one row for each bucket.
    for r in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r["bucket"]] = r["n"]
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's log ratio of target to corpus frequency in thousandths, rounded down."""
    s, t = corpus.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, that depends on the id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    drawn = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(drawn)))


def weighted(docs: DataFrame, gain: np.ndarray, longest: int = 1, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every row."""

    @F.pandas_udf("struct<n_words:long,n_features:long,weight:long>")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in (group for batch in batches for group in groups(batch)):
            words, weight = None, np.zeros(len(texts))
            n = np.zeros(len(texts), np.int64)
            for of, hashes in features(list(texts), longest):
                found = np.bincount(of, minlength=len(texts))
                words = found if words is None else words
                n += found
                # Sums of whole numbers stay exact in doubles.
                weight += np.bincount(of, gain[hashes % BUCKETS], len(texts))
            yield pd.DataFrame({"n_words": words, "n_features": n, "weight": weight.astype(np.int64)})

    rows = docs.select(docs[id_col].alias("doc_id"), weigh(whole_text(docs[text_col]).cast("binary")).alias("of"))
    return rows.select("doc_id", "of.*")


def resampled(
    docs: DataFrame, target: DataFrame, percent: int, seed: int, longest: int = 1, text_col: str = "text", id_col: str = "doc_id"
) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of ``docs``.

    Of the documents with at least ``LEAST_WORDS`` words, ``percent`` in a hundred are
    drawn: those with the highest scores, ranked from 1, ties to the smaller id. The rank
    of all others is null. ``target`` has its texts in ``text_col`` too. A null text has no
    words; a null id comes first among equal scores; repeated rows are drawn one by one.
    """
    gain = gains(bucket_counts(docs, longest, text_col), bucket_counts(target, longest, text_col))
    rows = weighted(docs, gain, longest, text_col, id_col)
    rows = saved(rows.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)), "resampling-scores")
    long_enough = F.col("n_words") >= LEAST_WORDS
    ranked = numbered(rows.where(long_enough), "resampling-ranks", F.desc("score"), "doc_id")
    drawn = ranked.count() * percent // 100
    ranked = ranked.withColumn("rank", F.when(F.col("number") < drawn, F.col("number") + 1)).drop("number")
    return ranked.unionByName(rows.where(~long_enough).withColumn("rank", F.lit(None).cast("bigint"))).drop("n_words")


def document_draw(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight and score against the benchmark's texts, and its rank among the tenth that is drawn."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet").select("text")
    docs = read_documents(spark, folder).select("doc_id", "text")
    return resampled(docs, benchmark, percent=10, seed=2024)
