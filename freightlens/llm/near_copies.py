"""Near-duplicate documents by Order MinHash, verified by alignment.

A text is the sequence of its five-word shingles, each labelled with how often it came
before. Every sketch hashes the labelled shingles, takes the two smallest, and keeps them
in the order of the text, so it reflects what two texts share and in which order. Texts
that agree in a sketch become candidates. A banded alignment of their shingles then
settles each pair: aligned shingles over all distinct positions must reach 0.8.

Exact copies are set aside first and only one of each takes part. Within a bucket every
text is compared with the first one alone, so a bucket of any size gives one pair per
member. Texts unlike the first may still be like each other, as where a widespread
passage fills the bucket. They go on to new buckets, keyed by the smallest hashes of what
the first text lacks, and are compared there in the same way, until no bucket holds two.
Links are joined to classes by passing on the smallest id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from freightlens.llm.common import read_documents, saved, whole_text
from freightlens.llm.pieces import BATCH_CHARS

SHINGLE_WORDS = 5
SIMILAR_FROM = 0.8

# Sketches per text. At similarity 0.8 one sketch agrees in about six of ten cases.
SKETCHES = 12

# Hashes that one text draws at a time, so that memory does not follow its length twelvefold.
SKETCH_CELLS = 1_000_000

# Orders by which buckets choose the text that the others are compared with.
TURNS = 6

# New buckets that a text gets for each first text it is unlike in the first round. Later
# it gets one, inside the bucket it comes from, so buckets and work shrink round by round.
REST_KEYS = 4

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: np.ndarray) -> np.ndarray:
    """One hash for each five neighbouring words; a shorter text is one shingle."""
    words = np.asarray(words, dtype=np.int64).view(np.uint64)
    size = min(SHINGLE_WORDS, len(words))
    out = np.zeros(len(words) - size + 1 if size else 0, dtype=np.uint64)
    for k in range(size):
        out = _mixed(out * _MIX + words[k : k + len(out)])
    return out


def labelled(grams: np.ndarray) -> np.ndarray:
    """Shingle hashes that also tell the first occurrence from the second, and so on."""
    order = np.argsort(grams, kind="stable")
    ranked = grams[order]
    new = np.r_[True, ranked[1:] != ranked[:-1]]
    firsts = np.flatnonzero(new)
    nth = np.arange(len(grams)) - np.repeat(firsts, np.diff(np.r_[firsts, len(grams)]))
    out = np.empty_like(grams)
    out[order] = _mixed(ranked + nth.astype(np.uint64) * _MIX)
    return out


def sketch(words: np.ndarray) -> np.ndarray:
    """Bucket keys of a text with at least one word: one per sketch, then one per neighbouring two."""
    grams = labelled(shingles(words))
    seeds = _mixed(np.arange(1, SKETCHES + 1, dtype=np.uint64))[:, None]
    keys = []
    # Short texts draw all sketches at once, long ones a few at a time.
    for some in np.array_split(seeds, min(SKETCHES, 1 + len(grams) * SKETCHES // SKETCH_CELLS)):
        drawn, every = _mixed(grams ^ some), np.arange(len(some))
        first = drawn.argmin(axis=1)
        low = drawn[every, first]
        if len(grams) > 1:
            drawn[every, first] = np.iinfo(np.uint64).max
        second = drawn.argmin(axis=1)
        other = drawn[every, second]
        in_order = first <= second
        keys.append(_mixed(np.where(in_order, low, other) * _MIX + np.where(in_order, other, low)))
    keys = np.concatenate(keys) ^ np.arange(SKETCHES, dtype=np.uint64)
    both = _mixed(keys * _MIX + np.roll(keys, 1))
    return np.r_[keys, both].view(np.int64)


def hashed(texts: list[str]) -> pd.DataFrame:
    """``key``, ``words`` and ``buckets`` of each text.

    The key is a 128-bit digest of the word sequence, null without a word; words are
    hashed to 32 bits.
    """
    # Without an argument, bytes split at the six ASCII white-space characters.
    cut = [text.encode("utf-8", "replace").split() for text in texts]
    every = pd.util.hash_array(np.array([w for words in cut for w in words], dtype=object)).astype(np.uint32).view(np.int32)
    words = np.split(every, np.cumsum([len(ws) for ws in cut])[:-1])
    return pd.DataFrame({
        "key": [hashlib.md5(b" ".join(ws)).digest() if ws else None for ws in cut],
        "words": words,
        "buckets": [sketch(hashes) if len(hashes) else np.zeros(0, np.int64) for hashes in words],
    })


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``id``, ``digest`` and ``text`` with what :func:`hashed` makes of the text in its place.

    Each group of about ``BATCH_CHARS`` bytes is handed back at once, so a worker never
    holds the strings, words or results of a whole batch.
    """
    for batch in batches:
        group = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False), dtype=np.int64) // BATCH_CHARS
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        for start, end in zip(starts, np.r_[starts[1:], len(group)]):
            rows = batch.slice(start, end - start)
            found = hashed(rows["text"].to_pylist())
            yield pa.RecordBatch.from_pydict({
                "id": rows["id"], "digest": rows["digest"],
                "key": pa.array(found["key"], pa.binary()),
                "words": pa.array(found["words"], pa.list_(pa.int32())),
                "buckets": pa.array(found["buckets"], pa.list_(pa.int64())),
            })


def _aligned_in_band(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """Longest common subsequence of two arrays along diagonals up to ``band`` from the corner lines."""
    low, high = min(0, len(b) - len(a)) - band, max(0, len(b) - len(a)) + band
    width = high - low + 1
    padded = np.zeros(len(a) + width + len(b), dtype=np.uint64)
    valid = np.zeros(len(padded), dtype=bool)
    # Cell d of row i stands for position i + low + d of b; the padding keeps indexes positive.
    shift = -low
    padded[shift : shift + len(b)] = b
    valid[shift : shift + len(b)] = True
    best = np.zeros(width + 1, dtype=np.int32)
    for i, x in enumerate(a):
        here = (padded[i : i + width] == x) & valid[i : i + width]
        best[:-1] = np.maximum.accumulate(np.maximum(best[:-1] + here, best[1:]))
        best[-1] = best[-2]
    return int(best[-2])


def similarity(words_a: np.ndarray, words_b: np.ndarray) -> float:
    """Aligned shingles of two texts over all their shingles, each aligned pair counted once.

    Shingles shared in any order bound the result, so pairs below the threshold by that
    bound are not aligned and get the bound. Others are aligned within a band as wide as
    any pair at the threshold can need.
    """
    a, b = shingles(words_a), shingles(words_b)
    whole = len(a) + len(b)
    la, lb = labelled(a), labelled(b)
    _, at_a, at_b = np.intersect1d(la, lb, assume_unique=True, return_indices=True)
    shared = len(at_a)
    bound = shared / (whole - shared) if whole > shared else 1.0
    if bound < SIMILAR_FROM or (np.diff(at_b[np.argsort(at_a)]) > 0).all():
        return bound
    least = min(len(a), len(b))
    differ = np.flatnonzero(a[:least] != b[:least])
    start = int(differ[0]) if len(differ) else least
    a, b = a[start:], b[start:]
    least = min(len(a), len(b))
    differ = np.flatnonzero(a[len(a) - least :][::-1] != b[len(b) - least :][::-1])
    end = int(differ[0]) if len(differ) else least
    a, b = a[: len(a) - end], b[: len(b) - end]
    # At the threshold, at most this many shingles of both texts together stay unaligned.
    band = int((1 - SIMILAR_FROM) / (1 + SIMILAR_FROM) * whole) + 1
    for width in (min(32, band), band):
        aligned = start + end + (_aligned_in_band(a, b, width) if len(a) and len(b) else 0)
        if aligned / (whole - aligned) >= SIMILAR_FROM:
            break
    return aligned / (whole - aligned)


def rest_buckets(words: np.ndarray, first: np.ndarray, first_key: bytes, within: int) -> np.ndarray:
    """Bucket keys from the shingles of a text that ``first`` lacks; none if it lacks none.

    ``within`` is the bucket that both come from, 0 in the first round.
    """
    rest = np.setdiff1d(labelled(shingles(words)), labelled(shingles(first)), assume_unique=True)
    if not len(rest):
        return np.zeros(0, np.int64)
    start = _mixed(np.frombuffer(first_key[:8], dtype=np.uint64) ^ np.array([within], np.int64).view(np.uint64))
    seeds = _mixed(start + np.arange(1, (1 if within else REST_KEYS) + 1, dtype=np.uint64))
    # One seed at a time, so that memory does not follow the text's length fourfold.
    return np.unique(np.array([_mixed(rest ^ seed).min() ^ seed for seed in seeds])).view(np.int64)


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    none = np.zeros(0, np.int64)
    for rows in batches:
        out = []
        for a, b, in_a, in_b, words_a, words_b in rows[["a", "b", "in_a", "in_b", "words_a", "words_b"]].itertuples(index=False):
            score = similarity(words_a, words_b)
            unlike = score < SIMILAR_FROM
            rest_a = rest_buckets(words_a, words_b, b, in_a[0]) if unlike and len(in_a) else none
            rest_b = rest_buckets(words_b, words_a, a, in_b[0]) if unlike and len(in_b) else none
            out.append((a, b, score, rest_a, rest_b))
        yield pd.DataFrame(out, columns=["a", "b", "similarity", "rest_a", "rest_b"])


def classes(links: DataFrame) -> DataFrame:
    """``id`` and ``class`` of every linked text, the smallest id it is connected to.

    Each round every text takes the smallest class among its neighbours, then the class
    of that class. A text with many neighbours is summed up before the shuffle.
    """
    links = saved(links.select("a", "b"), "copy-links")
    links = links.union(links.select("b", "a"))
    found = saved(links.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("class")), "copy-classes")
    while True:
        near = links.join(found.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("class").alias("near"))
        lower = found.join(near, "id").select("id", F.col("class").alias("before"), F.least("class", "near").alias("class"))
        top = found.select(F.col("id").alias("class"), F.col("class").alias("top"))
        lower = saved(lower.join(top, "class").select("id", "before", F.least("class", "top").alias("class")), "copy-classes")
        found = lower.drop("before")
        if lower.where("class < before").isEmpty():
            return found


def hashed_texts(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Every row's ``id`` and the ``digest`` of its text, with what :func:`hashed` makes of it.

    Texts are read and cut into words once; all later steps use this table.
    """
    text = whole_text(docs[text_col])
    rows = docs.select(docs[id_col].alias("id"), F.unhex(F.md5(text)).alias("digest"), text.alias("text"))
    made = StructType.fromDDL("digest binary, key binary, words array<int>, buckets array<long>")
    return saved(rows.mapInArrow(_hashed, StructType([rows.schema["id"], *made])), "hashed-texts")


def _candidates(members: DataFrame, turn: Column, within: Column) -> DataFrame:
    """Pairs ``a``, ``b`` of each bucket's first text, by ``turn``, with every other one.

    A text goes on if it is unlike the other, was not the first, and the bucket holds a
    third. Then ``in_a`` or ``in_b`` has ``within`` for it, else an empty array.
    """
    turn = F.struct(turn.alias("turn"), "id")
    firsts = members.groupBy("bucket").agg(F.min(turn).alias("first"), F.max(turn).alias("last"), F.count("*").alias("n")).where("first < last")
    firsts = firsts.select("bucket", F.col("first.id").alias("first"), (F.col("n") > 2).alias("more"))
    pairs = members.join(firsts.hint("merge"), "bucket").where("first != id")
    pairs = pairs.select(
        F.least("first", "id").alias("a"), F.greatest("first", "id").alias("b"),
        F.when(F.col("more") & (F.col("id") < F.col("first")), within).alias("in_a"),
        F.when(F.col("more") & (F.col("id") > F.col("first")), within).alias("in_b"),
    )
    return pairs.groupBy("a", "b").agg(*(F.array_compact(F.array(F.max(x))).alias(x) for x in ("in_a", "in_b")))


def _words_of(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """The rows of ``words`` that ``pairs`` need, saved."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    return saved(words.join(needed.hint("merge"), "key", "left_semi"), "copy-words")


def _judged(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """``pairs`` with their ``similarity`` and the further buckets of texts that go on, saved."""
    of = lambda side: words.select(F.col("key").alias(side), F.col("words").alias(f"words_{side}"))
    both = pairs.join(of("a"), "a").join(of("b"), "b")
    checked = both.mapInPandas(_compared, "a binary, b binary, similarity double, rest_a array<long>, rest_b array<long>")
    return saved(checked, "copy-comparisons")


def links(texts: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of keys whose texts are near copies, with their ``similarity``.

    ``texts`` has ``key``, ``words`` and ``buckets``; rows with one key count once.
    """
    sketched = saved(texts.select("key", "buckets").dropDuplicates(["key"]), "copy-sketches")
    members = sketched.select(F.col("key").alias("id"), F.posexplode("buckets").alias("sketch", "bucket"))
    # Buckets take turns in which text is first, so a pair that shares several buckets is
    # compared, or linked by way of others, even if one text is like only one of them.
    pairs = saved(_candidates(members, F.xxhash64("id", F.col("sketch") % TURNS), F.lit(0).cast("bigint")), "copy-candidates")
    # Copies are combined before the shuffle, so a text with very many is one row a task.
    words = _words_of(pairs, texts.groupBy("key").agg(F.any_value("words").alias("words")))
    latest = done = _judged(pairs, words)
    while True:
        side = lambda x: latest.select(F.col(x).alias("id"), F.explode(f"rest_{x}").alias("bucket"))
        # Buckets are both summed up and joined, so their texts are listed once beforehand.
        members = saved(side("a").unionByName(side("b")).distinct(), "copy-members")
        # Every round compares new pairs only, so the rounds come to an end.
        pairs = _candidates(members, F.xxhash64("id", "bucket"), F.col("bucket")).join(done.select("a", "b"), ["a", "b"], "left_anti")
        pairs = saved(pairs, "copy-candidates")
        if pairs.isEmpty():
            return done.where(F.col("similarity") >= SIMILAR_FROM).select("a", "b", "similarity")
        # Only texts of one round's pairs can be in the next one's.
        words = _words_of(pairs, words)
        latest = _judged(pairs, words)
        done = done.unionByName(latest)


def near_copies(texts: DataFrame) -> DataFrame:
    """One row per distinct word sequence of :func:`hashed_texts`: its ``key``; ``class_key``,
    shared by all that near copies connect; ``class_id`` and ``class_digest``, of the document
    with the smallest id in the class; and ``first``, whether this sequence has that document.

    Texts without a word are left out; they are no copies of each other. Null ids count
    only where a class has no other.
    """
    texts = texts.where("key is not null")
    document = F.struct(F.col("id").isNull().alias("no_id"), "id", "digest")
    found = classes(links(texts)).withColumnRenamed("id", "key")
    texts = saved(texts.groupBy("key").agg(F.min(document).alias("document")), "distinct-texts")
    # A text with several documents is one row here, and one with no near copy is its own class.
    texts = texts.join(found, "key", "left").withColumn("class_key", F.coalesce("class", "key"))
    tops = texts.groupBy("class_key").agg(F.min(F.struct("document", "key")).alias("top"))
    return texts.join(tops, "class_key").select(
        "key", "class_key", F.col("top.document.id").alias("class_id"), F.col("top.document.digest").alias("class_digest"),
        (F.col("top.key") == F.col("key")).alias("first"),
    )


def without_copies(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each class of near copies, columns unchanged.

    It is the one with the smallest id; of rows alike in id and words, one stays. Rows
    without a word all stay.
    """
    found = near_copies(hashed_texts(docs, text_col, id_col))
    # One key without nulls lets the join and the choice among repeated rows share a shuffle.
    kept = saved(found.where("first").select(F.struct(F.col("class_id").alias("id"), F.col("class_digest").alias("digest")).alias("key")), "copy-survivors")
    text = whole_text(docs[text_col])
    key = F.struct(docs[id_col].alias("id"), F.unhex(F.md5(text)).alias("digest"))
    rows = docs.select(F.struct("*").alias("doc"), key.alias("key"), text.rlike(r"[^\x20\x09-\x0D]").alias("worded"))
    one = rows.where("worded").join(kept.hint("merge"), "key", "left_semi").dropDuplicates(["key"])
    return one.select("doc.*").unionByName(rows.where("not worded").select("doc.*"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the id of its class of near copies; alone in it, its own id."""
    texts = hashed_texts(read_documents(spark, folder))
    found = saved(near_copies(texts).select("key", "class_id"), "copy-classes")
    rows = texts.select(F.col("id").alias("doc_id"), "key").join(found, "key", "left")
    return rows.select("doc_id", F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"))
