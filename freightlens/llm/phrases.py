"""Phrases whose words stand together more often than their parts suggest.

Phrases are counted by size, two words first, and only those that begin and end with a
frequent phrase are counted at the next size: a phrase is never more frequent than its
parts. Each block of texts fills a counting quotient filter of its own. A phrase is packed
into one number, that of its first words times the vocabulary plus that of its last word,
and an invertible permutation spreads the numbers evenly. The leading bits, the quotient,
name the part of the filter and are not stored; the remainder is kept whole, so no two
phrases are ever confused. Blocks' filters are sorted, and all blocks' copies of one part
merge in one task, which tells each block the phrases that go on.

Words are merged in parts as well, by their hash, and each language's word gets a number
of its own, so phrases of several languages share the filters. After each size a block
keeps only the places where its phrases can still grow, so little is sent around again.
No vocabulary or phrase list is sent to all tasks.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlens.llm.common import read_documents, saved, whole_text
from freightlens.llm.pieces import groups

# Marks that no phrase spans.
BREAKS = b".,;:!?\n\x0b\x0c\r"
_TOKENS = re.compile(b"[^ \t.,;:!?\n-\r]+|[.,;:!?\n-\r]")

# Words of one block, whose filter a task holds at a time.
BLOCK_WORDS = 750_000

# Bytes of a word's number; phrases take eight.
ID_BYTES = 4

# Entries that one part of the merged filters holds at most, and the fewest parts.
PART_ENTRIES = 1_000_000
LEAST_PARTS = 512

# Candidates of a language are ranked in this many groups before the best meet.
RANKING_GROUPS = 64

_FACTORS = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93

_BLOCKS = "langs array<string>, words array<binary>, keys array<binary>, counts array<binary>, totals array<long>, ids binary"
_DEALT = "block long, part long, lang string, words binary, keys binary, counts binary"
_KNOWN = "block long, keys binary, numbers binary, lang array<string>, word array<binary>, number array<long>, n array<long>"
_TEXTS = "block long, firsts binary, lasts binary"
_COUNTED = "block long, part long, keys binary, counts binary"
_MERGED = "block long, keys array<long>, numbers array<long>, counts array<long>"


@dataclass(frozen=True)
class Packing:
    """How phrases of one size become a quotient and a remainder."""

    words: int
    bits: int
    part_bits: int

    @classmethod
    def of(cls, phrases: int, words: int, parts: int) -> Packing:
        """For phrases that are one of ``phrases`` shorter ones and one of ``words`` words."""
        bits = max((phrases * words).bit_length(), parts.bit_length())
        if bits > 64:
            raise OverflowError("phrases do not fit 64 bits: ask for a higher frequency")
        return cls(words, bits, parts.bit_length() - 1)

    def _scramble(self, x: np.ndarray, factors: tuple[int, ...]) -> np.ndarray:
        mask, half = np.uint64(2**self.bits - 1), np.uint64((self.bits + 1) // 2)
        x = (x * np.uint64(factors[0])) & mask
        x = x ^ (x >> half)
        return (x * np.uint64(factors[1])) & mask

    @property
    def rest(self) -> np.uint64:
        """Bits of a remainder."""
        return np.uint64(self.bits - self.part_bits)

    def mixed(self, phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Phrases packed and scrambled."""
        return self._scramble(phrases.astype(np.uint64) * np.uint64(self.words) + words.astype(np.uint64), _FACTORS)

    def packed(self, mixed: np.ndarray) -> np.ndarray:
        """Phrases as they were before :meth:`mixed` scrambled them."""
        return self._scramble(mixed, tuple(pow(f, -1, 2**64) for f in reversed(_FACTORS)))

    def parts(self, mixed: np.ndarray) -> np.ndarray:
        """Quotients."""
        return mixed >> self.rest

    def remainders(self, mixed: np.ndarray) -> np.ndarray:
        return mixed & ((np.uint64(1) << self.rest) - np.uint64(1))

    def whole(self, parts: np.ndarray, remainders: np.ndarray) -> np.ndarray:
        """Scrambled phrases from their quotients and remainders."""
        return (parts.astype(np.uint64) << self.rest) | remainders.astype(np.uint64)


def _bytes_of(numbers: np.ndarray, width: int = 8) -> bytes:
    """Numbers from 0, all lowest bytes first. Most are small, so their higher bytes are zeros and compress to next to nothing."""
    return numbers.astype(f"<i{width}", copy=False).view(np.uint8).reshape(-1, width).T.tobytes()


def _numbers_of(content: bytes, width: int = 8) -> np.ndarray:
    """The numbers that :func:`_bytes_of` wrote."""
    return np.ascontiguousarray(np.frombuffer(content, np.uint8).reshape(width, -1).T).view(f"<i{width}").ravel()


def _block(known: dict[str, dict[bytes, int]], ids: list[np.ndarray]) -> pd.DataFrame:
    """One row: a block's words by language, with their numbers and counts, and its texts as word numbers."""
    whole = np.concatenate(ids)
    counts, langs = np.bincount(whole), []
    for lang, by_word in known.items():
        words = [word for word, i in by_word.items() if i]
        keys = np.fromiter(filter(None, by_word.values()), np.int64, len(words))
        if words:
            langs.append((lang, b" ".join(words), _bytes_of(keys, ID_BYTES), _bytes_of(counts[keys], ID_BYTES), counts[keys].sum()))
    columns = map(list, zip(*langs)) if langs else [[]] * 5
    return pd.DataFrame([[*columns, _bytes_of(whole, ID_BYTES)]], columns=["langs", "words", "keys", "counts", "totals", "ids"])


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts as blocks of word numbers; 0 stands between pieces and texts."""

    def fresh() -> tuple[defaultdict, list]:
        numbers = count(1)
        breaks = {bytes([b]): 0 for b in BREAKS}
        return defaultdict(lambda: defaultdict(numbers.__next__, breaks)), []

    known, ids = fresh()
    for rows in batches:
        for group in groups(rows["text"]):
            for lang, texts in group.groupby(rows["lang"]):
                tokens = _TOKENS.findall(b"\n".join(texts).lower())
                ids.append(np.fromiter(map(known[lang].__getitem__, tokens), np.int32, len(tokens)))
                ids.append(np.zeros(1, np.int32))
            if sum(map(len, ids)) >= BLOCK_WORDS:
                yield _block(known, ids)
                known, ids = fresh()
    if ids:
        yield _block(known, ids)


def _dealt(batches: Iterator[pd.DataFrame], parts: int) -> Iterator[pd.DataFrame]:
    """Each block's words of one language, dealt by their hash: one row for each part."""
    for rows in batches:
        for block, lang, words, *numbers in rows[["block", "langs", "words", "keys", "counts"]].itertuples(index=False):
            words = np.array(words.split(b" "), dtype=object)
            part = (pd.util.hash_array(words, categorize=False) % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            starts = np.flatnonzero(np.diff(part[order], prepend=-1))
            at = np.split(order, starts[1:])
            keys, counts = ([_bytes_of(xs[k], ID_BYTES) for k in at] for xs in (_numbers_of(x, ID_BYTES) for x in numbers))
            texts = [b" ".join(words[k]) for k in at]
            yield pd.DataFrame({"block": block, "part": part[order][starts], "lang": lang, "words": texts, "keys": keys, "counts": counts})


def _known(rows: pd.DataFrame, parts: int, least: int) -> pd.DataFrame:
    """All blocks' copies of one part's words, merged: a row with the frequent ones, then their numbers for each block that has any."""
    words = [text.split(b" ") for text in rows["words"]]
    sizes = list(map(len, words))
    keys, counts = (np.concatenate([_numbers_of(x, ID_BYTES) for x in rows[c]]) for c in ("keys", "counts"))
    of, texts = pd.factorize(np.array([w for ws in words for w in ws], dtype=object))
    lang, langs = pd.factorize(rows["lang"].to_numpy())
    # Languages may share a word's letters, but not its number.
    both, of = np.unique(of * len(langs) + np.repeat(lang, sizes), return_inverse=True)
    totals = np.zeros(len(both), np.int64)
    np.add.at(totals, of, counts)
    often = np.flatnonzero(totals >= least)
    often = often[np.argsort(-totals[often], kind="stable")]
    # Parts take turns in numbering, each from its most frequent word on, so common words have small numbers.
    numbers = np.full(len(both), -1)
    numbers[often] = np.arange(len(often)) * parts + rows["part"].iloc[0]
    out = [(None, None, None, langs[both[often] % len(langs)], texts[both[often] // len(langs)], numbers[often], totals[often])] if len(often) else []
    ends = np.cumsum(sizes)[:-1]
    for block, own, found in zip(rows["block"], np.split(keys, ends), np.split(numbers[of], ends)):
        if (found >= 0).any():
            out.append((block, _bytes_of(own[found >= 0], ID_BYTES), _bytes_of(found[found >= 0], ID_BYTES), None, None, None, None))
    return pd.DataFrame(out, columns=["block", "keys", "numbers", "lang", "word", "number", "n"]).astype({"block": "Int64"})


def _look_up(keys: np.ndarray, found: pd.DataFrame) -> np.ndarray:
    """The number of each key, or -1 where ``found`` lacks it."""
    if not len(found):
        return np.full(len(keys), -1)
    known, numbers = np.concatenate(found["keys"].to_list()), np.concatenate(found["numbers"].to_list())
    order = np.argsort(known)
    known, numbers = known[order], numbers[order]
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, numbers[at], -1)


def _numbered(block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
    """A block with its own word numbers replaced by those of the vocabulary, plus one; 0 stands for all other words."""
    ids = _numbers_of(block["ids"][0], ID_BYTES)
    numbers = np.zeros(ids.max(initial=0) + 1, np.int64)
    for keys, known in zip(found["keys"], found["numbers"]):
        numbers[_numbers_of(keys, ID_BYTES)] = _numbers_of(known, ID_BYTES) + 1
    return block[["block"]].assign(firsts=[_bytes_of(numbers[ids], ID_BYTES)], lasts=None)


def _phrases(firsts: bytes, lasts: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """A block's phrases in the order of its texts: the number of their first words, or -1 at a gap, and that of the last word.

    Without ``lasts`` the block has single words, which give its pairs.
    """
    if lasts is not None:
        return _numbers_of(firsts) - 1, _numbers_of(lasts, ID_BYTES).astype(np.int64)
    words = _numbers_of(firsts, ID_BYTES).astype(np.int64) - 1
    return np.where((words[:-1] >= 0) & (words[1:] >= 0), words[:-1], -1), words[1:]


def _grown(block: pd.DataFrame, found: pd.DataFrame, words: int) -> pd.DataFrame:
    """A block's phrases one word longer, where both shorter ones within are frequent; no row if there is none."""
    firsts, lasts = _phrases(block["firsts"][0], block["lasts"][0])
    numbers = np.where(firsts >= 0, _look_up(firsts * words + lasts, found), -1)
    firsts = np.where((numbers[:-1] >= 0) & (numbers[1:] >= 0), numbers[:-1], -1)
    # One mark is left of each gap.
    kept = (firsts >= 0) | (np.roll(firsts, 1) >= 0)
    firsts, lasts = firsts[kept], np.where(firsts >= 0, lasts[1:], 0)[kept]
    return block[["block"]].assign(firsts=[_bytes_of(firsts + 1)], lasts=[_bytes_of(lasts, ID_BYTES)])[: len(firsts)]


def _filters(batches: Iterator[pd.DataFrame], packing: Packing) -> Iterator[pd.DataFrame]:
    """Each block's counts of its phrases, one row for each part."""
    for rows in batches:
        for block, *content in rows[["block", "firsts", "lasts"]].itertuples(index=False):
            firsts, lasts = _phrases(*content)
            mixed, counts = np.unique(packing.mixed(firsts[firsts >= 0], lasts[firsts >= 0]), return_counts=True)
            parts, remainders = packing.parts(mixed).astype(np.int64), packing.remainders(mixed).view(np.int64)
            starts = np.flatnonzero(np.diff(parts, prepend=-1))
            split = lambda xs: list(map(_bytes_of, np.split(xs, starts[1:]))) if len(starts) else []
            yield pd.DataFrame({"block": block, "part": parts[starts], "keys": split(remainders), "counts": split(counts)})


def _merged(rows: pd.DataFrame, packing: Packing, least: int) -> pd.DataFrame:
    """All blocks' copies of one part, merged: a row with its frequent phrases, then one for each filter that has any."""
    sizes = rows["keys"].map(len).to_numpy() // 8
    keys, counts = (np.concatenate(list(map(_numbers_of, rows[c]))) for c in ("keys", "counts"))
    mixed = packing.whole(np.repeat(rows["part"].to_numpy(), sizes), keys)
    order = np.argsort(mixed, kind="stable")
    ranked = mixed[order]
    new = np.r_[True, ranked[1:] != ranked[:-1]]
    totals = np.add.reduceat(counts[order], np.flatnonzero(new))
    often = totals >= least
    # Parts take turns in numbering, so numbers stay small without a look at other tasks' parts.
    parts = packing.parts(ranked[new]).astype(np.int64)
    before = np.r_[0, np.cumsum(often)]
    numbers = (before[:-1] - before[np.searchsorted(parts, parts)]) * 2**packing.part_bits + parts
    packed = packing.packed(ranked[new]).view(np.int64)
    of = np.empty(len(order), np.int64)
    of[order] = np.cumsum(new) - 1
    out = [(None, packed[often], numbers[often], totals[often])]
    for block, entries in zip(rows["block"], np.split(of, np.cumsum(sizes)[:-1])):
        entries = entries[often[entries]]
        out.append((block, packed[entries], numbers[entries], None))
    out = pd.DataFrame([row for row in out if len(row[1])], columns=["block", "keys", "numbers", "counts"])
    return out.astype({"block": "Int64"})


def frequent_phrases(docs: DataFrame, least: int, longest: int, text_col: str = "text", lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """``lang``, ``phrase``, ``size`` and ``n`` of all phrases of up to ``longest`` words that occur ``least`` times, and each language's ``words``.

    Occurrences that overlap all count. A null language reads as ``und``, a null text as empty.
    """
    texts = docs.select(F.coalesce(docs[lang_col], F.lit("und")).alias("lang"), whole_text(docs[text_col]).cast("binary").alias("text"))
    blocks = texts.mapInPandas(_blocks, _BLOCKS)
    blocks = saved(blocks.withColumn("block", F.monotonically_increasing_id()), "phrase-blocks")
    totals = blocks.select(F.inline(F.arrays_zip("langs", "totals"))).groupBy(F.col("langs").alias("lang")).agg(F.sum("totals").alias("words"))
    n_parts = max(LEAST_PARTS, 1 << ((totals.agg(F.sum("words")).first()[0] or 0) // PART_ENTRIES).bit_length())

    # One shuffle counts the words and tells each block which of its own are frequent.
    dealt = blocks.select("block", F.inline(F.arrays_zip("langs", "words", "keys", "counts")))
    dealt = dealt.mapInPandas(lambda batches: _dealt(batches, n_parts), _DEALT)
    known = saved(dealt.groupBy("part").applyInPandas(lambda rows: _known(rows, n_parts, least), _KNOWN), "phrase-vocabulary")
    above = F.coalesce(F.max("number") + 1, F.lit(0))
    vocabulary = known.where("block is null").select(F.inline(F.arrays_zip("number", "lang", "word", "n")))
    n_words = vocabulary.agg(above).first()[0]
    known = known.where("block is not null").select("block", "keys", "numbers")
    texts = blocks.select("block", "ids").groupBy("block").cogroup(known.groupBy("block")).applyInPandas(_numbered, _TEXTS)
    texts = saved(texts, "phrase-texts")
    word = F.col("word").cast("string")
    phrases = [vocabulary.select("number", "lang", word.alias("phrase"), F.lit(1).alias("size"), "n")]
    n_phrases = n_words
    for size in range(2, longest + 1):
        if not n_phrases:
            break
        if size > 2:
            texts = texts.groupBy("block").cogroup(found.groupBy("block")).applyInPandas(lambda block, known: _grown(block, known, n_words), _TEXTS)
            texts = saved(texts, "phrase-texts")
        packing = Packing.of(n_phrases, n_words, n_parts)
        counted = texts.mapInPandas(lambda batches: _filters(batches, packing), _COUNTED)
        merged = counted.groupBy("part").applyInPandas(lambda rows: _merged(rows, packing, least), _MERGED)
        # Both functions run here, before the loop goes on to the next packing.
        merged = saved(merged, "phrase-survivors")
        found = merged.where("block is not null").select("block", "keys", "numbers")
        new = merged.where("block is null").select(F.inline(F.arrays_zip("keys", "numbers", "counts")))
        new = new.select("numbers", "counts", F.expr(f"keys div {n_words}").alias("number"), (F.col("keys") % n_words).alias("last"))
        last = vocabulary.select(F.col("number").alias("last"), word.alias("word"))
        new = new.join(phrases[-1].select("number", "lang", "phrase"), "number").join(last, "last")
        new = new.select(F.col("numbers").alias("number"), "lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), F.lit(size).alias("size"), F.col("counts").alias("n"))
        phrases.append(saved(new, "phrases"))
        n_phrases = phrases[-1].agg(above).first()[0]
    every = phrases[0]
    for more in phrases[1:]:
        every = every.unionByName(more)
    return every.drop("number"), totals


def _exact(column: str | Column) -> Column:
    return (F.col(column) if isinstance(column, str) else column).cast("decimal(19,0)")


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, most: int = 2000, share: int = 100, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Each language's ``most`` best phrases of two to ``longest`` words that occur ``least`` times.

    A phrase is cut where that makes its score, ``1000 * a * n / (l * r)``, lowest: ``a``
    counts the phrase, ``l`` and ``r`` its two parts, ``n`` all words of the language. A
    phrase goes where a longer one around it has at least ``share`` percent of its
    occurrences. Ties go to the more frequent, then to the first by bytes.
    """
    phrases, totals = frequent_phrases(docs, least, longest, text_col, lang_col)
    several = phrases.where("size > 1").withColumnRenamed("n", "a")
    first = lambda k: F.call_function("substring_index", F.col("phrase"), F.lit(" "), k)
    rest = lambda k: F.substring("phrase", F.length(first(k)) + 2, F.length("phrase"))
    cuts = several.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns({"first": first(F.col("cut")), "rest": rest(F.col("cut"))})
    for part, n in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(part), F.col("n").alias(n)), ["lang", part])
    cuts = cuts.join(totals.withColumnRenamed("words", "n"), "lang")
    cuts = cuts.withColumns({"over": 1000 * _exact("a") * _exact("n"), "under": _exact("l") * _exact("r")})
    cuts = cuts.withColumn("score", F.expr("over div under"))
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    # A phrase one word longer is at least as frequent as any longer one around it.
    inner = several.where("size > 2").select("lang", "a", F.explode(F.array(first(F.col("size") - 1), rest(F.lit(1)))).alias("phrase"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    scored = scored.join(inner, ["lang", "phrase"], "left").where(F.col("around").isNull() | (100 * F.col("around") < share * F.col("a")))
    scored = scored.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    by_group = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKING_GROUPS))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(by_group)).where(F.col("rank") <= most)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint"))
    return best.where(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's collocations in the ``documents`` table."""
    return collocations(read_documents(spark, folder).select("text", "lang"))
