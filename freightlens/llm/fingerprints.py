"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash over the last few bytes decides where a chunk ends, so an edit moves only
the boundaries near it. Each chunk gives one character of the signature. A fingerprint
reads ``block:signature:signature``: the average chunk size, then the signatures for it
and for twice its size. Two fingerprints compare by edit distance wherever they hold
signatures of one block size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

WINDOW = 7
SMALLEST_BLOCK = 3

# Signature characters that the block size is chosen for, and the most that there can be.
SIGNATURE = 64
LONGEST_SIGNATURE = 4 * SIGNATURE

_LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", dtype=np.uint8)
_MULTIPLIER = 0x5851F42D4C957F2D
_INVERSE = pow(_MULTIPLIER, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    """``base ** 0`` to ``base ** (n - 1)`` modulo 2 ** 64."""
    factors = np.full(n, base, dtype=np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def _signature(ends: np.ndarray, sums: np.ndarray, shrink: np.ndarray) -> str:
    """One letter per chunk; ``sums`` are prefix sums of a polynomial hash of the bytes.

    A repetitive text can end a chunk at every byte. Its last letter then stands for all
    chunks that are left.
    """
    edges = np.r_[0, ends[: LONGEST_SIGNATURE - 1], ends[-1:]] if len(ends) > LONGEST_SIGNATURE else np.r_[0, ends]
    hashes = (sums[edges[1:]] - sums[edges[:-1]]) * shrink[edges[:-1]]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return _LETTERS[(hashes >> np.uint64(58)).astype(np.int64)].tobytes().decode()


def fingerprint(text: str) -> str:
    """The fingerprint of a whole text; an empty text has empty signatures."""
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8).astype(np.uint64)
    n = len(data)
    if not n:
        return f"{SMALLEST_BLOCK}::"
    rolling = np.zeros(n, dtype=np.uint64)
    for k in range(min(WINDOW, n)):
        rolling[k:] += (data[: n - k] + np.uint64(1)) * np.uint64(pow(_MULTIPLIER, k + 1, 2**64))
    rolling = (rolling ^ (rolling >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(16)
    sums = np.r_[np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * _powers(_MULTIPLIER, n), dtype=np.uint64)]
    shrink = _powers(_INVERSE, n)

    def ends(block: int) -> np.ndarray:
        found = np.flatnonzero(rolling % np.uint64(block) == np.uint64(block - 1)) + 1
        return found if len(found) and found[-1] == n else np.r_[found, n]

    block = SMALLEST_BLOCK
    while block * SIGNATURE < n:
        block *= 2
    # Repetitive texts trigger too few boundaries; smaller blocks tell them apart.
    while block > SMALLEST_BLOCK and len(ends(block)) < SIGNATURE // 2:
        block //= 2
    return f"{block}:{_signature(ends(block), sums, shrink)}:{_signature(ends(2 * block), sums, shrink)}"


@F.pandas_udf(StringType())
def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Fingerprints of a column of texts; null reads as empty."""
    for texts in batches:
        yield texts.fillna("").map(fingerprint)


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1.

    It is one less the edit distance over the longer signature's length, the best over
    the block sizes that both hold; 0 if they share none. Equal fingerprints give 1.
    """
    pa, pb = F.split(a, ":"), F.split(b, ":")
    block_a, block_b = pa[0].cast("bigint"), pb[0].cast("bigint")

    def alike(x: Column, y: Column) -> Column:
        longer = F.greatest(F.length(x), F.length(y))
        return F.when(longer > 0, 1 - F.levenshtein(x, y) / longer).otherwise(0.0)

    return (
        F.when(a == b, 1.0)
        .when(block_a == block_b, F.greatest(alike(pa[1], pb[1]), alike(pa[2], pb[2])))
        .when(block_a == 2 * block_b, alike(pa[1], pb[2]))
        .when(block_b == 2 * block_a, alike(pa[2], pb[1]))
        .otherwise(0.0)
    )
