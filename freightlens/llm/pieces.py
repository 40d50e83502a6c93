"""SentencePiece encoding and decoding of whole columns with numpy.

Texts are cut before each run of spaces, since no piece spans that place, and each
distinct word of a batch is encoded once. Words of equal length advance together, one
row each of a matrix. Piece strings are found by hashing substrings and probing the
sorted hashes of all pieces.

A unigram model takes the segmentation with the best total score (Viterbi: at each
position, a vectorised maximum over the pieces that end there stores a backpointer). A
byte-pair model defines another result: the best-scoring neighbouring pair merges first,
again and again. There the same matrices hold the pairs, and each step merges one pair
in every word.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.llm.common import read_documents, whole_text

SPACE = "▁"
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")

# Words up to this length advance together; longer ones are rare and merge by a heap.
MATRIX_LENGTH = 64

# Encoded words kept for later texts; beyond this number the store starts anew.
KNOWN_WORDS = 200_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_NONE = -1e30


def _codes(words: list[str]) -> np.ndarray:
    """Code points of equally long words, one row each."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).reshape(len(words), -1).astype(np.uint64)


class PieceModel:
    """A SentencePiece vocabulary: strings, scores, and how to apply them."""

    def __init__(self, pieces: list[str], scores: list[float], byte_ids: dict[int, int], unknown: int, unigram: bool, special: set[int] = frozenset()):
        self.pieces, self.scores, self.unknown, self.unigram, self.special = pieces, np.array(scores), unknown, unigram, special
        self.byte_ids, self.bytes = byte_ids, {i: b for b, i in byte_ids.items()}
        self.ids = {p: i for i, p in enumerate(pieces) if i not in special and i not in self.bytes}
        self.longest = max(map(len, self.ids), default=1)
        self.known: dict[str, bytes] = {}
        self.written = [self._written(i) for i in range(len(pieces))]
        by_length: dict[int, list[str]] = {}
        for piece in self.ids:
            by_length.setdefault(len(piece), []).append(piece)
        self.probes = {}
        for length, group in by_length.items():
            hashes = self._hash(_codes(group))
            order = np.argsort(hashes)
            self.probes[length] = hashes[order], np.array([self.ids[p] for p in group])[order]
        if not unigram:
            splits = [(self.ids[p[:k]], self.ids[p[k:]], i) for p, i in self.ids.items() for k in range(1, len(p)) if p[:k] in self.ids and p[k:] in self.ids]
            left, right, merged = np.array(splits or [(0, 0, 0)], dtype=np.int64).T
            keys = left * len(pieces) + right
            order = np.argsort(keys)
            self.pairs, self.merged = keys[order], merged[order]

    @classmethod
    def load(cls, content: bytes) -> PieceModel:
        """The model from the bytes of its file."""
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(content)
        spec = model.normalizer_spec
        if spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.add_dummy_prefix:
            raise ValueError("only models that keep texts as they are and add a leading space are supported")
        reader = sentencepiece.SentencePieceProcessor(model_proto=content)
        ids = range(reader.get_piece_size())
        special = {i for i in ids if reader.is_control(i) or reader.is_unknown(i) or reader.is_unused(i)}
        byte_ids = {int(reader.id_to_piece(i)[1:-1], 16): i for i in ids if reader.is_byte(i)}
        return cls([reader.id_to_piece(i) for i in ids], [reader.get_score(i) for i in ids], byte_ids, reader.unk_id(), model.trainer_spec.model_type == 1, special)

    @staticmethod
    def _hash(codes: np.ndarray) -> np.ndarray:
        out = np.zeros(len(codes), dtype=np.uint64)
        for k in range(codes.shape[1]):
            out = (out ^ codes[:, k]) * _BASE
            out ^= out >> np.uint64(29)
        return out

    def _find(self, codes: np.ndarray) -> np.ndarray:
        """Piece id of each row, or -1."""
        if codes.shape[1] not in self.probes:
            return np.full(len(codes), -1)
        hashes, ids = self.probes[codes.shape[1]]
        wanted = self._hash(codes)
        at = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
        return np.where(hashes[at] == wanted, ids[at], -1)

    def _spelled(self, char: str) -> list[int]:
        """Ids of a character that is no piece: its bytes, or the unknown piece."""
        return [self.byte_ids[b] for b in char.encode("utf-8", "replace")] if self.byte_ids else [self.unknown]

    def _best_paths(self, words: list[str]) -> list[list[int]]:
        """Viterbi over equally long words."""
        codes, n = _codes(words), len(words)
        length = codes.shape[1]
        best = np.full((n, length + 1), _NONE)
        best[:, 0] = 0
        step, piece = np.ones((n, length + 1), dtype=np.int64), np.full((n, length + 1), -1)
        worst = (self.scores.min() if len(self.scores) else 0) - 10
        for end in range(1, length + 1):
            best[:, end] = best[:, end - 1] + worst
            for size in range(1, min(end, self.longest) + 1):
                found = self._find(codes[:, end - size : end])
                score = np.where(found >= 0, best[:, end - size] + self.scores[found], _NONE)
                better = score > best[:, end]
                best[better, end], step[better, end], piece[better, end] = score[better], size, found[better]
        out = []
        for row, word in enumerate(words):
            ids, end = [], length
            while end:
                found = piece[row, end]
                ids.append([int(found)] if found >= 0 else self._spelled(word[end - 1]))
                end -= step[row, end]
            out.append([i for part in reversed(ids) for i in part])
        return out

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Piece that two neighbours form, or -1."""
        keys = np.where((left >= 0) & (right >= 0), left * len(self.pieces) + right, -1)
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.merged[at], -1)

    def _merged_words(self, words: list[str]) -> list[list[int]]:
        """Best pair first, over equally long words; of equal pairs, the leftmost."""
        codes = _codes(words)
        n, length = codes.shape
        ids = self._find(codes.reshape(-1, 1)).reshape(n, length)
        # A character that is no piece keeps its place as -2 minus its position.
        ids = np.where(ids >= 0, ids, -2 - np.arange(length))
        out: list[list[int]] = [[] for _ in words]
        rows = np.arange(n)
        into = self._merge_of(ids[:, :-1], ids[:, 1:])
        while True:
            scores = np.where(into >= 0, self.scores[into], -np.inf) if into.shape[1] else np.zeros((len(ids), 0))
            at = scores.argmax(axis=1) if into.shape[1] else np.zeros(len(ids), dtype=np.int64)
            going = into[np.arange(len(ids)), at] >= 0 if into.shape[1] else np.zeros(len(ids), dtype=bool)
            for row, word_ids in zip(rows[~going], ids[~going]):
                out[row] = [x for i in word_ids for x in ([int(i)] if i >= 0 else self._spelled(words[row][-2 - i]))]
            if not going.any():
                return out
            ids, into, at, rows = ids[going], into[going], at[going], rows[going]
            every = np.arange(len(ids))
            ids[every, at] = into[every, at]
            keep = np.ones(ids.shape, dtype=bool)
            keep[every, at + 1] = False
            ids = ids[keep].reshape(len(ids), -1)
            keep = np.ones(into.shape, dtype=bool)
            keep[every, at] = False
            into = into[keep].reshape(len(ids), -1)
            for near in (at - 1, at):
                inside = (near >= 0) & (near < into.shape[1])
                row, col = every[inside], near[inside]
                into[row, col] = self._merge_of(ids[row, col], ids[row, col + 1])

    def _merged_long(self, word: str) -> list[int]:
        """One long word, by a heap of its pairs."""
        ids = [self.ids.get(c, -1) for c in word]
        ends, after, before = list(range(1, len(word) + 1)), list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        heap: list[tuple[float, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(word):
                found = self.ids.get(word[i : ends[after[i]]], -1) if ends[after[i]] - i <= self.longest else -1
                if found >= 0 and ids[i] >= 0 and ids[after[i]] >= 0:
                    heapq.heappush(heap, (-self.scores[found], i, ends[after[i]], found))

        for i in range(len(word) - 1):
            offer(i)
        gone = bytearray(len(word))
        while heap:
            _, i, end, found = heapq.heappop(heap)
            if gone[i] or after[i] >= len(word) or ends[after[i]] != end:
                continue
            j = after[i]
            gone[j], ids[i], ends[i], after[i] = 1, found, end, after[j]
            if after[i] < len(word):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [x for i, c in enumerate(word) if not gone[i] for x in ([ids[i]] if ids[i] >= 0 else self._spelled(c))]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text; an empty text has none."""
        cut = [_WORDS.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        known = self.known
        by_length: dict[int, list[str]] = {}
        for word in {w for words in cut for w in words if w not in known}:
            by_length.setdefault(len(word), []).append(word)
        for length, words in by_length.items():
            if self.unigram:
                found = self._best_paths(words)
            elif length <= MATRIX_LENGTH:
                found = self._merged_words(words)
            else:
                found = map(self._merged_long, words)
            # As bytes, a word's ids take a third of an array's memory and join faster.
            known.update((w, np.array(ids, dtype=np.int32).tobytes()) for w, ids in zip(words, found))
        return [np.frombuffer(b"".join(map(known.__getitem__, words)), dtype=np.int32) for words in cut]

    def _written(self, i: int) -> bytes:
        """What a piece adds to a decoded text."""
        if i in self.bytes:
            return bytes([self.bytes[i]])
        if i == self.unknown:
            return "⁇".encode()
        return b"" if i in self.special else self.pieces[i].replace(SPACE, " ").encode("utf-8", "replace")

    def decode(self, ids: np.ndarray) -> str:
        """The text that was encoded; unknown pieces read as U+2047."""
        text = b"".join(map(self.written.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


# Characters encoded at a time, so that a task's memory does not follow the batch's texts.
BATCH_CHARS = 1_000_000


def groups(texts: pd.Series) -> Iterator[pd.Series]:
    """The texts in order, in groups of about ``BATCH_CHARS`` characters."""
    for _, group in texts.groupby(texts.str.len().cumsum() // BATCH_CHARS, sort=False):
        yield group


def encoded(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """Each row of ``docs`` as column ``doc``, with its ``pieces`` and the text ``decoded`` from them.

    A null text counts as empty and has no pieces. The model file is read once and sent
    with the tasks, so executors need not see it.
    """
    with open(model_file, "rb") as file:
        content = file.read()

    @F.pandas_udf("struct<pieces:array<int>,decoded:string>")
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = PieceModel.load(content)
        # Each group is handed back at once, so a worker never holds a whole batch's results.
        for group in (group for texts in batches for group in groups(texts)):
            ids = model.encode(list(group))
            yield pd.DataFrame({"pieces": ids, "decoded": [model.decode(x) for x in ids]})

    rows = docs.select(F.struct("*").alias("doc"), apply(whole_text(docs[text_col])).alias("out"))
    return rows.select("doc", "out.pieces", "out.decoded")


def default_model() -> str:
    """The byte-pair model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces, and whether decoding them gives back its text."""
    rows = encoded(read_documents(spark, folder).select("doc_id", "text"), default_model())
    same = F.col("decoded") == whole_text("doc.text")
    return rows.select("doc.doc_id", F.size("pieces").cast("bigint").alias("n_pieces"), "pieces", same.alias("restored"))
