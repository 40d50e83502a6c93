"""Token ids in compressed files that give up single documents.

Each document is a zstandard frame of its own: its ids as little-endian 32-bit integers.
After the documents come two frames that decompressors skip: the document ids, and the
seek table of the zstandard seekable format, with each frame's sizes and checksum. A
reader fetches the two, then only the frames it wants; ``zstd -d`` reads a file whole.

Files are ordered by document id, within and among one another. Spark writes and reads
them as it does any table, so they may lie in any store it knows, and a task that is lost
leaves no half file. Its text sink ends every row with one byte. That byte is the last of
the seek table, and fills a small frame behind every document.
"""

from __future__ import annotations

import io
import os
import re
import struct
import unicodedata
from collections.abc import Callable, Iterator
from itertools import chain, islice, pairwise
from string import ascii_lowercase, digits, punctuation
from typing import BinaryIO

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlens.llm.common import read_documents, saved, whole_text
from freightlens.llm.pieces import BATCH_CHARS
from freightlens.plans.workspace import run_folder

# Bytes of text that one file holds, about.
FILE_BYTES = 24_000_000

# Encoded words kept for later texts, and the longest that is kept.
KNOWN_WORDS = 250_000
KNOWN_LENGTH = 64

# Numbers that open frames which decompressors skip: filler, document ids, seek table.
FILLER, DOCUMENT_IDS, SEEK_TABLE = 0x184D2A50, 0x184D2A51, 0x184D2A5E
SEEKABLE = 0x8F92EAB1
CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
LABEL = np.dtype([("doc_id", "<i8"), ("known", "u1")])

_LAST_BYTE = SEEKABLE.to_bytes(4, "little")[-1:]

# Kinds of bytes. Words end at spaces, and before a mark right behind a plain letter or
# digit where the tokenizer tells them apart.
_OTHER, _SPACE, _PLAIN, _MARK = range(4)
_KINDS = np.full(256, _OTHER, np.uint8)
for _kind, _bytes in ((_SPACE, " \n"), (_PLAIN, ascii_lowercase + digits), (_MARK, punctuation)):
    _KINDS[list(_bytes.encode())] = _kind

# Bytes of ids that a task hands back at a time.
BATCH_BYTES = 4_000_000


class DamagedFrameError(ValueError):
    """Raised when a document's ids do not match their checksum."""


def _skipped(number: int, content: bytes) -> bytes:
    """A frame that decompressors skip."""
    return struct.pack("<II", number, len(content)) + content


class TokenFile:
    """The documents of one file, fetched one at a time."""

    def __init__(self, file: BinaryIO):
        self.file = file
        end = file.seek(-9, io.SEEK_END) + 9
        count, flags, number = struct.unpack("<IBI", file.read(9))
        if (flags, number) != (CHECKSUMS, SEEKABLE):
            raise ValueError("not a file of token ids")
        table = end - 9 - count * ENTRY.itemsize
        labels = table - 8 - count * LABEL.itemsize
        file.seek(labels)
        content = file.read(end - labels)
        self.labels = np.frombuffer(content, LABEL, count)
        self.entries = np.frombuffer(content, ENTRY, count, table - labels)
        self.starts = np.cumsum(np.r_[0, self.entries["packed"].astype(np.int64)])

    def __len__(self) -> int:
        return len(self.entries)

    @property
    def doc_ids(self) -> list[int | None]:
        """Document ids in the order of the file."""
        return [i if known else None for i, known in self.labels.tolist()]

    def ids(self, at: int) -> np.ndarray:
        """Token ids of the document at a position, decompressed alone and checked."""
        return np.frombuffer(self.content(at), "<u4")

    def content(self, at: int) -> bytes:
        """The bytes of :meth:`ids`."""
        import xxhash
        import zstandard

        self.file.seek(self.starts[at])
        content = zstandard.ZstdDecompressor().decompress(self.file.read(int(self.entries["packed"][at])))
        if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != self.entries["checksum"][at]:
            raise DamagedFrameError(f"document {at} of the file is damaged")
        return content


class Letters(dict):
    """What a tokenizer turns each letter inside a word into before it merges, by code point.

    Characters at which it cuts, and those that change their neighbours, become a space.
    """

    def __init__(self, pieces_of: Callable[[str], list[str]]):
        super().__init__()
        self.pieces_of = pieces_of

    def __missing__(self, code: int) -> str:
        first, *more = self.pieces_of(f"a{chr(code)}a") or [""]
        kept = not more and len(first) > 2 and first[0] == first[-1] == "a"
        self[code] = first[1:-1] if kept else " "
        return self[code]


class WordEncoder:
    """A tokenizer of the tokenizers library that encodes each distinct word once.

    That holds for tokenizers that drop white space; others encode whole texts. Where the
    tokenizer also ignores case and cuts marks from letters, so does this class, and
    ``Word``, ``word`` and ``word,`` share their letters' ids.
    """

    def __init__(self, content: str):
        from tokenizers import Tokenizer

        # Spark's tasks already take all cores.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(content)
        self.known: dict[bytes, bytes] = {}
        self.letters = Letters(self._pieces)
        once = self._encoded([" \n", "Ab1" + punctuation, "1", punctuation])
        special = [token.content.encode().lower() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(b"|".join(map(re.escape, special)) or b"(?!)")
        self.by_word = not once[0]
        self.by_letters = once[1] == self._merged(["ab"])[0] + once[2] + once[3]

    def _pieces(self, text: str) -> list[str]:
        """What the tokenizer's model gets of a text."""
        normalizer, cutter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [piece for piece, _ in cutter.pre_tokenize_str(text)] if cutter else [text]

    def _encoded(self, texts: list[str]) -> list[bytes]:
        return self._written([x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])

    def _merged(self, words: list[str]) -> list[bytes]:
        """Words of letters alone, as :class:`Letters` gives them, which need no normalising or cutting."""
        apply = self.tokenizer.model.tokenize
        return self._written([[token.id for token in apply(word)] for word in words])

    @staticmethod
    def _written(ids: list[list[int]]) -> list[bytes]:
        ends = np.cumsum([0, *map(len, ids)]) * 4
        together = np.fromiter(chain.from_iterable(ids), "<u4", ends[-1] // 4).tobytes()
        return [together[a:b] for a, b in pairwise(ends.tolist())]

    def _cut(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """The words of all texts and the spaces between them, and where each text starts among these."""
        content = b"".join(texts)
        kinds = _KINDS[np.frombuffer(content, np.uint8)]
        starts = np.cumsum([0, *map(len, texts)])
        cuts = np.zeros(len(content) + 1, bool)
        cuts[1:-1] = (kinds[1:] == _SPACE) != (kinds[:-1] == _SPACE)
        if self.by_letters:
            cuts[1:-1] |= (kinds[1:] == _MARK) & (kinds[:-1] == _PLAIN)
        cuts[starts] = True
        ends = np.flatnonzero(cuts)
        words = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(content)])
        return words, np.searchsorted(ends, starts)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text, given in UTF-8, as little-endian 32-bit integers."""
        if not self.by_word:
            return self._encoded([text.decode("utf-8", "replace") for text in texts])
        if len(self.known) >= KNOWN_WORDS:
            # Frequent words are met early, so the earlier half is worth more.
            self.known = dict(islice(self.known.items(), KNOWN_WORDS // 2))
        known = self.known
        # Control strings are found before case and marks are looked at.
        lower = [text.lower() for text in texts] if self.by_letters else texts
        whole = {i for i, text in enumerate(lower) if self.special.search(text)} if self.by_letters else set()
        cut, starts = self._cut([b"" if i in whole else text for i, text in enumerate(lower)])
        # All texts' words are looked up together, each distinct one once.
        cut = cut.dictionary_encode()
        words = cut.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = {w: w.decode("utf-8", "replace") for w in words if w not in known}
        # Letters that only together have another normal form are left to the tokenizer.
        plain = {w: text.translate(self.letters) for w, text in new.items() if unicodedata.is_normalized("NFC", text)} if self.by_letters else {}
        plain = {w: letters for w, letters in plain.items() if letters and " " not in letters}
        known.update(zip(plain, self._merged(list(plain.values()))))
        others = [w for w in new if w not in plain]
        known.update(zip(others, self._encoded([new[w] for w in others])))
        every = pa.array(list(map(known.__getitem__, words)), pa.large_binary()).take(cut.indices)
        _, ends, content = every.buffers()
        ends = np.frombuffer(ends, np.int64)[starts].tolist() if len(every) else [0] * len(starts)
        ids = [content[a:b].to_pybytes() if a < b else b"" for a, b in pairwise(ends)]
        for word in [w for w in new if len(w) > KNOWN_LENGTH]:
            del known[word]
        for i in whole:
            ids[i] = self._encoded([texts[i].decode("utf-8", "replace")])[0]
        return ids


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows in order, about ``BATCH_CHARS`` bytes of text at a time."""
    ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))
    starts = np.flatnonzero(np.diff(ends // BATCH_CHARS, prepend=-1)).tolist()
    for a, b in pairwise([*starts, len(ends)]):
        yield batch.slice(a, b - a)


def _file(batches: Iterator[pa.RecordBatch], encoder: WordEncoder, end: bytes) -> Iterator[pa.RecordBatch]:
    """One file as rows, each without the byte that the sink adds."""
    import xxhash
    import zstandard

    rows = lambda values: pa.RecordBatch.from_arrays([pa.array(values, pa.binary())], ["value"])
    compressor = zstandard.ZstdCompressor()
    entries, labels = [], []
    for texts in (texts for batch in batches for texts in _slices(batch)):
        out = []
        for doc_id, ids in zip(texts.column("id").to_pylist(), encoder.encode(texts.column("text").to_pylist())):
            content = ids + end
            row = compressor.compress(content) + _skipped(FILLER, _LAST_BYTE)
            entries.append((len(row), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
            labels.append((0, 0) if doc_id is None else (doc_id, 1))
            out.append(row[:-1])
        yield rows(out)
    table = np.array(entries, ENTRY).tobytes() + struct.pack("<IBI", len(entries), CHECKSUMS, SEEKABLE)
    last = _skipped(DOCUMENT_IDS, np.array(labels, LABEL).tobytes()) + _skipped(SEEK_TABLE, table)
    yield rows([last[:-1]])


def write_tokens(docs: DataFrame, tokenizer_file: str, path: str, end_id: int, text_col: str = "text", id_col: str = "doc_id") -> None:
    """Encode all texts and write them to the folder ``path``, each followed by ``end_id``.

    Documents go by ascending id, null first, those alike in id by text. A null text is
    encoded as an empty one. The tokenizer is read once and sent with the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = file.read()
    end = struct.pack("<I", end_id)

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _file(batches, WordEncoder(content), end)

    rows = docs.select(docs[id_col].cast("bigint").alias("id"), whole_text(docs[text_col]).cast("binary").alias("text"))
    n_files = (rows.agg(F.sum(F.length("text"))).first()[0] or 0) // FILE_BYTES + 1
    rows = rows.repartitionByRange(n_files, "id").sortWithinPartitions("id", "text")
    out = rows.mapInArrow(files, "value binary").select(F.col("value").cast("string"))
    out.write.option("encoding", "ISO-8859-1").option("lineSep", _LAST_BYTE.decode("ISO-8859-1")).text(path)


def _documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for files in batches:
        for number, content in zip(files["file"], files["content"]):
            file = TokenFile(io.BytesIO(content))
            sizes = file.entries["size"].astype(np.int64)
            before = np.cumsum(sizes) - sizes
            rows = pd.DataFrame({"file": number, "doc_id": pd.array(file.doc_ids, "Int64"), "before": before // 4})
            for _, some in rows.groupby(before // BATCH_BYTES):
                yield some.assign(ids=[file.content(at) for at in some.index])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files in ``path``: the number of its ``file``, its ``doc_id``, the
    ids ``before`` it in the file, and its own ``ids`` as little-endian 32-bit integers."""
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    number = F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("bigint")
    return files.select(number.alias("file"), "content").mapInPandas(_documents, "file long, doc_id long, before long, ids binary")


def default_tokenizer() -> str:
    """The word-end tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's ids start in the whole corpus, how many they are, and their checksum, read back from the files."""
    path = run_folder(spark, "token-files")
    write_tokens(read_documents(spark, folder).select("doc_id", "text"), default_tokenizer(), path, end_id=1)
    rows = read_tokens(spark, path).select("file", "doc_id", "before", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
    rows = saved(rows, "token-rows")
    # One row for each file is brought together, not one for each document.
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("all"))
    files = saved(files.select("file", F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("base")), "token-file-starts")
    return rows.join(files, "file").select("doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
