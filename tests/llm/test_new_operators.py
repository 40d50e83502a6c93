"""Resampling, token files and phrases against brute force, with odd rows and empty tables."""

from __future__ import annotations

import hashlib
import io
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from freightlens.llm import phrases, resampling, token_files

DOCS = "doc_id long, text string, lang string, number long, word string"

# Made up for the tests: marks, case, accents, control strings and odd spaces.
ODD_TEXTS = [
    None, "", " \n\t", "Red, red RED. U.S. e.g., 'Tis it'S. (a). ab.. ab.'s don't ?! .", "á ́x ΑΣ ΑΣ. <|endoftext|> x<|startoftext|>y\x85z\x1fw",
    "é, é. e.́ É$$ ́a 你好 \U0001f600 x² ²", "?" * 70 + " " + "q" * 70 + "! " + "long " * 30_000,
]


def docs(spark, texts):
    """Rows with ids from 0 and two languages; extra columns are named like the operators' own."""
    return spark.createDataFrame([(i, t, ("en", None)[i % 2], 1, "w") for i, t in enumerate(texts)], DOCS)


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice(["Red", "blue", "sky", "sea", "a,", "the", "of.", "new york", "ß"]) for _ in range(n))


def test_ids_equal_those_of_the_library():
    from tokenizers import Tokenizer

    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        path = token_files.default_tokenizer().replace("word_bpe_49k.json", name)
        with open(path, encoding="utf-8") as file:
            encoder = token_files.WordEncoder(file.read())
        texts = [t or "" for t in [*ODD_TEXTS, "<|ENDOFTEXT|> a-b x@site.com \u201ca\u201d, 3.14, (b)'s '' ``c`` _d_"]] * 2
        expected = [x.ids for x in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
        assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode([t.encode() for t in texts])] == expected


def test_files_give_back_single_documents(spark, tmp_path):
    import zstandard

    rows = docs(spark, ODD_TEXTS)
    repeated = rows.unionByName(rows.where("doc_id = 3")).unionByName(spark.createDataFrame([(None, "x", None, None, None)], DOCS))
    token_files.write_tokens(repeated, token_files.default_tokenizer(), str(tmp_path / "files"), end_id=1)
    found = token_files.read_tokens(spark, str(tmp_path / "files")).orderBy("file", "before").collect()
    assert [r.doc_id for r in found] == [None, 0, 1, 2, 3, 3, 4, 5, 6]
    path, = (tmp_path / "files").glob("part-*")
    content = path.read_bytes()
    file = token_files.TokenFile(io.BytesIO(content))
    assert file.doc_ids == [r.doc_id for r in found] and [file.content(i) for i in range(len(file))] == [bytes(r.ids) for r in found]
    # Any decompressor reads the file whole.
    whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(content), read_across_frames=True).read()
    assert whole == b"".join(bytes(r.ids) for r in found)
    damaged = bytearray(content)
    damaged[file.starts[4] - 12] ^= 1
    with pytest.raises((token_files.DamagedFrameError, zstandard.ZstdError)):
        token_files.TokenFile(io.BytesIO(damaged)).ids(3)
    assert token_files.TokenFile(io.BytesIO(damaged)).content(4) == bytes(found[4].ids)


def test_empty_tables_stay_empty(spark, tmp_path):
    none = docs(spark, ["x"]).limit(0)
    token_files.write_tokens(none, token_files.default_tokenizer(), str(tmp_path / "files"), end_id=1)
    assert token_files.read_tokens(spark, str(tmp_path / "files")).count() == 0
    assert phrases.collocations(none).count() == 0
    assert resampling.resampled(none, none, 10, 1).count() == 0


def test_draw_matches_brute_force(spark):
    texts, target = [prose(i, 5 + 3 * i) for i in range(40)] + ODD_TEXTS, ["The blue sea, the sea", None]
    buckets = resampling.BUCKETS

    def runs(text):
        words = re.findall("[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        return words, [zlib.crc32(" ".join(words[i : i + n]).encode()) % buckets for n in (1, 2) for i in range(len(words) - n + 1)]

    s, t = (Counter(x for text in of for x in runs(text)[1]) for of in (texts, target))
    gain = lambda x: math.floor(1000 * math.log((t[x] + 1) * (s.total() + buckets) / ((s[x] + 1) * (t.total() + buckets))))
    expected = {}
    for i, text in enumerate(texts):
        words, found = runs(text)
        drawn = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        expected[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32))), len(words)]
    order = sorted((i for i, x in expected.items() if x[3] >= 20), key=lambda i: (-expected[i][2], i))
    ranks = {i: k + 1 for k, i in enumerate(order[: len(order) * 30 // 100])}
    rows = resampling.resampled(docs(spark, texts), docs(spark, target), 30, 7, longest=2).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in rows} == {i: (*x[:3], ranks.get(i)) for i, x in expected.items()}


@pytest.mark.parametrize("share", [100, 70])
def test_phrases_match_brute_force(spark, share):
    texts = [prose(i, 60) for i in range(40)] + ODD_TEXTS
    least, counts, words = 4, Counter(), Counter()
    for i, text in enumerate(texts):
        lang = ("en", "und")[i % 2]
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            found = re.findall("[^ \t]+", piece)
            words[lang] += len(found)
            counts.update((lang, tuple(found[a : a + n])) for n in range(1, 5) for a in range(len(found) - n + 1))
    several = {k: n for k, n in counts.items() if len(k[1]) > 1 and n >= least}
    inside = lambda x, y: len(x) < len(y) and any(y[i : i + len(x)] == x for i in range(len(y)))
    expected = []
    for (lang, phrase), a in several.items():
        if any(of == lang and inside(phrase, longer) and 100 * n >= share * a for (of, longer), n in several.items()):
            continue
        cuts = ((counts[lang, phrase[:k]], counts[lang, phrase[k:]], k) for k in range(1, len(phrase)))
        score, _, l, r = min((1000 * a * words[lang] // (l * r), k, l, r) for l, r, k in cuts)
        expected.append((lang, -score, -a, " ".join(phrase).encode(), l, r))
    rows = phrases.collocations(docs(spark, texts), least, longest=4, most=25, share=share).orderBy("lang", "rank").collect()
    best = [x for lang in ("en", "und") for x in sorted(x for x in expected if x[0] == lang)[:25]]
    assert [(r.lang, -r.score, -r.a, r.phrase.encode(), r.l, r.r) for r in rows] == best
    assert {(r.lang, r.n) for r in rows} == set(words.items())


def test_distinct_words_are_encoded_once_and_cheaply(monkeypatch):
    with open(token_files.default_tokenizer(), encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read())
    merged, whole = [], []
    merge, encode = encoder._merged, encoder._encoded
    monkeypatch.setattr(encoder, "_merged", lambda words: merged.extend(words) or merge(words))
    monkeypatch.setattr(encoder, "_encoded", lambda texts: whole.extend(texts) or encode(texts))
    texts = ["Stra\u00dfe \u00dcber e\u0301te\u0301 4", "stra\u00dfe, \u00dcber the"]
    expected = encode(texts)
    monkeypatch.setattr(token_files, "KNOWN_WORDS", 4)
    assert [encoder.encode([text.encode()])[0] for text in texts] == expected
    # Only letters that combine, digits and marks need the whole tokenizer.
    assert sorted(x for x in whole if x.strip()) == [",", "4", "e\u0301te\u0301"]
    # A full store keeps the words met first.
    assert len(merged) == len(set(merged)) == 3


def test_phrases_merge_one_part_at_a_time(spark, monkeypatch):
    merged, saved = [], phrases.saved

    def kept(df, job):
        out = saved(df, job)
        if {"block", "counts"} <= set(out.columns) and "langs" not in out.columns:
            merged.append(out)
        return out

    monkeypatch.setattr(phrases, "saved", kept)
    monkeypatch.setattr(phrases, "BLOCK_WORDS", 200)
    phrases.frequent_phrases(docs(spark, [prose(i, 60) for i in range(40)]), 2, 3)
    numbers = [r.numbers for out in merged for r in out.where("block is null").collect()]
    assert len(merged) == 2 and len(numbers) > 2
    # A number ends in its part, so a task that held several parts at once would mix them in one row.
    assert all(len({n % phrases.LEAST_PARTS for n in row}) == 1 for row in numbers)


def test_texts_stay_where_they_are_while_phrases_are_counted(spark, monkeypatch):
    plans, sizes, saved = [], [], phrases.saved

    def kept(df, job):
        if job == "phrase-survivors":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        out = saved(df, job)
        if job == "phrase-texts":
            sizes.append(sum(len(r.firsts) for r in out.collect()))
        return out

    monkeypatch.setattr(phrases, "saved", kept)
    phrases.frequent_phrases(docs(spark, [prose(i, 60) + f" one two three four x{i}" for i in range(40)]), 20, 4)
    # Only counters travel, and the texts that are left shrink to the phrases that can grow.
    assert [plan.count("Exchange") for plan in plans] == [1, 1, 1]
    assert len(sizes) == 3 and sizes[0] > sizes[1] > sizes[2] > 0


def test_packed_phrases_come_back():
    draw = np.random.default_rng(1)
    for phrases_, words in ((3, 2), (10**6, 10**5), (2**40, 2**23)):
        packing = phrases.Packing.of(phrases_, words, 512)
        first, last = draw.integers(0, phrases_, 1000), draw.integers(0, words, 1000)
        mixed = packing.mixed(first, last)
        again = packing.packed(packing.whole(packing.parts(mixed), packing.remainders(mixed)))
        assert (again // np.uint64(words) == first).all() and (again % np.uint64(words) == last).all()


def test_repetitive_texts_compare_quickly(spark):
    from pyspark.sql import functions as F

    from freightlens.llm import fingerprints

    made = [fingerprints.fingerprint(c * n) for c in "abcdefghijklmnopqrstuvwxyz =-" for n in (999_999, 1_000_000)]
    assert max(map(len, made)) < 2 * fingerprints.LONGEST_SIGNATURE + 20
    pairs = spark.createDataFrame([(a, b) for a in made for b in made], "a string, b string")
    assert pairs.where(fingerprints.likeness(F.col("a"), F.col("b")) > 1).count() == 0
