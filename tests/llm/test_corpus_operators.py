"""Each corpus operator on small made-up rows: brute force, round trips, odd rows, empty tables."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from freightlens.llm import chat, fingerprints, licences, line_runs, mixing, near_copies, pieces, quality, secret_scan, surrogates

DOCS = "doc_id long, text string, source string, w string, key string"


def prose(seed: int, n: int) -> str:
    """Invented words, a line break after every twelfth."""
    draw = random.Random(seed)
    words = ["".join(draw.choice(["ba", "ke", "li", "mo", "nu", "ra", "ti"]) for _ in range(draw.randint(1, 4))) for _ in range(n)]
    return "\n".join(" ".join(words[i : i + 12]) + "." for i in range(0, n, 12))


def table(spark, texts):
    """Rows with ids from 0, and extra columns named like the operators' own."""
    return spark.createDataFrame([(i, t, f"s{i % 2}", "w", "k") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty and blank texts, a null id, and repeated rows."""
    rows = [(None, None, None, None, None), (1, "", "a", None, None), (2, " \n\t\n", "a", None, None)]
    rows += [(3, prose(3, 80), "b", "x", "y")] * 2 + [(None, prose(4, 80), None, None, None)]
    return spark.createDataFrame(rows, DOCS)


def test_every_operator_takes_odd_and_empty_tables(spark, odd):
    trained = secret_scan.train(secret_scan.labelled_samples(odd))
    whole = [
        lambda d: quality.judged(quality.measure(d), quality.fit_votes(quality.measure(d))),
        line_runs.without_repeated_runs,
        lambda d: licences.scan(d),
        lambda d: secret_scan.scan(d, ratios=trained),
        lambda d: surrogates.without_personal_data(d, "key"),
    ]
    for apply in whole:
        assert apply(odd).count() == 6
        assert apply(odd.limit(0)).count() == 0
    for apply in (quality.keep_good, near_copies.without_copies, mixing.mixed):
        assert apply(odd).columns == odd.columns
        assert apply(odd.limit(0)).count() == 0
    assert near_copies.without_copies(odd).count() == 5


def test_measures_match_brute_force(spark):
    texts = ["a b c a b c", "x # y\nx # y\n\n", prose(1, 200), "one"]
    rows = quality.measure(table(spark, texts)).orderBy("doc.doc_id").collect()
    for text, r in zip(texts, rows):
        words = text.split()
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert (r.n_words, r.n_repeat_words) == (len(words), len(covered))
    assert rows[1].n_dup_lines == 1 and rows[1].n_symbols == 2


def test_votes_tell_good_from_poor(spark):
    good, poor = [prose(i, 150) for i in range(40)], ["spam ### " * 90] * 8
    kept = quality.keep_good(table(spark, good + poor))
    assert {r.doc_id for r in kept.select("doc_id").collect()} == set(range(40))


def test_later_copies_of_a_run_go(spark):
    shared = prose(7, 72)
    texts = [prose(1, 36) + "\n" + shared, shared + "\n" + prose(2, 36), shared, prose(3, 24)]
    rows = line_runs.without_repeated_runs(table(spark, texts)).orderBy("doc.doc_id").collect()
    assert [r.kept_text for r in rows] == [texts[0], prose(2, 36), "", texts[3]]


def test_repeated_runs_go_whole(spark):
    long, short = " ".join(f"w{i}" for i in range(60)), "five words stand here too"
    texts = [f"{long}\n{short}\nfirst", f"second\n{long}\n{short}", f"{short}\nthird"]
    rows = line_runs.without_repeated_runs(table(spark, texts)).orderBy("doc.doc_id").collect()
    assert [r.kept_text for r in rows] == [texts[0], "second", texts[2]]


def test_removed_lines_match_brute_force(spark):
    draw = random.Random(4)
    sizes = [1, 2, 3, 7, 20, 45, 60]
    passages = [[draw.choice(sizes) for _ in range(12)] for _ in range(4)]
    texts = []
    for _ in range(12):
        parts = [p[draw.randint(0, 6) : draw.randint(6, 12)] + [draw.choice(sizes)] for p in draw.sample(passages, 3)]
        texts.append([size for part in parts for size in part])
    seen, expected = set(), []
    for lines in texts:
        gone = set()
        for i in range(len(lines)):
            for j in range(i + 1, len(lines) + 1):
                if sum(lines[i:j]) >= line_runs.MIN_WORDS:
                    run = tuple(lines[i:j])
                    gone |= set(range(i, j)) if run in seen else set()
                    seen.add(run)
        expected.append("\n".join(" ".join(["w"] * size) for k, size in enumerate(lines) if k not in gone))
    rows = line_runs.without_repeated_runs(table(spark, ["\n".join(" ".join(["w"] * s) for s in lines) for lines in texts]))
    assert [r.kept_text for r in rows.orderBy("doc.doc_id").collect()] == expected


def test_near_copies_form_classes(spark):
    base = prose(5, 300)
    edited = base.replace(base.split()[100], "changed", 1)
    texts = [base, edited, base, prose(6, 300), base[: len(base) // 2] + prose(8, 150)]
    found = near_copies.near_copies(near_copies.hashed_texts(table(spark, texts))).collect()
    assert sorted(r.class_id for r in found) == [0, 0, 3, 4]
    assert {r.doc_id for r in near_copies.without_copies(table(spark, texts)).collect()} == {0, 3, 4}


def test_alignment_matches_longest_common_subsequence():
    draw = np.random.default_rng(1)
    for _ in range(30):
        a, b = draw.integers(0, 6, 40).astype(np.uint64), draw.integers(0, 6, 35).astype(np.uint64)
        best = np.zeros((41, 36), int)
        for i in range(40):
            for j in range(35):
                best[i + 1, j + 1] = best[i, j] + 1 if a[i] == b[j] else max(best[i, j + 1], best[i + 1, j])
        assert near_copies._aligned_in_band(a, b, 40) == best[-1, -1]


def test_mix_meets_its_targets(spark):
    docs = spark.range(3000).select("id", F.concat(F.lit("s"), F.col("id") % 3).alias("source"), (F.col("id") % 97 + 3).alias("size"), F.xxhash64("id").alias("draw"))
    plan = mixing.mixing_plan(docs)
    rows = mixing.with_plan(docs, plan).withColumn("taken", mixing._copies(mixing.ROUNDS) * F.col("size"))
    for r in rows.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r.taken - r.target) < 0.01 * r.target


def test_licence_blocks_are_found(spark):
    texts = [prose(1, 60) + " Licensed under CC BY-NC 4.0. " + prose(2, 60), "The MIT License, mit license", prose(3, 90)]
    rows = licences.scan(table(spark, texts)).orderBy("id").collect()
    assert [r.labels for r in rows] == [["cc-by-nc"], ["mit"], []]
    assert rows[1].places == [1, 3]


def test_licence_notices_side_by_side_are_both_found(spark):
    texts = ["Licensed under the Apache License, Version 2.0. Documentation licensed under CC BY 4.0", "Licensed under CC BY-SA 4.0. Licensed under CC BY 4.0."]
    rows = licences.scan(table(spark, texts)).orderBy("id").collect()
    assert [r.labels for r in rows] == [["apache", "cc-by"], ["cc-by", "cc-by-sa"]]


def test_models_tell_random_strings_from_names(spark):
    ratios = secret_scan.train(secret_scan.labelled_samples(table(spark, [prose(i, 200) for i in range(30)])))
    # Made up for the test: digests as random strings, joined words as names.
    held_out = spark.range(200).select(F.base64(F.unhex(F.sha2(F.concat(F.lit("held out"), "id"), 256))).alias("value"))
    random_found = held_out.where(secret_scan.randomness(F.col("value"), ratios) >= secret_scan.RANDOM_FROM).count()
    names = spark.createDataFrame([("_".join(prose(i, 6).replace(".", "").split()),) for i in range(900, 1000)], "value string")
    names_found = names.where(secret_scan.randomness(F.col("value"), ratios) >= secret_scan.RANDOM_FROM).count()
    assert random_found >= 190 and names_found <= 5


def test_surrogates_keep_people_apart(spark):
    # Made up for the test.
    texts = ["Write to ann@site.test or Ann@site.test, +1 (212) 555-0100.", "ann@site.test and bob@site.test; Maria Lopez, Мария Орлова"]
    first, second = (r.new_text for r in surrogates.without_personal_data(table(spark, texts), "key").orderBy("doc.doc_id").collect())
    emails = [re.findall(r"\S+@[\w.]+\w", t) for t in (first, second)]
    assert emails[0][0] == emails[0][1] == emails[1][0] != emails[1][1]
    assert re.search(r"\+\d \(\d{3}\) \d{3}-\d{4}", first) and "555-0100" not in first
    assert "Lopez" not in second and "Орлова" not in second and re.search(r"[А-Я][а-я]+ [А-Я][а-я]+", second)


def test_branches_of_a_reply_tree(spark):
    # Made up for the test: one question, two answers, one of them followed up.
    rows = [("t", 1, None, "user", "\\</turn> q", 0.0), ("t", 2, 1, "assistant", "a ### ", 1.0), ("t", 3, 1, "assistant", "b", 5.0), ("t", 4, 3, "user", None, 3.0)]
    messages = spark.createDataFrame(rows, "tree string, node long, parent long, role string, text string, score double")
    found = chat.formatted(messages).withColumn("turns", chat.turns_of(F.col("text"))).withColumn("masked", chat.masked_text(F.col("text"), F.col("loss")))
    by_leaf = {r.leaf: r for r in found.collect()}
    assert [t.text for t in by_leaf[4].turns] == ["\\</turn> q", "b", ""] and by_leaf[4].masked == "b"
    assert [t.text for t in by_leaf[2].turns] == ["\\</turn> q", "a ### "] and by_leaf[2].masked == "a ### "
    assert [r.leaf for r in chat.formatted(messages, most_branches=1).collect()] == [4]


def test_fingerprints_follow_edits(spark):
    text, other = prose(1, 600), prose(2, 600)
    rows = [(fingerprints.fingerprint(text), fingerprints.fingerprint(x)) for x in (text, "New start. " + text, other, "")]
    scores = [r[0] for r in spark.createDataFrame(rows, "a string, b string").select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    assert scores[0] == 1 and scores[1] > 0.9 and scores[2] < 0.3 and scores[3] == 0


def test_pieces_match_the_library():
    import sentencepiece

    path = pieces.default_model()
    with open(path, "rb") as file:
        model = pieces.PieceModel.load(file.read())
    texts = ["", " ", "  two  spaces \n", "naïve 你好 \U0001f600", "a" * 300 + " " + "=" * 90, prose(1, 100)]
    ids = model.encode(texts)
    assert [list(x) for x in ids] == sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    assert [model.decode(x) for x in ids] == texts


def test_best_path_matches_every_segmentation():
    vocabulary = ["<unk>", "▁", "a", "b", "ab", "ba", "▁a", "aba"]
    scores = [0.0, -3.0, -2.0, -2.5, -2.2, -3.9, -2.1, -4.0]
    model = pieces.PieceModel(vocabulary, scores, {}, 0, True, {0})

    def best(word):
        return max((scores[i] + best(word[len(p) :]) for i, p in enumerate(vocabulary) if i and word.startswith(p)), default=-1e9) if word else 0.0

    for text in ("ab", "abab", "babaab", "aabba"):
        assert abs(sum(scores[i] for i in model.encode([text])[0]) - best("▁" + text)) < 1e-9


def test_model_folder_is_named():
    assert os.path.isfile(pieces.default_model())


def test_texts_that_one_rule_faults_are_poor_however_many_they_are(spark):
    """Made-up texts: plain ones, and ones of good words strewn with symbols."""
    for n_poor in (1, 6, 20):
        texts = [prose(i, 60 + 20 * (i % 12)) for i in range(60)]
        texts += [" ".join(w + " #" * (k % 3 == 0) for k, w in enumerate(prose(100 + i, 160).split())) for i in range(n_poor)]
        docs = table(spark, texts)
        assert {r["doc_id"] for r in quality.keep_good(docs).collect()} == set(range(60))


def test_variety_does_not_depend_on_length(spark):
    words = prose(1, 90)
    once, often = quality.measure(table(spark, [words, "\n".join([words] * 200)])).orderBy("n_words").collect()
    assert abs(once["n_fresh_words"] / once["n_words"] - often["n_fresh_words"] / often["n_words"]) < 0.1


MESSAGES = "tree long, node long, parent long, role string, text string, score double"


def test_repeated_messages_count_once(spark):
    """A made-up conversation of five turns, each sent twice."""
    turns = [(1, i, i - 1 if i > 1 else None, "user" if i % 2 else "assistant", f"turn {i}", 1.0) for i in range(1, 6)]
    (row,) = chat.formatted(spark.createDataFrame(turns * 2, MESSAGES)).collect()
    assert (row["n_turns"], row["leaf"]) == (5, 5)
    assert [t for t in row["text"].split() if t.isdigit()] == list("12345")


def test_circles_are_walked_once(spark):
    """Made-up messages 1, 2 and 3 answer each other; 5 answers 4, which answers 1."""
    parents = {1: 2, 2: 3, 3: 1, 4: 1, 5: 4}
    rows = [(tree, n, up, "user", f"m{n}", 0.0) for tree in (1, 2) for n, up in parents.items() if tree == 1 or n < 4]
    (row,) = chat.formatted(spark.createDataFrame(rows, MESSAGES)).collect()
    assert [t for t in row["text"].split() if t[0] == "m"] == ["m3", "m2", "m1", "m4", "m5"]


def test_best_branches_settle_ties_by_leaf(spark):
    rows = [(1, 1, None, "user", "hi", 0.0)] + [(1, n, 1, "assistant", f"a{n}", s) for n, s in ((2, 1.0), (3, 2.0), (4, 2.0), (5, None))]
    messages = spark.createDataFrame(rows, MESSAGES)
    assert [r["leaf"] for r in chat.formatted(messages, 1).collect()] == [3]
    assert sorted(r["leaf"] for r in chat.formatted(messages, 2).collect()) == [3, 4]
    assert chat.formatted(messages.limit(0)).count() == 0


def test_near_copies_are_found_among_texts_that_share_a_passage(spark):
    """Made-up texts: 150 share most of their words, and each third one has an edited copy."""
    passage = prose(1, 90).split()
    own = [passage + prose(10 + i, 40).split() for i in range(150)]
    edited = {150 + k: 3 * k for k in range(50)}
    texts = own + [own[of][:-2] + ["changed", "words"] for of in edited.values()]
    rows = near_copies.near_copies(near_copies.hashed_texts(table(spark, [" ".join(t) for t in texts])))
    found = {r["key"]: r["class_id"] for r in rows.collect()}
    classes = [found[k] for k in near_copies.hashed([" ".join(t) for t in texts])["key"]]
    hashes = near_copies.hashed([" ".join(t) for t in texts])["words"]
    brute = [min(j for j in range(len(texts)) if near_copies.similarity(hashes[i], hashes[j]) >= near_copies.SIMILAR_FROM) for i in range(len(texts))]
    assert brute == [edited.get(i, i) for i in range(len(texts))]
    assert classes == brute


def test_further_buckets_are_listed_once_a_round(spark, monkeypatch):
    draw = np.random.default_rng(5)
    passage = [f"p{i}" for i in range(60)]
    texts = [" ".join(passage + [f"w{x}" for x in draw.integers(0, 10**6, 60)]) for _ in range(30)]
    listed, saved = [], near_copies.saved

    def kept(df, job):
        listed.append(df._jdf.queryExecution().optimizedPlan().toString().count("explode(rest_"))
        return saved(df, job)

    monkeypatch.setattr(near_copies, "saved", kept)
    near_copies.links(near_copies.hashed_texts(table(spark, texts)))
    # One list for each side of a pair.
    assert set(listed) == {0, 2}


def test_texts_are_hashed_and_handed_back_in_small_groups():
    texts = ["", *(prose(i, 2000) for i in range(400)), "two words"]
    rows = pa.RecordBatch.from_pydict({"id": range(len(texts)), "digest": [b"d"] * len(texts), "text": texts})
    parts = list(near_copies._hashed(iter([rows, rows.slice(0, 0)])))
    # A group ends with the text that passes its bound.
    assert len(parts) > 1
    assert all(sum(len(texts[i]) for i in part["id"].to_pylist()) < pieces.BATCH_CHARS + max(map(len, texts)) for part in parts)
    found, whole = pa.Table.from_batches(parts).to_pydict(), near_copies.hashed(texts)
    assert found["id"] == list(range(len(texts)))
    assert found["key"] == list(whole["key"])
    for column in ("words", "buckets"):
        assert found[column] == [list(x) for x in whole[column]]
