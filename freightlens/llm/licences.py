"""Licence notices found by an exact set-similarity join with short templates.

A text block is a stretch of text twice as long as a template, and blocks overlap by
half, so every stretch of the template's length lies whole in one of them. A block
matches when it holds at least ``CONTAINMENT`` of the template's distinct words.

The join looks at few blocks. With a template's words ordered from rare to frequent in
the corpus, any matching block must hold one of the first few (prefix filter); it must
hold enough template words at all (length filter); and the words from the first one
found onwards must suffice (positional filter). Only then are the sets compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlens.llm.common import read_documents, row_key, saved, whole_text

# Share of a template's distinct words that a matching block holds.
CONTAINMENT = 0.8

# Characters between words, in lower-case text: ASCII other than digits and letters.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a licence, with its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Wordings by which texts grant a licence, with its label.
TEMPLATES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "released under the mit license"),
    ("apache", "licensed under the apache license version 2 0"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("gpl", "licensed under the gnu general public license version"),
    ("lgpl", "licensed under the gnu lesser general public license version"),
    ("agpl", "licensed under the gnu affero general public license version"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by", "licensed under cc by 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("public-domain", "this is free and unencumbered software released into the public domain"),
]

# Words on either side of a template word within which its blocks lie.
REACH = 2 * max(len(text.split()) for _, text in TEMPLATES)


def _tokens(text: Column) -> Column:
    """Words of the lower-cased text: digits, letters, and all characters beyond ASCII."""
    return F.filter(F.split(F.lower(text), BREAKS), lambda w: w != "")


def phrase_places(words: Column, text: Column, phrase: str) -> Column:
    """Positions of the words at which the phrase's words stand consecutively."""
    first, *rest = phrase.split()
    last = F.size(words) - len(rest) - 1

    def here(i: Column) -> Column:
        found = F.get(words, i) == first
        for k, word in enumerate(rest, 1):
            found = found & (F.get(words, i + k) == word)
        return found

    possible = F.lower(text).contains(rest[-1]) & (last >= 0)
    return F.when(possible, F.filter(F.sequence(F.lit(0), last), here)).otherwise(F.array().cast("array<int>"))


def ordered_templates(frequency: DataFrame) -> DataFrame:
    """A row for each template and word: ``template``, ``label``, ``word``, its ``place``
    from rare to frequent, the template's ``words``, how many are ``needed``, and its ``length``."""
    spark = frequency.sparkSession
    rows = [
        (k, label, text.split(), len(text.split()), math.ceil(CONTAINMENT * len(set(text.split())) - 1e-9))
        for k, (label, text) in enumerate(TEMPLATES)
    ]
    templates = spark.createDataFrame(rows, "template int, label string, words array<string>, length int, needed int")
    templates = templates.withColumn("words", F.array_distinct("words")).withColumn("word", F.explode("words"))
    by_frequency = Window.partitionBy("template").orderBy(F.coalesce("documents", F.lit(0)), "word")
    return templates.join(frequency, "word", "left").withColumn("place", F.row_number().over(by_frequency) - 1)


def tightest(wanted: Column, words: Column) -> Column:
    """``width`` and ``at`` of the shortest stretch of ``words`` with all of ``wanted``.

    Of several, one that begins with the first wanted word is taken, so that a stretch does
    not start at the end of the notice before.
    """

    def ends(i: Column) -> Column:
        tail = F.slice(words, i + 1, F.size(words))
        return F.transform(wanted, lambda w: F.array_position(tail, w).cast("int"))

    every = F.transform(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.struct(ends(i).alias("ends"), i.alias("at")))
    whole = F.filter(every, lambda x: F.array_min(x["ends"]) > 0)
    stretch = lambda x: F.struct(F.array_max(x["ends"]).alias("width"), (F.get(x["ends"], F.lit(0)) > 1).alias("late"), x["at"].alias("at"))
    return F.array_min(F.transform(whole, stretch))


def matching_blocks(docs: DataFrame) -> DataFrame:
    """Every block and template that meet the threshold.

    ``docs`` has ``key`` and ``words``. Returns ``key``, ``label``, ``block`` (its first
    word's position), ``score``, the containment, and ``best``: whether no other template
    shares more words, or as many of its fewer ones, with the same stretch of text. It tells
    apart licences whose notices differ by a word, and keeps notices that stand side by side.
    """
    known = sorted({word for _, text in TEMPLATES for word in text.split()})
    present = docs.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, known)))).alias("word"))
    ordered = saved(ordered_templates(present.groupBy("word").agg(F.count("*").alias("documents"))), "licence-words")
    prefix = ordered.where(F.size("words") - F.col("place") >= F.col("needed"))
    # At most one value for each word of the templates.
    rare = [r["word"] for r in prefix.select("word").distinct().collect()]
    hits = docs.where(F.arrays_overlap("words", F.array(*map(F.lit, rare)))).select(
        "key",
        F.explode(
            F.transform(
                F.filter(F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at"))), lambda x: x["word"].isin(rare)),
                lambda x: F.struct(
                    x["word"].alias("word"),
                    x["at"].alias("at"),
                    F.greatest(x["at"] - REACH, F.lit(0)).alias("from"),
                    F.slice("words", F.greatest(x["at"] - REACH, F.lit(0)) + 1, 2 * REACH + 1).alias("near"),
                ),
            )
        ).alias("hit"),
    )
    pairs = hits.select("key", "hit.*").join(prefix, "word")
    half = F.floor(F.col("at") / F.col("length"))
    pairs = pairs.withColumn("half", F.explode(F.array(half, half - 1))).where("half >= 0")
    pairs = pairs.withColumn("block", F.col("half") * F.col("length"))
    inside = F.slice("near", (F.col("block") - F.col("from") + 1).cast("int"), 2 * F.col("length"))
    pairs = pairs.withColumn("inside", inside).withColumn("common", F.array_intersect("words", "inside"))
    pairs = pairs.withColumn("shared", F.size("common")).where("shared >= needed")
    pairs = pairs.withColumn("stretch", tightest(F.col("common"), F.col("inside")))
    start = F.col("block") + F.col("stretch.at")
    blocks = pairs.select(
        "key", "label", "block", start.alias("start"), (start + F.col("stretch.width")).alias("end"),
        F.struct("shared", (F.col("shared") / F.size("words")).alias("score")).alias("match"),
    ).distinct()
    # No stretch is longer than REACH, so those that overlap begin within it.
    close_by = Window.partitionBy("key").orderBy("start").rangeBetween(-REACH, REACH)
    blocks = blocks.withColumn("near", F.collect_set(F.struct("start", "end", "match")).over(close_by))
    better = lambda x: (x["match"] > F.col("match")) & (x["start"] < F.col("end")) & (x["end"] > F.col("start"))
    return blocks.select("key", "label", "block", "match.score", (~F.exists("near", better)).alias("best"))


def scan(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Each document's id with its licence phrases and matching templates.

    ``places`` lists phrase positions; ``base_labels`` and ``labels`` are sorted distinct
    labels; ``score`` is the best containment, 0 without a match. A null text counts as
    empty and finds nothing; repeated rows each get their own row.
    """
    text = whole_text(docs[text_col])
    rows = docs.select(docs[id_col].alias("id"), row_key(docs[id_col], text).alias("key"), text.alias("text"), _tokens(text).alias("words"))
    found = matching_blocks(rows).where("best").groupBy(F.col("key").alias("of")).agg(F.collect_set("label").alias("found"), F.max("score").alias("score"))
    places = {label: phrase_places(F.col("words"), F.col("text"), phrase) for phrase, label in PHRASES.items()}
    rows = rows.select("id", "key", F.size("words").cast("bigint").alias("n_words"), *(p.alias(label) for label, p in places.items()))
    base = F.array_compact(F.array(*(F.when(F.size(label) > 0, F.lit(label)) for label in places)))
    rows = rows.select("id", "key", "n_words", F.concat(*places).alias("places"), F.array_sort(base).alias("base_labels"))
    joined = rows.join(found, rows["key"].eqNullSafe(found["of"]), "left")
    labels = F.array_sort(F.array_union("base_labels", F.coalesce("found", F.array().cast("array<string>"))))
    return joined.select("id", "n_words", "places", "base_labels", labels.alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases, labels and best template containment of every document."""
    found = scan(read_documents(spark, folder).select("doc_id", "text"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places").cast("bigint").alias("first_word"),
        F.array_max("places").cast("bigint").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )
