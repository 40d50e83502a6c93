"""Secrets in texts: known forms, and random strings told apart by Markov models.

Two first-order character models are trained from labelled strings, one on random
strings and one on ordinary identifiers. A long token whose log-likelihood ratio
favours the random model is reported beside the matches of the known forms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.llm.common import let, match_spans, read_documents, whole_text, words_of

# Known forms: pattern, the group whose length counts, and its least length.
FORMS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}

# Tokens that the models judge.
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"

# Log-likelihood ratio per character pair from which a token counts as random.
RANDOM_FROM = 0.5

# Most documents whose words make up the sample of ordinary identifiers.
SAMPLE_DOCUMENTS = 2000

# Characters are told apart by ASCII code.
CODES = 128


def labelled_samples(docs: DataFrame, most: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Strings to train on: ``value`` and ``random``.

    At most ``most`` documents, picked by hash, give their ASCII words joined to
    identifiers in three styles; as many digests, in four alphabets, are the random ones.
    """
    picked = docs.select(F.xxhash64("doc_id", "text").alias("pick"), whole_text("text").alias("text")).orderBy("pick", "text").limit(most)
    words = F.filter(words_of(F.col("text")), lambda w: w.rlike("^[A-Za-z]{2,}$"))

    def identifiers(words: Column) -> Column:
        names = F.transform(F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(4)), lambda i: F.slice(words, i, 4))
        styles = F.transform(
            names,
            lambda n: F.array(
                F.lower(F.array_join(n, "_")), F.lower(F.array_join(n, "-")), F.array_join(F.transform(n, F.initcap), "")
            ),
        )
        return F.flatten(styles)

    ordinary = picked.select(F.explode(let(words, identifiers)).alias("value"), F.lit(False).alias("random"))
    digest = F.sha2(F.concat(F.lit("sample"), F.col("id").cast("string")), 512)
    base64 = F.base64(F.unhex(digest))
    random = docs.sparkSession.range(most).select(
        F.explode(F.array(digest, base64, F.upper(base64), F.regexp_replace(base64, "[+/=]", ""))).alias("value"),
        F.lit(True).alias("random"),
    )
    return ordinary.union(random)


def _pairs(value: Column) -> Column:
    """Codes of neighbouring characters, as one number for each pair; the value is ASCII."""
    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c) % CODES)
    n = F.greatest(F.size(codes) - 1, F.lit(0))
    return F.zip_with(F.slice(codes, 1, n), F.slice(codes, 2, n), lambda a, b: a * CODES + b)


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random over ordinary, of each character given the one before.

    Only character-pair counts leave the cluster, at most ``2 * 128 ** 2`` rows. Counts
    are smoothed, so unseen pairs and an empty sample weigh little.
    """
    import math

    counts = samples.select("random", F.explode(_pairs(F.col("value"))).alias("pair")).groupBy("random", "pair").count()
    smooth = 0.1
    tables = {True: [smooth] * CODES**2, False: [smooth] * CODES**2}
    for r in counts.collect():
        tables[r["random"]][r["pair"]] += r["count"]
    chance = {}
    for kind, table in tables.items():
        rows = [sum(table[a * CODES : (a + 1) * CODES]) for a in range(CODES)]
        chance[kind] = [math.log(x / rows[k // CODES]) for k, x in enumerate(table)]
    return [r - o for r, o in zip(chance[True], chance[False])]


def randomness(value: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio over the value's character pairs."""
    table = F.from_json(F.lit(str([round(r, 4) for r in ratios])), "array<double>")
    gains = F.transform(_pairs(value), lambda p: F.get(table, p))
    return F.aggregate(gains, F.lit(0.0), lambda a, x: a + x) / F.greatest(F.size(gains), F.lit(1))


def secret_spans(text: Column, ratios: list[float]) -> Column:
    """Array of ``(start, order, kind, end)``, sorted: the known forms, then ``random``."""

    def of(order: int, kind: str, found: Column) -> Column:
        order_col = F.lit(order)
        return F.transform(
            found, lambda s: F.struct(s["start"].alias("start"), order_col.alias("order"), F.lit(kind).alias("kind"), s["end"].alias("end"))
        )

    spans = []
    for order, (kind, (pattern, group, least)) in enumerate(FORMS.items()):
        long_enough = lambda s, least=least: s["size"] >= least
        spans.append(of(order, kind, F.filter(match_spans(text, pattern, group), long_enough)))
    random = F.filter(match_spans(text, TOKEN), lambda s: randomness(s["value"], ratios) >= RANDOM_FROM)
    return F.array_sort(F.concat(*spans, of(len(FORMS), "random", random)))


def scan(docs: DataFrame, text_col: str = "text", ratios: list[float] | None = None) -> DataFrame:
    """Each row of ``docs`` as column ``doc``, with its ``secrets``.

    A null or empty text holds none. ``ratios`` comes from :func:`train`; without it the
    models are trained on a sample of ``docs``, which then needs ``doc_id`` and ``text``.
    """
    ratios = ratios or train(labelled_samples(docs))
    return docs.select(F.struct("*").alias("doc"), secret_spans(whole_text(docs[text_col]), ratios).alias("secrets"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of the secrets in every document."""
    found = scan(read_documents(spark, folder).select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc.doc_id", *(count(kind).alias(f"n_{kind}") for kind in FORMS),
        F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"),
    )
