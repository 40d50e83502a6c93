"""Quality rules as weak supervision: rules vote, and a fitted model weighs the votes.

Each rule looks at one measure of a text and votes good, poor, or abstains. No single
vote decides. Expectation-maximisation estimates, over all documents, how often each
rule votes each way on good and on poor texts; a document's posterior probability of
being good follows from its votes. A rule is taken to fault good texts rarely, so texts
that only one rule faults cannot pass as good by being many. Texts under a minimum
length or made mostly of repeated phrases fail outright.

Only vote patterns with their counts leave the cluster: at most ``3 ** rules`` rows,
however large the corpus is.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.llm.common import let, read_documents, saved, total, whole_text, words_of

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Posterior probability of being good from which a document is kept.
KEEP_FROM = 0.5

# Most of the good texts that a rule may fault, and most of the texts with its own fault that it may miss.
FALSE_ALARMS = 0.001
MISSES = 0.01

# Words within which variety is measured, so that it does not fall with a text's length.
VARIETY_WORDS = 100

VOTES = GOOD, ABSTAIN, POOR = 1, 0, -1

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_fresh_words", "n_capitals",
    "n_stops",
)


def _windows(hashes: str) -> Column:
    """One hash for each window of three words; none for shorter texts."""
    n = F.greatest(F.size(hashes) - 2, F.lit(0))
    three = F.arrays_zip(F.slice(hashes, 1, n).alias("a"), F.slice(hashes, 2, n).alias("b"), F.slice(hashes, 3, n).alias("c"))
    return F.transform(three, lambda x: F.xxhash64(x))


def _words_in_repeats(windows: str) -> Column:
    """How many words the windows cover that stand next to an equal one in sorted order."""
    equal = F.filter(F.transform(windows, lambda x, k: F.struct(x["i"].alias("i"), F.get(windows, k + 1).alias("next"), x["h"].alias("h"))), lambda x: x["next"]["h"] == x["h"])
    starts = F.sort_array(F.array_distinct(F.flatten(F.transform(equal, lambda x: F.array(x["i"], x["next"]["i"])))))
    return let(
        starts,
        lambda at: total(
            F.transform(at, lambda i, k: F.when(k == 0, 3).otherwise(F.least(F.lit(3), i - F.get(at, k - 1))).cast("bigint"))
        ),
    )


def _fresh_words(hashes: str) -> Column:
    """Words that are the first of their kind in their block of :data:`VARIETY_WORDS`."""
    blocks = F.sequence(F.lit(1), F.greatest(F.size(hashes), F.lit(1)), F.lit(VARIETY_WORDS))
    return total(F.transform(blocks, lambda i: F.size(F.array_distinct(F.slice(hashes, i, VARIETY_WORDS))).cast("bigint")))


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Each row of ``docs`` as column ``doc``, beside the measures of its text.

    ``n_repeat_words`` counts the words inside three-word windows that occur at least
    twice in the text; ``n_dup_lines`` the lines with a word that equal an earlier one.
    A null or empty text measures 0 throughout. Extra columns of any name ride along
    inside ``doc``.
    """
    rows = docs.select(F.struct("*").alias("doc"), whole_text(docs[text_col]).alias("t"))
    rows = rows.withColumn("w", words_of(F.col("t")))
    rows = rows.withColumn("lines", F.filter(F.split("t", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    rows = rows.withColumn("hashes", F.transform("w", lambda x: F.xxhash64(x)))
    rows = rows.withColumn("windows", _windows("hashes"))
    # Most texts repeat no window; only the others are sorted.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    rows = rows.withColumn("sorted", F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    length = lambda pattern: F.length(F.regexp_replace("t", pattern, ""))
    measures = [
        F.size("w").alias("n_words"),
        F.length(F.array_join("w", "")).alias("word_chars"),
        (F.length("t") - length(r"[#*$%&|<>]")).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.coalesce(_words_in_repeats("sorted"), F.lit(0)).alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
        _fresh_words("hashes").alias("n_fresh_words"),
        (F.length("t") - length("[A-Z]")).alias("n_capitals"),
        (F.length("t") - length("[.,;:!?]")).alias("n_stops"),
    ]
    # Unpacked from one struct, each measure is computed once, however often rules use it.
    together = F.struct(*(m.cast("bigint").alias(name) for m, name in zip(measures, MEASURES)))
    return rows.select("doc", F.inline(F.array(together)))


def _share(part: str, whole: str = "n_words") -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def _vote(poor: Column, good: Column) -> Column:
    return F.when(poor, POOR).when(good, GOOD).otherwise(ABSTAIN)


def rules() -> dict[str, Column]:
    """Votes by rule name, over the measures."""
    mean_word = _share("word_chars")
    return {
        "length": _vote(F.lit(False), F.col("n_words") >= 3 * MIN_WORDS),
        "symbols": _vote(_share("n_symbols") > 0.1, _share("n_symbols") < 0.02),
        "repeated_words": _vote(_share("n_repeat_words") > 0.4, _share("n_repeat_words") < 0.3),
        "repeated_lines": _vote(_share("n_dup_lines", "n_lines") > 0.5, F.lit(False)),
        "word_length": _vote((mean_word < 3) | (mean_word > 10), mean_word.between(3.5, 8)),
        "capitals": _vote(_share("n_capitals", "word_chars") > 0.3, _share("n_capitals", "word_chars") < 0.1),
        "variety": _vote(_share("n_fresh_words") < 0.2, _share("n_fresh_words") > 0.5),
        "punctuation": _vote(_share("n_stops") > 0.6, _share("n_stops").between(0.02, 0.4)),
    }


@dataclass(frozen=True)
class VoteModel:
    """Kinds of text, the good kind first: each one's log share, and the log chance of each rule's votes."""

    shares: list[float]
    chances: list[dict[str, dict[int, float]]]

    def probability(self) -> Column:
        """Posterior probability that a text is of the good kind, over the measures."""
        others = F.lit(0.0)
        for share, chances in zip(self.shares[1:], self.chances[1:]):
            odds = F.lit(share - self.shares[0])
            for name, vote in rules().items():
                gain = {v: chances[name][v] - self.chances[0][name][v] for v in VOTES}
                odds = odds + F.when(vote == GOOD, gain[GOOD]).when(vote == POOR, gain[POOR]).otherwise(gain[ABSTAIN])
            others = others + F.exp(F.least(odds, F.lit(500.0)))
        return F.lit(1.0) / (F.lit(1.0) + others)


def fit_votes(measures: DataFrame, steps: int = 50) -> VoteModel:
    """Expectation-maximisation over the counts of all vote patterns.

    Rules that look at the same fault agree with one another, so poor texts are modelled
    as one kind for each rule that can find fault. The start takes texts without a vote
    for poor as good, and the others as of the kinds whose rules found fault. Good texts
    are faulted by a rule at most as often as :data:`FALSE_ALARMS` says, and texts that no
    rule faults are hardly ever poor, as :data:`MISSES` says. Each kind has one vote more than its texts cast: for poor from its own rule, else as all texts together
    vote. Without documents every text counts as likely good.
    """
    names = list(rules())
    votes = measures.select(*(vote.alias(name) for name, vote in rules().items()))
    patterns = sorted((tuple(r[:-1]), r[-1]) for r in votes.groupBy(*names).count().collect())
    kinds = range(len(names) + 1)
    n_texts = sum(n for _, n in patterns)
    usual = [{v: (1 + sum(n for pattern, n in patterns if pattern[i] == v)) / (3 + n_texts) for v in VOTES} for i in range(len(names))]
    belongs = []
    for pattern, _ in patterns:
        faults = [float(v == POOR) for v in pattern]
        belongs.append([1.0, *faults] if not any(faults) else [0.0, *(f / sum(faults) for f in faults)])

    def chances_of(kind: int) -> dict[str, dict[int, float]]:
        """Log chance of each rule's votes on texts of one kind."""
        logs = {}
        for i, name in enumerate(names):
            seen = {GOOD: 0.01, ABSTAIN: 0.01, POOR: 0.98} if kind == i + 1 else dict(usual[i])
            for of, (pattern, n) in zip(belongs, patterns):
                seen[pattern[i]] += of[kind] * n
            seen = {v: x / sum(seen.values()) for v, x in seen.items()}
            if kind in (0, i + 1):
                poor = min(seen[POOR], FALSE_ALARMS) if kind == 0 else max(seen[POOR], 1 - MISSES)
                seen = {v: poor if v == POOR else x * (1 - poor) / (1 - seen[POOR]) for v, x in seen.items()}
            logs[name] = {v: math.log(x) for v, x in seen.items()}
        return logs

    for _ in range(steps):
        sizes = [sum(of[c] * n for of, (_, n) in zip(belongs, patterns)) for c in kinds]
        shares = [math.log((size + (c == 0) + 1e-3) / (sum(sizes) + 1 + 1e-3 * len(kinds))) for c, size in enumerate(sizes)]
        chances = [chances_of(c) for c in kinds]
        for k, (pattern, _) in enumerate(patterns):
            logs = [shares[c] + sum(chances[c][name][v] for name, v in zip(names, pattern)) for c in kinds]
            odds = [math.exp(x - max(logs)) for x in logs]
            belongs[k] = [x / sum(odds) for x in odds]
    return VoteModel(shares, chances)


def failed_outright() -> Column:
    """Too few words, or more than half of them in repeated phrases."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def judged(measures: DataFrame, model: VoteModel) -> DataFrame:
    """Measured rows with ``base_failed``, ``quality`` (the posterior) and ``kept``."""
    rows = measures.withColumns({"base_failed": failed_outright(), "quality": model.probability()})
    return rows.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= KEEP_FROM))


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is kept, with their columns unchanged.

    Repeated rows are judged alike. An empty table stays empty. Texts are measured once:
    the model is fitted on the saved measures and then judges them.
    """
    measures = saved(measure(docs, text_col), "measured-documents")
    return judged(measures, fit_votes(measures)).where("kept").select("doc.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures, posterior quality and verdict of every document."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    measures = saved(measure(docs).select(F.struct("doc.doc_id").alias("doc"), *MEASURES), "document-quality")
    return judged(measures, fit_votes(measures)).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )
