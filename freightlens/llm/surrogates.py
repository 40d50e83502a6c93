"""Personal data replaced by surrogates of the same type, sex, script and format.

E-mail addresses, network addresses, card and phone numbers and personal names are found
by pattern. Each distinct value gets one surrogate, derived from a secret key, so that it
reads the same everywhere and two different people stay two. Surrogates that meet, or
that equal a real value of the corpus, are drawn again until none do.

Letters become letters and digits digits, in place, so punctuation, spacing and case
stay. Given names move within a list of their own sex and script.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.llm.common import read_documents, row_key, saved, whole_text

# Given names by sex and script, each replaced by another of its list.
GIVEN_NAMES = {
    "female": ["Anna", "Emma", "Julia", "Laura", "Maria", "Marie", "Nina", "Olivia", "Sarah", "Sophie"],
    "male": ["Daniel", "David", "James", "John", "Lucas", "Martin", "Michael", "Peter", "Robert", "Thomas"],
    "female-cyrillic": ["Анна", "Елена", "Ирина", "Мария", "Наталья", "Ольга"],
    "male-cyrillic": ["Алексей", "Андрей", "Дмитрий", "Иван", "Михаил", "Сергей"],
}

_NAMES = "|".join(name for names in GIVEN_NAMES.values() for name in names)

# Patterns by type, tried in this order at each place.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\d|\.\d)",
    "card": r"(?<![\dA-Za-z])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\dA-Za-z])",
    "phone": r"(?<![\dA-Za-z])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3,4}(?:[ .-]\d{2,4}){1,2}(?![\dA-Za-z])|\+\d{8,15}(?!\d)",
    "ssn": r"(?<![\dA-Za-z-])\d{3}-\d{2}-\d{4}(?![\dA-Za-z-])",
    "name": rf"(?<!\p{{L}})(?:{_NAMES}) \p{{Lu}}\p{{Ll}}+(?!\p{{L}})",
}
ANY = "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())

# Letters that replace letters, by script.
LATIN = "abcdefghijklmnopqrstuvwxyz"
CYRILLIC = "абвгдежзиклмнопрстуфхцчшэюя"


def kind_of(value: Column) -> Column:
    """The type of a found value."""
    kind = F.lit("name")
    for name, pattern in reversed([(n, p) for n, p in PATTERNS.items() if n != "name"]):
        kind = F.when(value.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return kind


def canonical(value: Column, kind: Column) -> Column:
    """What two spellings of one value share: digits alone, or lower-case letters."""
    return F.when(kind.isin("card", "phone", "ssn"), F.regexp_replace(value, r"\D", "")).otherwise(F.lower(value))


def _drawn(digest: Column, i: Column, most: Column | int) -> Column:
    """The ``i``-th number below ``most`` that a hexadecimal digest gives."""
    byte_pair = F.substring(digest, (i % 31 * 4 + 1).cast("int"), F.lit(4))
    return (F.conv(byte_pair, 16, 10).cast("int") % most).cast("int")


def _in_place(value: Column, digest: Column) -> Column:
    """Every letter and digit replaced by another of its sort, the rest kept."""

    def letter(alphabet: str, c: Column, i: Column) -> Column:
        new = F.substring(F.lit(alphabet), _drawn(digest, i, len(alphabet)) + 1, F.lit(1))
        return F.when(F.lower(c) == c, new).otherwise(F.upper(new))

    def character(c: Column, i: Column) -> Column:
        return (
            F.when(c.rlike("^[0-9]$"), _drawn(digest, i, 10).cast("string"))
            .when(c.rlike("^[A-Za-z]$"), letter(LATIN, c, i))
            .when(c.rlike(r"^\p{IsCyrillic}$"), letter(CYRILLIC, c, i))
            .when(c.rlike(r"^\p{L}$"), letter(LATIN, c, i))
            .otherwise(c)
        )

    return F.array_join(F.transform(F.split(value, ""), character), "")


def surrogate(value: Column, kind: Column, key: str, attempt: Column) -> Column:
    """The surrogate of a canonical value; ``attempt`` counts earlier draws that met another."""
    digest = F.sha2(F.concat_ws("\n", F.lit(key), kind, value, attempt.cast("string")), 512)
    part = lambda i: F.conv(F.substring(digest, 4 * i + 1, 4), 16, 10).cast("int")
    # Reserved range, which no real host has, unless it fills up.
    first = F.when(attempt < 8, 240 + part(3) % 16).otherwise(part(3) % 256)
    ip = F.concat_ws(".", first.cast("string"), *((part(k) % 256).cast("string") for k in range(3)))
    local = F.substring_index(value, "@", 1)
    # Reserved domain, and a letter more for every draw, so short addresses never run out.
    email = F.concat(_in_place(local, digest), F.substring(F.translate(digest, "0123456789", "ghijklmnop"), F.lit(1), attempt), F.lit("@mail.example.org"))
    given, family = F.substring_index(value, " ", 1), F.substring_index(value, " ", -1)
    other = given
    for names in GIVEN_NAMES.values():
        lower = [n.lower() for n in names]
        place = F.array_position(F.array(*map(F.lit, lower)), given).cast("int")
        # A step of at least one, so nobody keeps the name.
        moved = F.get(F.array(*map(F.lit, names)), (place + _drawn(digest, F.lit(30), len(names) - 1)) % len(names))
        other = F.when(place > 0, moved).otherwise(other)
    more = F.substring(F.translate(digest, "0123456789", "ghijklmnop"), F.lit(1), attempt)
    name = F.concat(other, F.lit(" "), F.initcap(F.concat(_in_place(family, digest), more)))
    return F.when(kind == "email", email).when(kind == "ip", ip).when(kind == "name", name).otherwise(_in_place(value, digest))


def surrogate_table(values: DataFrame, key: str) -> DataFrame:
    """``kind``, ``value`` and ``surrogate`` for every distinct canonical value.

    No two values of a kind share a surrogate, and none equals a value of the corpus.
    Only values whose surrogate met another draw again.
    """
    values = saved(values.select("kind", "value").distinct(), "personal-values")
    real = values.select("kind", F.col("value").alias("taken"), F.lit(None).cast("string").alias("by"))
    drawn = values.withColumn("attempt", F.lit(0))
    while True:
        made = surrogate(F.col("value"), F.col("kind"), key, F.col("attempt"))
        drawn = drawn.select("kind", "value", "attempt", made.alias("surrogate"))
        drawn = saved(drawn.withColumn("taken", canonical(F.col("surrogate"), F.col("kind"))), "surrogates")
        claims = real.unionByName(drawn.select("kind", "taken", F.col("value").alias("by")))
        # Of several values with one surrogate the first keeps it, unless it is a real value.
        keeps = F.when(F.count("*") == F.count("by"), F.min("by")).alias("keeps")
        meets = claims.groupBy("kind", "taken").agg(F.count("*").alias("n"), keeps).where("n > 1")
        meets = saved(meets, "surrogate-meetings")
        if meets.isEmpty():
            return drawn.select("kind", "value", "surrogate")
        again = F.col("n").isNotNull() & ~F.col("value").eqNullSafe(F.col("keeps"))
        drawn = drawn.join(meets, ["kind", "taken"], "left")
        drawn = drawn.select("kind", "value", (F.col("attempt") + again.cast("int")).alias("attempt"))


def dressed(found: Column, kind: Column, new: Column) -> Column:
    """A surrogate in the format of the place where the value was found."""
    digits_to = lambda i: F.length(F.regexp_replace(F.substring(found, F.lit(1), i + 1), r"\D", ""))
    filled = F.transform(F.split(found, ""), lambda c, i: F.when(c.rlike("^[0-9]$"), F.substring(new, digits_to(i), F.lit(1))).otherwise(c))
    return F.when(kind.isin("card", "phone", "ssn"), F.array_join(filled, "")).when(F.upper(found) == found, F.upper(new)).otherwise(new)


def without_personal_data(docs: DataFrame, key: str, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Each row of ``docs`` as column ``doc``, with its ``new_text`` and the ``kinds`` replaced.

    One ``key`` gives the same surrogates again; without it they cannot be traced back. A
    null text stays null. Texts without personal data stay as they are.
    """
    text = whole_text(docs[text_col])
    rows = docs.select(F.struct("*").alias("doc"), docs[text_col].alias("text"), row_key(docs[id_col], text).alias("key"))
    found = docs.select(row_key(docs[id_col], text).alias("key"), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)).alias("found"))
    found = found.where(F.size("found") > 0).distinct().select("key", F.posexplode("found").alias("at", "found"))
    found = found.withColumn("kind", kind_of(F.col("found")))
    found = saved(found.withColumn("value", canonical(F.col("found"), F.col("kind"))), "personal-data")
    new = found.join(surrogate_table(found, key), ["kind", "value"])
    new = new.withColumn("new", dressed(F.col("found"), F.col("kind"), F.col("surrogate")))
    new = new.groupBy(F.col("key").alias("of")).agg(F.sort_array(F.collect_list(F.struct("at", "new", "kind"))).alias("new"))
    # Always the same join: whether the replacements fit in memory must not change the plan.
    rows = rows.join(saved(new, "personal-replacements").hint("merge"), rows["key"].eqNullSafe(F.col("of")), "left")
    parts = F.zip_with(F.split("text", ANY, -1), "new", lambda gap, x: F.concat(gap, F.coalesce(x["new"], F.lit(""))))
    return rows.select(
        "doc",
        F.when(F.col("new").isNull(), F.col("text")).otherwise(F.array_join(parts, "")).alias("new_text"),
        F.coalesce(F.transform("new", lambda x: x["kind"]), F.array().cast("array<string>")).alias("kinds"),
    )


def document_surrogates(spark: SparkSession, folder: str, key: str = "corpus") -> DataFrame:
    """Every document's text with surrogates for personal data, and how many of each type."""
    rows = without_personal_data(read_documents(spark, folder).select("doc_id", "text"), key)
    count = lambda kind: F.size(F.filter("kinds", lambda k: k == kind)).cast("bigint").alias(f"n_{kind}")
    return rows.select("doc.doc_id", F.col("new_text").alias("text"), *map(count, PATTERNS))
