"""Chat formatting: the best branches of reply trees, each as one training conversation.

Messages point to the message they answer. Self-joins that double their reach each time
list the ancestors of every last reply, so a tree as deep as a thousand turns takes ten
of them. Branches are ranked by the mean score of their messages.

A conversation is written turn by turn as::

    ### role: text
    </turn>

Control strings inside a text get a backslash in front, and so does any run of
backslashes before one; reading takes it away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.llm.common import let, saved, starts_from_lengths

HEAD, TAIL = "### ", "\n</turn>\n"

# Strings that mark turns, as a regular expression.
CONTROL = "(?:### |</turn>)"


def escaped(text: Column) -> Column:
    """The text with its control strings made harmless."""
    return F.regexp_replace(text, rf"(?<!\\)(\\*+{CONTROL})", r"\\$1")


def unescaped(text: Column) -> Column:
    """What :func:`escaped` was given."""
    return F.regexp_replace(text, rf"(?<!\\)\\(\\*+{CONTROL})", "$1")


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One message for each ``tree`` and ``node``: of several, the one with the smallest parent, role, text and score."""
    said = F.min(F.struct("parent", "role", "text", "score")).alias("said")
    return messages.groupBy("tree", "node").agg(said).select("tree", "node", "said.*")


def branches(messages: DataFrame) -> DataFrame:
    """Every path from a root to a last reply: ``tree``, ``leaf``, ``node`` and ``above``,
    the number of turns from the node down to the leaf.

    ``messages`` has ``tree``, ``node`` and ``parent``, null at a root, and each node once.
    A reply to a missing message starts a path of its own. Where messages answer each
    other in a circle, a path that leads into it takes each of them once; a circle that
    nothing else answers has no last reply and so no path.
    """
    nodes = saved(messages.select("tree", "node", "parent"), "reply-nodes")
    known = nodes.select("tree", F.col("node").alias("parent"))
    jumps = saved(nodes.join(known, ["tree", "parent"]).select("tree", "node", F.col("parent").alias("up")), "reply-jumps")
    answered = jumps.select("tree", F.col("up").alias("node")).distinct()
    paths = nodes.join(answered, ["tree", "node"], "left_anti").select("tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("above"))
    paths, reach = saved(paths, "reply-paths"), 1
    size, before = paths.count(), 0
    # A round that finds no new message has gone round a circle, or has reached every root.
    while size > before and not jumps.isEmpty():
        further = paths.join(jumps, ["tree", "node"]).select("tree", "leaf", F.col("up").alias("node"), (F.col("above") + reach).alias("above"))
        met = paths.union(further).groupBy("tree", "leaf", "node").agg(F.min("above").alias("above"))
        paths = saved(met, "reply-paths")
        onwards = jumps.select("tree", F.col("node").alias("up"), F.col("up").alias("top"))
        jumps = saved(jumps.join(onwards, ["tree", "up"]).select("tree", "node", F.col("top").alias("up")), "reply-jumps")
        reach *= 2
        size, before = paths.count(), size
    return paths


def formatted(messages: DataFrame, most_branches: int | None = None) -> DataFrame:
    """Conversations: ``tree``, ``leaf``, ``score``, ``n_turns``, ``text`` and ``loss``.

    ``messages`` has ``tree``, ``node``, ``parent``, ``role``, ``text`` and ``score``; null
    texts and roles are written as empty, null scores count as 0, and ``tree`` and ``node``
    must not be null. ``loss`` lists the spans of the assistant's texts in ``text``, in
    code points, end exclusive. ``most_branches`` keeps that many of the best branches of
    each tree; of equal scores the smaller leaf comes first. A message sent several times
    counts once, as :func:`distinct_messages` says. An empty table gives none.
    """
    messages = distinct_messages(messages)
    turns = branches(messages).join(messages.select("tree", "node", "role", "text", "score"), ["tree", "node"])
    turn = F.struct(
        (-F.col("above")).alias("order"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.concat(F.lit(HEAD), F.url_encode(F.coalesce("role", F.lit(""))), F.lit(": ")).alias("head"),
        escaped(F.coalesce("text", F.lit(""))).alias("text"),
    )
    paths = turns.groupBy("tree", "leaf").agg(
        F.avg(F.coalesce("score", F.lit(0.0))).alias("score"), F.sort_array(F.collect_list(turn)).alias("turns")
    )
    if most_branches is not None:
        best = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
        paths = paths.withColumn("best", F.row_number().over(best)).where(F.col("best") <= most_branches)
    lengths = F.transform("turns", lambda t: (F.length(t["head"]) + F.length(t["text"]) + len(TAIL)).cast("bigint"))
    spans = let(
        starts_from_lengths(lengths),
        lambda starts: F.transform(
            F.filter(F.transform("turns", lambda t, k: F.struct(t.alias("t"), F.get(starts, k).alias("at"))), lambda x: x["t"]["role"] == "assistant"),
            lambda x: F.struct(
                (x["at"] + F.length(x["t"]["head"])).alias("start"),
                (x["at"] + F.length(x["t"]["head"]) + F.length(x["t"]["text"])).alias("end"),
            ),
        ),
    )
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["text"], F.lit(TAIL))), "")
    return paths.select("tree", "leaf", "score", F.size("turns").cast("bigint").alias("n_turns"), text.alias("text"), spans.alias("loss"))


def turns_of(text: Column) -> Column:
    """The turns of a formatted conversation: array of ``(role, text)``."""
    pieces = F.filter(F.split(text, TAIL), lambda x: x != "")

    def turn(piece: Column) -> Column:
        colon = F.instr(piece, F.lit(": "))
        return F.struct(
            F.url_decode(F.substring(piece, F.lit(len(HEAD) + 1), colon - len(HEAD) - 1)).alias("role"),
            unescaped(F.substring(piece, colon + 2, F.length(piece))).alias("text"),
        )

    return F.transform(pieces, turn)


def masked_text(text: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between its parts."""
    return F.array_join(F.transform(loss, lambda s: unescaped(F.substring(text, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")


def linear_trees(rows: DataFrame) -> DataFrame:
    """Plain conversations as reply trees with one branch, each turn answering the one before.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``. Repeated turns all stay, in the
    order of role and text. Rows without a ``conv_id`` form one conversation.
    """
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = rows.select("conv_id", "role", "text", F.row_number().over(by_turn).alias("node"))
    return rows.select(
        F.struct("conv_id").alias("tree"), "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score")
    )


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Plain conversations formatted, then read back: digests of their turns and of the text under the loss mask."""
    texts = formatted(linear_trees(rows)).withColumns({"turns": turns_of(F.col("text")), "masked": masked_text(F.col("text"), F.col("loss"))})
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return texts.select(
        "tree.conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("masked").cast("bigint").alias("loss_chars"),
        F.sha2("masked", 256).alias("loss_sha256"),
        F.length("text").cast("bigint").alias("formatted_chars"),
        F.col("text").alias("formatted"),
    )
