"""Chats as training examples: one for every assistant turn, trained on that reply alone.

An example is the conversation up to and including one assistant turn.  Each
turn reads ``### role: text</turn>`` and a line break.  Characters that could
pass for these marks are written as ``\\b``, ``\\l``, ``\\h`` and ``\\c`` inside
roles and texts, so reading an example back gives the exact turns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"
#: What stands for each control character inside a role or text.
ESCAPES = {"\\": "\\b", "<": "\\l", "#": "\\h", ":": "\\c"}


def escape(text: Column) -> Column:
    return reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), ESCAPES.items(), text)


def unescape(text: Column) -> Column:
    """The inverse of ``escape``; the backslash comes last, so what it yields is not read again."""
    return reduce(lambda t, pair: F.replace(t, F.lit(pair[1]), F.lit(pair[0])), reversed(ESCAPES.items()), text)


def expand_replies(turns: DataFrame) -> DataFrame:
    """Examples from the turns (``conv_id, turn, role, text``) of all conversations.

    Returns ``conv_id, example`` (from 1), ``examples`` (of the conversation),
    ``text``, and the part to train on: ``loss_start`` (characters before it) and
    ``loss_chars``.  Turns after the last reply, or of a conversation without
    one, form a last example with nothing to train on, so no turn is lost.

    Turns are ordered by ``turn``, ties by role and text; a null turn comes
    first.  Null roles and texts count as empty; rows with a null ``conv_id``
    form one conversation.  Other columns are left out.
    """
    blank = F.lit("")
    rows = turns.select("conv_id", "turn", *(F.coalesce(c, blank).alias(c) for c in ("role", "text")))
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    parts = F.transform(
        "turns",
        lambda t: F.struct(
            (t.role == "assistant").alias("reply"),
            F.concat(F.lit(TURN_START), escape(t.role), F.lit(ROLE_END)).alias("head"),
            escape(t.text).alias("body"),
        ),
    )
    size = F.size("parts")
    ends = F.filter(F.sequence(F.lit(1), size), lambda k: F.element_at("parts", k).reply | (k == size))
    formatted = F.transform(
        F.slice("parts", F.lit(1), F.col("last") - 1), lambda p: F.concat(p["head"], p["body"], F.lit(TURN_END))
    )
    return (
        whole.select("conv_id", parts.alias("parts"))
        .select("conv_id", "parts", F.size(ends).alias("examples"), F.posexplode(ends).alias("before", "last"))
        .select(
            "conv_id",
            (F.col("before") + 1).alias("example"),
            "examples",
            F.array_join(formatted, "").alias("context"),
            F.element_at("parts", F.col("last")).alias("own"),
        )
        .select(
            "conv_id",
            "example",
            "examples",
            F.concat("context", "own.head", "own.body", F.lit(TURN_END)).alias("text"),
            (F.length("context") + F.length("own.head")).alias("loss_start"),
            F.when(F.col("own.reply"), F.length("own.body")).otherwise(0).alias("loss_chars"),
        )
    )


def read_turns(text: Column) -> Column:
    """The turns of an example's text: an array of ``role`` and ``text``."""
    marked = F.split(text, TURN_END)

    def turn(part: Column) -> Column:
        inner = F.substring(part, len(TURN_START) + 1, 2**31 - 1)
        role = F.substring_index(inner, ROLE_END, 1)
        body = F.substr(inner, F.length(role) + len(ROLE_END) + 1)
        return F.struct(unescape(role).alias("role"), unescape(body).alias("text"))

    return F.transform(F.slice(marked, 1, F.size(marked) - 1), turn)


def summarise_examples(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation say when read back.

    The turns come from the last example, which holds them all; the trained
    text from the marked part of every example, in order.
    """
    turns = F.when(F.col("example") == F.col("examples"), read_turns(F.col("text")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    reply = unescape(F.substr("text", F.col("loss_start") + 1, F.col("loss_chars")))
    trained = F.array_join(F.transform(F.array_sort("replies"), lambda r: r.reply), "")
    return (
        examples.withColumn("turns", turns)
        .select(
            "conv_id",
            "example",
            F.length("text").alias("chars"),
            F.size("turns").alias("n"),
            F.when(F.col("turns").isNotNull(), F.sha2(said, 256)).alias("sha"),
            reply.alias("reply"),
        )
        .groupBy("conv_id")
        .agg(
            F.max("n").cast("bigint").alias("n_turns"),
            F.max("sha").alias("turns_sha256"),
            F.collect_list(F.struct("example", "reply")).alias("replies"),
            F.sum("chars").alias("formatted_chars"),
        )
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            F.length(trained).cast("bigint").alias("loss_chars"),
            F.sha2(trained, 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
