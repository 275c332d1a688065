r"""Training examples from conversations, one for each assistant reply.

A turn is written ``<s>role\ntext</s>``. Control strings inside roles and texts get a backslash
after their first character, and backslashes are doubled, so the written form reads back exactly.
Every assistant turn becomes an example of its own: all earlier turns are context, and only the
text of that reply is trainable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def escaped(text: Column) -> Column:
    """Text in which no control string can be read."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, r"<(/?s>)", r"<\\$1")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def reply_examples(conversations: DataFrame) -> DataFrame:
    """Expand conversations into rows (conv_id, example, text, loss_start, loss_length).

    ``conversations`` has one row per turn: conv_id, turn, role, text; other columns are ignored.
    Turns are ordered by turn, then role and text; null roles and texts are empty, null turns come
    first, and repeated rows are turns of their own. ``example`` counts from 0. The trainable
    characters start at ``loss_start`` (from 0). Turns after the last reply, or a conversation
    without replies, give one more example with nothing trainable, so that no turn is lost. The
    examples of a conversation repeat its context, so their size grows with the square of its
    turns; a conversation is held in one row.
    """
    role = F.replace(escaped(F.col("role")), F.lit("\n"), F.lit("\\\n"))
    head = F.concat(F.lit("<s>"), role, F.lit("\n"))
    turns = conversations.select(
        "conv_id",
        F.struct(
            "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("plain"),
            head.alias("head"), escaped(F.col("text")).alias("text"),
        ).alias("t"),
    )
    turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    ends = F.expr(
        """filter(sequence(1, size(turns)), i -> turns[i - 1].role = 'assistant' OR i = size(turns))"""
    )
    examples = turns.select("conv_id", "turns", F.posexplode(ends).alias("example", "end"))
    last = F.expr("turns[end - 1]")
    before = F.expr("array_join(transform(slice(turns, 1, end - 1), t -> t.head || t.text || '</s>'), '')")
    examples = examples.select("conv_id", "example", last.alias("last"), before.alias("before"))
    trainable = F.col("last.role") == "assistant"
    return examples.select(
        "conv_id", "example",
        F.concat("before", "last.head", "last.text", F.lit("</s>")).alias("text"),
        (F.length("before") + F.length("last.head")).alias("loss_start"),
        F.when(trainable, F.length("last.text")).otherwise(0).alias("loss_length"),
    )


def read_back(examples: DataFrame) -> DataFrame:
    """Recover conversations from their examples: rows (conv_id, turns, replies, formatted_chars).

    ``turns`` are (role, text) in order, read from the last example; ``replies`` are the trainable
    texts of all examples in order.
    """
    reply = F.expr("substring(text, loss_start + 1, loss_length)")
    read = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("whole"),
        F.sort_array(F.collect_list(F.struct("example", reply.alias("reply")))).alias("replies"),
        F.sum(F.length("text").cast("long")).alias("formatted_chars"),
    )
    written = F.filter(F.split("whole", "</s>"), lambda t: t != "")

    def turn(t: Column) -> Column:
        # The first line break that isn't escaped ends the role.
        role = F.regexp_extract(t, r"(?s)^<s>((?:[^\\\n]|\\.)*)\n", 1)
        text = F.substring(t, F.length(role) + 5, F.length(t))
        return F.struct(unescaped(role).alias("role"), unescaped(text).alias("text"))

    return read.select(
        "conv_id", F.transform(written, turn).alias("turns"),
        F.transform("replies", lambda r: unescaped(r["reply"])).alias("replies"), "formatted_chars",
    )
