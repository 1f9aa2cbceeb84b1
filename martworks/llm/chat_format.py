"""Chat formatting for fine-tuning, as a relational job.

The turns of a conversation are collected and sorted, adjacent turns of one role
become one turn of several messages, and the text for the model is put together
from segments.  Each segment says whether the model is trained on it.  Control
strings inside texts are escaped with a backslash after their first character, which
can be undone exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"
#: Control strings of common chat templates, which no text may bring into a prompt.
RESERVED = ("<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
TRAINED_ROLE = "assistant"

_TAILS = "|".join(re.escape(c[1:]) for c in (TURN, TEXT, NEXT, END, *RESERVED))


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)({_TAILS})", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_TAILS})", "$1$2$3")


def _segment(text: Column, trained: Column) -> Column:
    return F.struct(text.alias("text"), trained.alias("trained"))


def _segments(turn: Column) -> Column:
    """Marks and messages of one merged turn."""
    never = F.lit(False)
    head = _segment(F.concat(F.lit(TURN), escaped(turn["role"]), F.lit(TEXT)), never)

    def message(text: Column, at: Column) -> Column:
        own = _segment(escaped(text), turn["role"] == TRAINED_ROLE)
        return F.when(at == 0, F.array(own)).otherwise(F.array(_segment(F.lit(NEXT), never), own))

    messages = F.flatten(F.transform(turn["texts"], message))
    return F.concat(F.array(head), messages, F.array(_segment(F.lit(END), never)))


def format_conversations(turns: DataFrame, *, conversation_col: str = "conv_id", order_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its id, ``formatted`` and the ``segments`` it consists of.

    A segment is ``(text, trained)``; the segments in order are the formatted text.
    NULL roles and texts count as empty.  Turns without a number come first, and
    turns that share one are sorted by role and text; repeated rows stay.  Rows with
    a NULL conversation id form one conversation.
    """
    turn = F.struct(
        F.col(order_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    sorted_turns = turns.groupBy(F.col(conversation_col).alias("conversation")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    opening = F.expr("filter(sequence(0, size(turns) - 1), i -> i = 0 OR turns[i].role != get(turns, i - 1).role)")
    merged = F.expr(
        "transform(opening, (start, k) -> named_struct('role', turns[start].role, 'texts', transform("
        "slice(turns, start + 1, coalesce(get(opening, k + 1), size(turns)) - start), t -> t.text)))"
    )
    return (
        sorted_turns.withColumn("opening", opening)
        .select("conversation", merged.alias("merged"))
        .select("conversation", F.flatten(F.transform("merged", _segments)).alias("segments"))
        .select(
            F.col("conversation").alias(conversation_col),
            F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
            "segments",
        )
    )


def parse_conversation(formatted: Column) -> Column:
    """The original turns ``(role, text)`` of a formatted conversation, merged ones apart again."""

    def quoted(mark: str) -> str:
        return re.escape(mark)

    def messages(turn: Column) -> Column:
        parts = F.split(F.substring(turn, len(TURN) + 1, 2**31 - 1), quoted(TEXT))
        return F.transform(
            F.split(parts[1], quoted(NEXT)), lambda text: F.struct(unescaped(parts[0]).alias("role"), unescaped(text).alias("text"))
        )

    turns = F.filter(F.split(formatted, quoted(END)), lambda turn: turn != "")
    return F.flatten(F.transform(turns, messages))


def trained_text(segments: Column) -> Column:
    """All text the model is trained on, unescaped, with nothing in between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescaped(s["text"])), "")


def round_trip_report(formatted: DataFrame, *, conversation_col: str = "conv_id") -> DataFrame:
    """Counts and digests of what ``format_conversations`` wrote, read back from it."""
    read = formatted.select(
        conversation_col, "formatted", parse_conversation(F.col("formatted")).alias("turns"), trained_text(F.col("segments")).alias("trained")
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        conversation_col,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
