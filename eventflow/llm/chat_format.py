"""Chat training text: one marked-up string per conversation, with the parts that count for the loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END, LINE = "<|im_start|>", "<|im_next|>", "<|im_end|>\n", "<|im_line|>"


def escape(text: Column) -> Column:
    """Add a backslash inside every ``<|``, so that no marker can occur in the text."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``segments`` (array of ``text`` and ``loss``) and ``formatted``, their concatenation.

    Turns are taken in the order of ``turn``, equal ones by role and text, nulls first.  Neighbouring
    turns of one role share a single header and are set apart by a marker of their own.  Null texts
    and roles are empty strings, a null ``conv_id`` is a conversation too, repeated rows are repeated
    turns, and columns other than ``conv_id``, ``turn``, ``role`` and ``text`` are ignored.  The result
    holds each conversation in one string, so a single conversation must fit into one row.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    talks = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns")
    )

    def parts(turn: Column, i: Column) -> Column:
        before = F.when(i > 0, F.get("turns", i - 1)["role"])
        after = F.get("turns", i + 1)["role"]
        header = F.concat(F.lit(START), F.replace(escape(turn["role"]), F.lit("\n"), F.lit(LINE)), F.lit("\n"))
        return F.array(
            F.struct(F.when(before == turn["role"], F.lit(NEXT)).otherwise(header).alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(turn["text"]).alias("text"), (turn["role"] == trained_role).alias("loss")),
            F.struct(F.when(after == turn["role"], F.lit("")).otherwise(F.lit(END)).alias("text"), F.lit(False).alias("loss")),
        )

    segments = talks.select("conv_id", F.flatten(F.transform("turns", parts)).alias("segments"))
    return segments.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def parse_formatted(formatted: Column) -> Column:
    """The turns of a formatted string, as an array of ``role`` and ``text``."""

    def block_turns(block: Column) -> Column:
        head = F.substring_index(block, "\n", 1)
        size = F.char_length(head)
        body = F.substr(block, size + 2, F.char_length(block) - size - 1 - len(END))
        role = unescape(F.replace(head, F.lit(LINE), F.lit("\n")))
        return F.transform(
            F.split(body, r"<\|im_next\|>"), lambda text: F.struct(role.alias("role"), unescape(text).alias("text"))
        )

    blocks = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda _, i: i > 0)
    return F.flatten(F.transform(blocks, block_turns))


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the parts."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
