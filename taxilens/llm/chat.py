"""Conversations as training text with a loss mask, checked by reading them back.

A turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>`` and a
conversation as its turns in order.  :func:`parse_turns` reads this grammar.  A
text is written as it is if it holds no control string and reads back the same;
otherwise a backslash goes before every backslash and into every control
string, which always reads back the same, as the parser drops one backslash
before any character.  The whole conversation is then read back once more and
compared with its source.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Strings that chat templates in use give a meaning; none may appear inside a text.
CONTROL_STRINGS = (START, SEPARATOR, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")


def unescape(text: Column) -> Column:
    """Drop one backslash before any character."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def escape(text: Column) -> Column:
    """Double every backslash and put one after the first character of every control string."""
    heads = "|".join(f"(?<={re.escape(c[0])})(?={re.escape(c[1:])})" for c in CONTROL_STRINGS)
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), heads, r"\\")


def _has_control(text: Column) -> Column:
    return reduce(lambda a, b: a | b, (F.contains(text, F.lit(c)) for c in CONTROL_STRINGS))


def _written(text: Column) -> Column:
    """``text``, escaped if it would not read back the same."""
    return F.when(_has_control(text) | (unescape(text) != text), escape(text)).otherwise(text)


def parse_turns(formatted: Column) -> Column:
    """Turns ``(role, text)`` of a formatted conversation, unescaped, in order."""
    turns = F.split(formatted, re.escape(END))
    return F.transform(
        F.slice(turns, 1, F.size(turns) - 1),
        lambda turn: F.struct(
            unescape(F.substring_index(F.substring(turn, len(START) + 1, 1 << 30), SEPARATOR, 1)).alias("role"),
            unescape(F.substring_index(turn, SEPARATOR, -1)).alias("text"),
        ),
    )


def masked_texts(formatted: Column, loss_spans: Column) -> Column:
    """What the loss mask covers, unescaped, one item per span."""
    return F.transform(
        loss_spans, lambda s: unescape(F.substring(formatted, s["start"].cast("int") + 1, s["length"].cast("int")))
    )


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One training text per conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Returns
    ``conv_id``, ``formatted`` and ``loss_spans``: start and length, in
    characters of ``formatted``, of every text of ``loss_role``.  Turns come by
    number, null first; equal numbers by role, then text.  Null roles and texts
    count as empty, repeated rows as turns of their own; rows without a
    ``conv_id`` form one conversation.  A conversation is one row, so its
    length bounds the memory of a task.
    """
    order = ["turn", "role", "text"]
    empty = F.lit("")
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")
    ).withColumns({"role_out": _written(F.col("role")), "text_out": _written(F.col("text"))})
    head = F.concat(F.lit(START), "role_out", F.lit(SEPARATOR))
    rows = rows.withColumn("piece", F.concat(head, "text_out", F.lit(END)))
    before = Window.partitionBy("conv_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.char_length("piece")).over(before), F.lit(0).cast("long"))
    rows = rows.withColumn("start", offset + F.char_length(head)).withColumn("length", F.char_length("text_out").cast("long"))
    gathered = rows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct(*order, "start", "length", "piece"))).alias("turns")
    )
    spans = F.transform(
        F.filter("turns", lambda t: t["role"] == loss_role),
        lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length")),
    )
    formatted = gathered.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"),
        spans.alias("loss_spans"),
        F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("source"),
    )
    same = parse_turns(F.col("formatted")) == F.col("source")
    checked = F.when(same, F.col("formatted")).otherwise(
        F.raise_error(F.concat(F.lit("conversation does not read back the same: "), F.col("conv_id").cast("string")))
    )
    return formatted.select("conv_id", checked.alias("formatted"), "loss_spans")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of every conversation's turns and masked text, read back from its training text.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, newline, text,
    newline per turn), ``loss_chars`` and ``loss_sha256`` (of the texts under
    the loss mask, joined) and ``formatted_chars``.
    """
    done = format_conversations(turns).select(
        "*",
        parse_turns(F.col("formatted")).alias("turns"),
        F.array_join(masked_texts(F.col("formatted"), F.col("loss_spans")), "").alias("loss"),
    )
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
