"""Chats as training text with a loss mask, from tables with one row a turn.

A formatted chat is a series of blocks, one for each run of turns by one role::

    ### user:
    first text</turn>second text</turn>
    ### assistant:
    reply</turn>

Backslashes, ``#``, ``/`` after ``<`` and, in roles, ``:`` are escaped by a backslash, so no
text can imitate a mark, and ``read_chats`` recovers every turn. Everything is built
from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"
_OPEN, _CLOSE, _BLOCK_END = "### ", "</turn>", "\n"


def _escaped(text: Column, special: str = r"[\\#]|(?<=<)/") -> Column:
    return F.regexp_replace(text, f"({special})", r"\\$1")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(turns: DataFrame) -> DataFrame:
    """Format ``conv_id``, ``turn``, ``role`` and ``text`` rows into one row a conversation.

    Returns ``conv_id``, ``formatted``, and ``mask``: runs of characters of the
    formatted text in order, each with its ``length`` and whether it is ``learned``,
    as the assistant's texts are. Null roles and texts are empty. Turns with equal
    numbers are ordered by role and text, and null numbers come first. Other columns are ignored.
    """
    rows = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("said"))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("turns"))
    starts = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: (i == 1) | (
        F.element_at("turns", i)["role"] != F.element_at("turns", F.greatest(i - 1, F.lit(1)))["role"]))
    chats = chats.withColumn("starts", starts)
    blocks = F.transform("starts", lambda start, k: F.struct(
        F.element_at("turns", start)["role"].alias("role"),
        F.transform(F.slice("turns", start, F.coalesce(F.get("starts", k + 1), F.size("turns") + 1) - start),
                    lambda t: _escaped(t["text"])).alias("texts")))
    chats = chats.select("conv_id", blocks.alias("blocks"))
    pieces = F.flatten(F.transform("blocks", lambda b: F.concat(
        F.array(_piece(F.concat(F.lit(_OPEN), _escaped(b["role"], r"[\\#:]"), F.lit(":\n")), F.lit(False))),
        F.flatten(F.transform(b["texts"], lambda t: F.array(
            _piece(t, b["role"] == LEARNED_ROLE), _piece(F.lit(_CLOSE), F.lit(False))))),
        F.array(_piece(F.lit(_BLOCK_END), F.lit(False))))))
    return chats.select("conv_id", pieces.alias("pieces")).select(
        "conv_id", F.array_join("pieces.text", "").alias("formatted"),
        F.transform("pieces", lambda p: F.struct(F.length(p["text"]).alias("length"), p["learned"])).alias("mask"))


def _piece(text: Column, learned: Column) -> Column:
    return F.struct(text.alias("text"), learned.alias("learned"))


def read_chats(chats: DataFrame) -> DataFrame:
    """Recover from ``formatted`` and ``mask`` the ``turns`` (role and text) and the ``learned`` text, unescaped."""
    blocks = F.slice(F.split("formatted", _OPEN, -1), 2, F.size(F.split("formatted", _OPEN, -1)))
    head = r"(?s)^((?:\\.|[^\\:])*+):\n"
    turns = F.flatten(F.transform(blocks, lambda b: F.transform(
        _all_but_last(F.split(F.regexp_replace(b, head, ""), _CLOSE, -1)),
        lambda text: F.struct(_unescaped(F.regexp_extract(b, head, 1)).alias("role"), _unescaped(text).alias("text")))))
    start = F.struct(F.lit(1).alias("at"), F.lit("").alias("learned"))
    under_mask = F.aggregate("mask", start, lambda done, run: F.struct(
        (done["at"] + run["length"]).alias("at"),
        F.when(run["learned"], F.concat(done["learned"], F.substring(F.col("formatted"), done["at"], run["length"])))
        .otherwise(done["learned"]).alias("learned")), lambda done: done["learned"])
    return chats.withColumns({"turns": turns, "learned": _unescaped(under_mask)})


def _all_but_last(parts: Column) -> Column:
    return F.slice(parts, 1, F.size(parts) - 1)
