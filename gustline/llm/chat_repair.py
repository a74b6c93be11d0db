"""Repair the turn structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Its role initials spell one target string for each length:
``ua``, ``uaua``, ... or ``sua``, ``suaua``, ... A conversation's turns are aligned
with every feasible target by Wagner and Fischer's edit distance. Targets of
different lengths end alike, so their alignments share one table, whose column is
the number of target letters still to come. A quick repair gives the first incumbent
cost, and no cheaper alignment leaves the band around the diagonal that this cost
allows (Ukkonen). The audits of all alignments of least cost are then read back
side by side, and the first in ASCII order wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}
_FAR = 1 << 28
_INK = regex.compile(r"[^\x20\x09-\x0D]")
_LAST_INK = regex.compile(r"(?r)[^\x20\x09-\x0D]")

REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired array<struct<role: string, text: string>>")


def faults(turns: list[tuple[str, str]]) -> str:
    """One letter for each (role, text): ``b`` blank, ``d`` duplicate, ``t`` truncated, ``.`` sound."""
    seen, found = set(), []
    for turn in turns:
        text = turn[1]
        if not _INK.search(text):
            found.append("b")
        elif turn in seen:
            found.append("d")
        else:
            found.append("." if _LAST_INK.search(text)[0] in ".!?" else "t")
        seen.add(turn)
    return "".join(found)


@lru_cache(maxsize=100_000)
def cheapest_edits(initials: str, found: str) -> tuple[int, str]:
    """Cost and audit of the best repair of turns with these role initials and faults.

    The audit has one letter for each edit: ``D`` delete, ``I`` insert, ``K`` keep, ``R`` give another role.
    """
    n = len(initials)
    gone = [f in "bd" for f in found]
    extra = [TRUNCATED * (f == "t") for f in found]
    spare = _quick_repair(initials, gone, extra) - DELETE * sum(gone) - sum(extra)
    # Deleting a truncated turn costs only one more than keeping it.
    shorter, longer = spare // DELETE + min(spare, found.count("t")), spare // INSERT
    band = np.arange(shorter + longer + 1, dtype=np.int32)
    # Letters to come in column 0: as many as turns that may stay, less what can be left out of them.
    first = (np.cumsum([0, *(not g for g in reversed(gone))])[::-1] - shorter).tolist()
    # after[i] and before[i]: least cost of turns i.. by letters to come, after and before a system turn.
    after, before = np.full((2, n + 1, len(band) + 1), _FAR, dtype=np.int32)
    after[n, :-1] = np.where(band + first[n] >= 0, INSERT * (band + first[n]), _FAR)
    for i in range(n - 1, -1, -1):
        if gone[i]:
            after[i], before[i] = after[i + 1] + DELETE, before[i + 1] + DELETE
            continue
        after[i, :-1], before[i, :-1] = after[i + 1, 1:] + DELETE, before[i + 1, 1:] + DELETE
        aligned = after[i + 1, :-1] + extra[i] + np.where(_spells(initials[i], band + first[i]), 0, REROLE)
        row = np.minimum(after[i, :-1], aligned)
        after[i, :-1] = np.minimum.accumulate(row - INSERT * band) + INSERT * band
        if initials[i] == "s":
            pairs = (band + first[i + 1] > 0) & ((band + first[i + 1]) % 2 == 0)
            before[i, :-1] = np.minimum(before[i, :-1], np.where(pairs, after[i + 1, :-1] + extra[i], _FAR))
    whole = np.where((band + first[0] >= 0) & ((band + first[0]) % 2 == 0), after[0, :-1], _FAR)
    least = int(min(whole.min(), before[0].min()))
    return least, _first_audit(initials, gone, extra, first, after, before, whole, least)


def _spells(initial: str, to_come: np.ndarray) -> np.ndarray:
    """Where the next of so many letters to come is ``initial``; targets end with an assistant turn."""
    return (to_come > 0) & (to_come % 2 == {"u": 0, "a": 1}.get(initial, 2))


def _quick_repair(initials: str, gone: list[bool], extra: list[int]) -> int:
    """The cost of a repair found in one pass: an upper bound for the best."""
    cost, due, started = 0, "u", False
    for initial, drop, more in zip(initials, gone, extra):
        if drop:
            cost += DELETE
            continue
        cost += more
        if initial == "s" and not started:
            started = True
            continue
        started = True
        if initial != due:
            cost += INSERT if initial in ROLES else REROLE
        if initial == due or initial not in ROLES:
            due = "a" if due == "u" else "u"
    # The end of a pair, or the whole pair after a system turn alone.
    return cost + (INSERT if due == "a" else 2 * INSERT)


def _first_audit(initials, gone, extra, first, after, before, whole, left) -> str:
    """Follow all alignments of least cost at once, always along the first letter that one of them allows."""
    n, band = len(initials), np.arange(len(whole))
    here, ahead = np.append(whole == left, False), before[0] == left
    audit, i = [], 0
    while i < n or left:
        if i < n:
            moved = (lambda on: on) if gone[i] else (lambda on: np.append(False, on[:-1]))
            on, on_ahead = moved(here) & (after[i + 1] == left - DELETE), moved(ahead) & (before[i + 1] == left - DELETE)
            if on.any() or on_ahead.any():
                here, ahead, i, left = on, on_ahead, i + 1, left - DELETE
                audit.append("D")
                continue
        on = np.append(here[1:], False) & (after[i] == left - INSERT)
        if on.any():
            here, ahead, left = on, np.zeros_like(here), left - INSERT
            audit.append("I")
            continue
        left -= extra[i]
        on = here & np.append(_spells(initials[i], band + first[i]), False) & (after[i + 1] == left)
        if initials[i] == "s":
            on |= ahead & (after[i + 1] == left) & np.append((band + first[i + 1] > 0) & ((band + first[i + 1]) % 2 == 0), False)
        if on.any():
            audit.append("K")
        else:
            left -= REROLE
            on = here & (after[i + 1] == left)
            audit.append("R")
        here, ahead, i = on, np.zeros_like(here), i + 1
    return "".join(audit)


def apply_audit(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The (role, text) of the repaired turns."""
    repaired, i, due = [], 0, "u"
    for edit in audit:
        if edit == "D":
            i += 1
            continue
        role, text = (ROLES[due], "") if edit == "I" else turns[i]
        repaired.append((ROLES[due] if edit == "R" else role, text))
        i += edit != "I"
        if not (edit == "K" and role[:1] == "s"):
            due = "a" if due == "u" else "u"
    return repaired


def _report(turns: list[dict]) -> dict:
    numbers = {t["turn"] for t in turns if t["turn"] is not None}
    said = [(t["role"], t["text"]) for t in turns]
    found, initials = faults(said), "".join(role[:1] or " " for role, _ in said)
    cost, audit = cheapest_edits(initials, found)
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "blank": found.count("b"), "duplicate": found.count("d"), "truncated": found.count("t"),
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost, "audit": audit, "repaired": [{"role": r, "text": t} for r, t in apply_audit(said, audit)]}


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Check and repair every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns one row for each ``conv_id``, null included: ``gaps`` (missing turn
    numbers), the number of ``blank``, ``duplicate`` and ``truncated`` turns, ``illegal``
    (neighbours whose roles may not follow each other), the ``cost`` and ``audit`` of the
    cheapest repair, and the ``repaired`` turns. Turns are taken in the order of their
    numbers, nulls first, then by role and text. Null roles and texts count as empty.
    Other columns are ignored, and no rows give no rows. A conversation must fit into one row.
    """
    def text(name: str) -> F.Column:
        return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)

    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct(F.col("turn").cast("long").alias("turn"), text("role"), text("text")))).alias("turns"))
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {REPORT}"
    result = pa.schema([("gaps", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()), ("truncated", pa.int64()),
                        ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()),
                        ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A few conversations at a time, so that long ones do not meet in memory.
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                done = pa.RecordBatch.from_pylist([_report(t) for t in part.column("turns").to_pylist()], schema=result)
                yield pa.RecordBatch.from_arrays([part.column("conv_id"), *done.columns], names=["conv_id", *result.names])

    return chats.mapInArrow(repair, schema)
