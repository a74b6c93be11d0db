"""Keys already stored, readings not yet stored, and first-batch-wins selection."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def existing_keys(history: DataFrame, keys=("localtime",)) -> DataFrame:
    """Distinct stored keys, a null key included once. Text compares exactly."""
    return history.select(*keys).distinct()


def new_records(batch: DataFrame, history: DataFrame, keys=("localtime",), open_batch: str | None = None) -> DataFrame:
    """Batch rows whose key the history does not hold, in the batch's column order.

    An equality anti join: a null key matches nothing, so null-key rows always
    survive, beside the join, and a null in history excludes nothing. Duplicates inside the
    batch are all kept. The planner broadcasts the key side only when it is
    measured small; otherwise both sides shuffle on the key.

    ``open_batch`` is a history column with the batch of rows whose batch is still
    arriving; such a row does not exclude later ones of the same ``batch_id``.
    """
    stored = history.where(~_any_null(keys)).select(*keys, *([open_batch] if open_batch else []))
    keyed = batch.where(~_any_null(keys))
    cond = [keyed[k] == stored[k] for k in keys]
    if open_batch:
        cond.append(~stored[open_batch].eqNullSafe(keyed["batch_id"]))
    return keyed.join(stored, cond, "left_anti").select(*batch.columns).union(batch.where(_any_null(keys)))


def _any_null(keys) -> F.Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def first_batch_rows(rows: DataFrame, keys=("localtime",), batch: str = "batch_id") -> DataFrame:
    """Rows of the first batch holding each key, plus every row with a null key part.

    Rows of one batch never exclude each other, so every row of that first
    batch is kept. The first batch per key is a partial aggregate; rows are
    then matched on ``(key, batch)``, so even a key repeated in many batches
    spreads over many shuffle partitions.
    """
    keys = list(keys)
    keyed = rows.where(~_any_null(keys))
    firsts = keyed.groupBy(*keys).agg(F.min(batch).alias("_first"))
    cond = [keyed[k] == firsts[k] for k in keys] + [keyed[batch] == firsts["_first"]]
    kept = keyed.join(firsts, cond, "left_semi")
    return kept.unionByName(rows.where(_any_null(keys)))


def key_first_batches(rows: DataFrame, keys=("localtime",), batch: str = "batch_id") -> DataFrame:
    """``keys, first_batch``: the first batch in which each non-null key occurs."""
    keys = list(keys)
    return rows.where(~_any_null(keys)).groupBy(*keys).agg(F.min(batch).alias("first_batch"))
