"""The newest reading of a group, and the alert rule that tests it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.codec import DEFAULT_THRESHOLD, alerts_on
from gustline.operators.batches import ARRIVAL_ORDER


def newest_per_group(df: DataFrame, by=(), order=("localtime",), tiebreak=ARRIVAL_ORDER,
                     keep=None) -> DataFrame:
    """One row per group of ``by``: the row with the greatest ``order``, then ``tiebreak``.

    Comparison is Spark's ordering of structs: strings by code point and a null
    below any value, so a null ``order`` wins only when the whole group has no
    other. ``keep`` are the columns to return besides ``by`` (default: all).

    This is an aggregate, not a sort: each task keeps its own best row per
    group before the shuffle, so a group holding a large share of the rows
    (one hot station, or one long backlog batch) costs one row per task.
    """
    by = list(by)
    ranking = list(order) + [c for c in tiebreak if c not in order]
    payload = [c for c in (keep if keep is not None else df.columns) if c not in by and c not in ranking]
    fields = ranking + payload
    best = df.groupBy(*by).agg(F.max(F.struct(*[F.col(c) for c in fields])).alias("_best"))
    wanted = [c for c in (keep if keep is not None else df.columns) if c not in by]
    return best.select(*by, *[F.col(f"_best.{c}").alias(c) for c in wanted])


def latest_record(df: DataFrame, by=("batch_id",), keep=None) -> DataFrame:
    """The newest reading of each group by local-time text; ties to the latest arrival."""
    return newest_per_group(df, by=by, keep=keep)


def latest_alert(df: DataFrame, threshold: float = DEFAULT_THRESHOLD, by=("batch_id",),
                 keep=None) -> DataFrame:
    """Groups whose newest reading is strictly above the threshold and not NaN.

    The newest row is picked first and tested second, so an earlier gust in the
    same batch never alerts, and a newest row with null wind gives nothing.
    """
    newest = latest_record(df, by=by, keep=keep)
    return newest.where(alerts_on(F.col("wind_mph"), threshold))
