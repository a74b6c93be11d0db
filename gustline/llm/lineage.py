"""Saving an intermediate result where every executor can read it again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gustline.session import shared_root


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    Later stages survive the loss of any executor, and Spark's cleaner can
    remove the files once nothing refers to the result any more.
    """
    shared_root(df.sparkSession)
    return df.checkpoint()
