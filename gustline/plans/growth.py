"""How many reading keys deduplication must remember, from one small sketch a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.operators.readings import with_reading
from gustline.session import new_workspace
from gustline.sources.tables import read_table

# 2^14 registers: a standard error of 0.8% in at most 16 KB a day.
SKETCH_BITS = 14


def utc_day(instant) -> F.Column:
    """The UTC date of an instant, whatever the session's zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(86_400_000_000)).cast("int"))


def record_keys(keys: DataFrame, sketches: str) -> None:
    """Store a sketch of the distinct ``localtime`` texts of each ``day`` in ``keys``.

    A day stored before is replaced, so a repeated run changes nothing. Keys without a day
    are those held before the first one.
    """
    daily = keys.groupBy("day").agg(F.hll_sketch_agg("localtime", F.lit(SKETCH_BITS)).alias("sketch"))
    # A day is one small row.
    daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(sketches)


def key_growth(sketches: DataFrame) -> DataFrame:
    """``day, n_keys``: the estimated number of distinct keys up to and with each day, from the stored sketches alone."""
    so_far = Window.orderBy(F.col("day").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).cast("double")
    return sketches.select("day", total.alias("n_keys")).where(F.col("day").isNotNull())


def run_key_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct keys of the history store and the topic, day by day."""
    sketches = new_workspace(spark, "key-sketches")
    held = read_table(spark, data_dir, "wind_history").select(F.lit(None).cast("date").alias("day"), "localtime")
    record_keys(held, sketches)
    arrived = with_reading(read_table(spark, data_dir, "topic_messages"))
    record_keys(arrived.select(utc_day(F.col("arrived_at")).alias("day"), "localtime"), sketches)
    return key_growth(spark.read.schema("sketch binary, day date").parquet(sketches))
