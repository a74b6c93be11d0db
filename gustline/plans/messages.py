"""Batch plans over the readings topic: decode, flag, pick the newest, audit arrival order.

Each ``run_*`` function reads the tables from a data directory and returns a
lazy DataFrame; the DataFrame-level functions take and give DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.functions.clock import DEFAULT_ZONE, instant_of, micros_text
from gustline.functions.codec import DEFAULT_THRESHOLD, alert_flag, alerts_on
from gustline.operators.batches import ARRIVAL_ORDER, with_arrival_batch
from gustline.operators.cells import to_cells
from gustline.operators.latest import latest_alert, latest_record
from gustline.operators.ordered import running_total, runs_above
from gustline.operators.readings import (
    decode_messages,
    flag_threshold,
    quarantine_messages,
    with_reading,
    with_station,
)
from gustline.session import new_workspace, stage
from gustline.sources.tables import read_table


def readings(records: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Topic records with ``batch_id, station, wind_mph, localtime, is_alert`` added."""
    decoded = with_station(with_reading(with_arrival_batch(records)))
    return flag_threshold(decoded, threshold=threshold)


def _topic(spark, data_dir):
    return read_table(spark, data_dir, "topic_messages")


def staged_readings(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The topic decoded and flagged once, staged for plans that read it more than once."""
    return stage(readings(_topic(spark, data_dir), threshold).drop("key", "value"), "readings")


def run_decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic record decoded into its two reading fields, bad ones as nulls."""
    return decode_messages(_topic(spark, data_dir))


def run_flag_threshold(spark: SparkSession, data_dir: str,
                       threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Every decoded topic record with its strict-threshold flag."""
    return flag_threshold(decode_messages(_topic(spark, data_dir)), threshold=threshold)


def quarantine(records: DataFrame, path: str) -> DataFrame:
    """Append the records that do not decode to a complete reading to a quarantine table."""
    quarantine_messages(records).write.mode("append").parquet(path)
    return records.sparkSession.read.parquet(path)


def run_quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the topic's incomplete records aside in a fresh quarantine table, as received."""
    path = new_workspace(spark, "quarantine")
    return quarantine(_topic(spark, data_dir), path)


def run_to_cells(spark: SparkSession, data_dir: str, family: str = "cf") -> DataFrame:
    """Decoded topic readings as keyed-store cells, nothing resolved."""
    decoded = decode_messages(_topic(spark, data_dir))
    return to_cells(decoded, key="localtime", family=family, columns=("wind_mph",),
                    keep=("partition", "offset"))


def run_latest_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest reading of each micro-batch of the topic."""
    return latest_record(readings(_topic(spark, data_dir)), by=("batch_id",),
                         keep=["partition", "offset", "localtime", "wind_mph"])


def run_latest_record_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest reading of each station in each micro-batch."""
    return latest_record(readings(_topic(spark, data_dir)), by=("batch_id", "station"),
                         keep=["partition", "offset", "localtime", "wind_mph"])


def run_latest_alert(spark: SparkSession, data_dir: str,
                     threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Micro-batches whose newest reading is above the threshold."""
    return latest_alert(readings(_topic(spark, data_dir)), threshold, by=("batch_id",),
                        keep=["localtime", "wind_mph"])


def run_latest_alert_by_station(spark: SparkSession, data_dir: str,
                                threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Station micro-batches whose newest reading is above the threshold."""
    return latest_alert(readings(_topic(spark, data_dir)), threshold, by=("batch_id", "station"),
                        keep=["localtime", "wind_mph"])


def batch_summary(rows: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per batch: rows, flagged rows, and whether the newest row alerted.

    One aggregation: counts and the newest row are computed together, each
    task combining its own rows before the shuffle on ``batch_id``.
    """
    newest = F.max(F.struct(F.col("localtime"), *[F.col(c) for c in ARRIVAL_ORDER], F.col("wind_mph")))
    out = rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(alert_flag(F.col("wind_mph"), threshold)).cast("long").alias("n_flagged"),
        newest.alias("_n"))
    return out.select("batch_id", "n_rows", "n_flagged",
                      F.coalesce(alerts_on(F.col("_n.wind_mph"), threshold), F.lit(False)).alias("alerted"))


def run_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch: readings, flagged readings, and whether it alerted."""
    return batch_summary(readings(_topic(spark, data_dir)))


def station_current(rows: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The newest reading of each station over all of ``rows`` (null keys form one group)."""
    newest = latest_record(rows, by=("station",), keep=["localtime", "wind_mph"])
    return newest.withColumn("is_alert", alert_flag(F.col("wind_mph"), threshold))


def run_station_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest reading of each station over the whole topic."""
    return station_current(readings(_topic(spark, data_dir)))


def late_deliveries(rows: DataFrame) -> DataFrame:
    """Records older than a reading of the same station that arrived in an earlier batch.

    ``newest_before`` is the station's greatest local time over all earlier
    batches. It is computed on one row per (station, batch) — a running max
    over the station's batches — and joined back on (station, batch_id), so
    the per-record work stays distributed even for a hot station.
    """
    known = rows.where(F.col("station").isNotNull() & F.col("localtime").isNotNull())
    per_batch = known.groupBy("station", "batch_id").agg(F.max("localtime").alias("_bmax"))
    earlier = Window.partitionBy("station").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    prior = (per_batch.withColumn("newest_before", F.max("_bmax").over(earlier))
             .where(F.col("newest_before").isNotNull()).select("station", "batch_id", "newest_before"))
    late = known.join(prior, ["station", "batch_id"]).where(F.col("localtime") < F.col("newest_before"))
    return late.select("batch_id", "partition", "offset", "station", "localtime", "newest_before")


def run_late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries older than a reading of their station from an earlier batch."""
    return late_deliveries(staged_readings(spark, data_dir))


_DAY = 86_400_000_000


def _offset_micros(micros, zone: str):
    """The zone's UTC offset, in micros, at an instant given as epoch micros."""
    return F.unix_micros(F.from_utc_timestamp(F.timestamp_micros(micros), F.lit(zone))) - micros


def in_repeated_hour(localtime, zone: str = DEFAULT_ZONE):
    """True when the text's ``yyyy-MM-dd HH:`` hour is shown twice by the zone's clocks.

    The hour is read as a wall clock; the zone's offsets a day before and a day
    after give the two instants that could show it. When both do, and they
    differ, the clocks went back across that hour. Uses the zone rules only,
    so it holds for any zone and year, and never depends on the session zone.
    """
    prefix = F.substring(localtime, 1, 14)
    wall = F.unix_micros(F.try_make_timestamp(
        F.substring(localtime, 1, 4).try_cast("int"), F.substring(localtime, 6, 2).try_cast("int"),
        F.substring(localtime, 9, 2).try_cast("int"), F.substring(localtime, 12, 2).try_cast("int"),
        F.lit(0), F.lit(0), F.lit("UTC")))
    first = wall - _offset_micros(wall - F.lit(_DAY), zone)
    second = wall - _offset_micros(wall + F.lit(_DAY), zone)

    def hour_of(m):
        return F.substring(micros_text(F.unix_micros(F.from_utc_timestamp(F.timestamp_micros(m), F.lit(zone)))), 1, 14)

    return (localtime.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:") & (first != second)
            & (hour_of(first) == prefix) & (hour_of(second) == prefix))


def ambiguous_localtimes(rows: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Reading keys in an hour the zone's clocks show twice: ``localtime, n_records, n_stations``.

    Only keys spelled ``yyyy-MM-dd HH:...`` can match. ``n_records`` counts
    every record, repeats included; ``n_stations`` the distinct non-null keys.
    """
    hits = rows.where(F.coalesce(in_repeated_hour(F.col("localtime"), zone), F.lit(False)))
    return hits.groupBy("localtime").agg(F.count(F.lit(1)).alias("n_records"),
                                         F.countDistinct("station").alias("n_stations"))


def run_ambiguous_localtimes(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Reading keys in an hour the zone's clocks show twice."""
    return ambiguous_localtimes(readings(_topic(spark, data_dir)), zone)


def station_daily_gusts(rows: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per station and local day: readings, the highest wind and how many were flagged.

    Redeliveries are resolved first: each (station, localtime) keeps its last
    delivery, as the keyed store does. Only keys spelled ``yyyy-MM-dd
    HH:mm:ss`` have a day. ``max_wind`` ignores NaN; both steps are partial
    aggregates, so a hot station costs one row per task before each shuffle.
    """
    dated = rows.where(F.col("station").isNotNull()
                       & F.col("localtime").rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"))
    last = dated.groupBy("station", "localtime").agg(
        F.max(F.struct(*[F.col(c) for c in ARRIVAL_ORDER], F.col("wind_mph"))).alias("_d"))
    wind = F.col("_d.wind_mph")
    daily = last.groupBy("station", F.substring("localtime", 1, 10).alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.max(F.when(~F.isnan(wind), wind)).alias("max_wind"),
        F.sum(alert_flag(wind, threshold)).cast("long").alias("n_flagged"))
    return daily


def run_station_daily_gusts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and local day: readings, highest wind and flagged count."""
    return station_daily_gusts(readings(_topic(spark, data_dir)))


def wind_spells(rows: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Each station's spells of high wind: ``station, started, ended, n_readings, max_wind``.

    A spell is a longest run of readings above the threshold, by local time; a gap in time does not end it. A redelivered
    reading counts once, as last delivered. Records without a station, a number or a time in the producer's form do not count.
    """
    counting = rows.where(F.col("station").isNotNull() & F.col("wind_mph").isNotNull() & ~F.isnan("wind_mph")
                          & F.col("localtime").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"))
    last = counting.groupBy("station", "localtime").agg(
        F.max(F.struct(*[F.col(c) for c in ARRIVAL_ORDER], F.col("wind_mph"))).getField("wind_mph").alias("wind_mph"))
    return runs_above(last, "station", "localtime", "wind_mph", threshold).toDF("station", "started", "ended", "n_readings", "max_wind")


def run_wind_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's spells of wind above the threshold."""
    return wind_spells(readings(_topic(spark, data_dir)))


def threshold_backtest(rows: DataFrame) -> DataFrame:
    """How many batches would have alerted at each wind speed that was some batch's newest reading."""
    newest = latest_record(rows, by=("batch_id",), keep=["wind_mph"])
    speeds = newest.where(F.col("wind_mph").isNotNull() & ~F.isnan("wind_mph")).groupBy("wind_mph").agg(F.count("*").alias("n"))
    return running_total(speeds, F.desc("wind_mph"), "n", "n_alerts").select(F.col("wind_mph").alias("threshold"), "n_alerts")


def run_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of notices at every possible threshold."""
    return threshold_backtest(readings(_topic(spark, data_dir)))


def run_utc_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic reading with the instant its London time stands for, repeated autumn hours told apart."""
    rows = decode_messages(_topic(spark, data_dir), keep=("partition", "offset", "arrived_at"))
    return rows.select("partition", "offset", "localtime", "wind_mph",
                       instant_of(F.col("localtime"), F.col("arrived_at")).alias("measured_at"))
