"""Batch plans over the history store, and the history job's result in closed form.

The history job appends, batch by batch, every reading whose key is null or
not stored yet; rows of one batch never exclude each other. Over a bounded
topic that is: the old rows, every null-key reading, and for each new key
every reading of the first batch that holds it. These plans compute that
with an anti join and one partial aggregate instead of replaying batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.codec import DEFAULT_THRESHOLD, alert_flag, encode_reading, wind_text
from gustline.operators.dedup import existing_keys, first_batch_rows, key_first_batches, new_records
from gustline.operators.latest import latest_alert
from gustline.operators.readings import decode_messages, flag_threshold
from gustline.plans.messages import staged_readings
from gustline.schemas import HISTORY
from gustline.sources.stores import append_by_position, read_store
from gustline.sources.tables import read_table
from gustline.sources.workspace import Workspace

HISTORY_COLUMNS = [f.name for f in HISTORY.fields]


def _history(spark, data_dir):
    return read_table(spark, data_dir, "wind_history")


def _topic(spark, data_dir):
    return read_table(spark, data_dir, "topic_messages")


def run_existing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct keys the history table holds."""
    return existing_keys(_history(spark, data_dir))


def run_new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded and flagged topic readings whose key the history table lacks."""
    decoded = flag_threshold(decode_messages(_topic(spark, data_dir)))
    return new_records(decoded, _history(spark, data_dir))


def backfill_rows(rows: DataFrame, history: DataFrame, keys=("localtime",)) -> DataFrame:
    """Treat all ``rows`` as one batch: those whose key is null or not in history."""
    return new_records(rows, history, keys).select(*HISTORY_COLUMNS)


def backfill_history(rows: DataFrame, table: str) -> DataFrame:
    """Append ``rows`` as one batch to a history table, by position; returns the table."""
    spark = rows.sparkSession
    appended = backfill_rows(rows, read_store(spark, table))
    append_by_position(appended, table)
    return read_store(spark, table)


def run_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """A copy of ``wind_history`` after appending the whole topic as one batch."""
    ws = Workspace(spark, "history-backfill")
    table = ws.history(_history(spark, data_dir))
    decoded = flag_threshold(decode_messages(_topic(spark, data_dir)))
    return backfill_history(decoded, table).select(*HISTORY_COLUMNS)


def history_appends(rows: DataFrame, history: DataFrame, keys=("localtime",), open_batch: str | None = None) -> DataFrame:
    """The rows a batch-by-batch history run appends, in closed form.

    ``rows`` carry ``batch_id``. A row is kept when a key part is null, or its
    key is not in ``history`` and its batch is the first holding that key
    (``open_batch`` as in ``new_records``).
    """
    return first_batch_rows(new_records(rows, history, keys, open_batch), keys)


def history_after_run(rows: DataFrame, history: DataFrame, keys=("localtime",),
                      columns=HISTORY_COLUMNS) -> DataFrame:
    """The history table after a run over ``rows``: old rows plus appended rows."""
    return history.select(*columns).unionByName(history_appends(rows, history, keys).select(*columns))


def run_history_job_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final history of streaming the whole topic, computed as one batch plan."""
    return history_after_run(staged_readings(spark, data_dir), _history(spark, data_dir))


def with_stored_before(rows: DataFrame, history: DataFrame, key: str = "localtime") -> DataFrame:
    """Add ``stored_before``: the key was stored before the row's batch.

    True when the key is non-null and either history held it at the start or
    an earlier batch held it (the first batch holding a new key stores it).
    """
    firsts = key_first_batches(rows, (key,))
    held = existing_keys(history.where(F.col(key).isNotNull()), (key,)).withColumn("_held", F.lit(True))
    joined = (rows.join(firsts, key, "left").join(held, key, "left"))
    flag = F.col(key).isNotNull() & (F.coalesce(F.col("_held"), F.lit(False))
                                     | (F.col("first_batch") < F.col("batch_id")))
    return joined.withColumn("stored_before", F.coalesce(flag, F.lit(False))).select(
        *rows.columns, "stored_before")


def dropped_redeliveries(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Deliveries the history job does not store because their key was stored before."""
    marked = with_stored_before(rows.where(F.col("localtime").isNotNull()), history)
    return marked.where("stored_before").select("batch_id", "partition", "offset", "localtime", "wind_mph")


def run_dropped_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic deliveries the history job skips because their key was stored before."""
    return dropped_redeliveries(staged_readings(spark, data_dir), _history(spark, data_dir))


def stale_alerts(rows: DataFrame, history: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Alerts fired by a newest reading whose key was already stored before its batch.

    The newest row per batch is found first (one row per batch), and only
    those rows are tested against history and the first batch of their key.
    """
    alerts = latest_alert(rows, threshold, by=("batch_id",), keep=["localtime", "wind_mph"])
    firsts = key_first_batches(rows)
    held = existing_keys(history.where(F.col("localtime").isNotNull())).withColumn("_held", F.lit(True))
    joined = alerts.join(firsts, "localtime", "left").join(held, "localtime", "left")
    stale = F.col("localtime").isNotNull() & (F.coalesce(F.col("_held"), F.lit(False))
                                              | (F.col("first_batch") < F.col("batch_id")))
    return joined.where(F.coalesce(stale, F.lit(False))).select("batch_id", "localtime", "wind_mph")


def run_stale_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """History-job alerts fired by a reading whose key was already stored."""
    return stale_alerts(staged_readings(spark, data_dir), _history(spark, data_dir))


def store_conflicts(rows: DataFrame) -> DataFrame:
    """Keys where first-batch-wins history and last-write-wins cells end with different winds.

    Both stores start empty. ``n_history`` counts the history rows of the key,
    ``n_differing`` those whose wind differs from the keyed value (null differs
    from a number; NaN equals NaN).
    """
    stored = first_batch_rows(rows.where(F.col("localtime").isNotNull()))
    writes = rows.where(F.col("localtime").isNotNull() & (F.col("localtime") != "")
                        & F.col("wind_mph").isNotNull())
    keyed = writes.groupBy("localtime").agg(F.max(F.struct(
        "batch_id", "arrived_at", "partition", "offset", "wind_mph")).alias("_w")).select(
        "localtime", F.col("_w.wind_mph").alias("keyed_wind"))
    both = stored.join(keyed, "localtime")
    differs = ~F.col("wind_mph").eqNullSafe(F.col("keyed_wind"))
    out = both.groupBy("localtime", "keyed_wind").agg(
        F.count(F.lit(1)).alias("n_history"), F.sum(differs.cast("long")).alias("n_differing"))
    return out.where(F.col("n_differing") > 0)


def run_store_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys where first-batch-wins history and last-write-wins cells disagree."""
    return store_conflicts(staged_readings(spark, data_dir))


def duplicate_history_keys(history: DataFrame) -> DataFrame:
    """Keys stored more than once (null counted as one key), with their distinct winds.

    ``n_values`` counts null as a value and NaN as equal to NaN.
    """
    out = history.groupBy("localtime").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.countDistinct("wind_mph") + F.max(F.col("wind_mph").isNull().cast("long"))).alias("n_values"))
    return out.where(F.col("n_rows") >= 2)


def run_duplicate_history_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """History keys stored more than once, with their distinct winds."""
    return duplicate_history_keys(_history(spark, data_dir))


def history_flag_check(history: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """History rows whose stored flag disagrees with their wind; empty when consistent."""
    checked = history.withColumn("expected", alert_flag(F.col("wind_mph"), threshold))
    return checked.where(F.col("is_alert") != F.col("expected")).select(
        "wind_mph", "localtime", "is_alert", "expected")


def run_history_flag_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows whose stored flag disagrees with their wind."""
    return history_flag_check(_history(spark, data_dir))


def run_encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows packed into the topic's JSON message text."""
    history = _history(spark, data_dir)
    return history.select("wind_mph", "localtime",
                          encode_reading(F.col("wind_mph"), F.col("localtime")).alias("value"))


def run_wind_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """History winds rendered as the keyed store's text."""
    history = _history(spark, data_dir)
    return history.select("wind_mph", "localtime", wind_text(F.col("wind_mph")).alias("text"))


def approx_distinct_keys(history: DataFrame, rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null keys over history and topic together (HyperLogLog++).

    Each task builds a sketch of its rows; only sketches are shuffled.
    """
    keys = history.select("localtime").unionByName(rows.select("localtime"))
    return keys.agg(F.approx_count_distinct("localtime", rsd).cast("double").alias("n_keys"))


def run_approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct keys over history and topic, for sizing dedup state."""
    return approx_distinct_keys(_history(spark, data_dir), decode_messages(_topic(spark, data_dir)))
