"""The stream jobs, runnable end to end against a folder of tables.

Each ``run_*`` function makes a fresh workspace under the session's shared
checkpoint folder, creates the stores the job writes, streams the readings
topic (the ``topic_messages`` dump read as a files topic) until it is caught
up, and returns the resulting store as a DataFrame.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gustline.functions.codec import DEFAULT_THRESHOLD, alert_flag
from gustline.operators.cells import current_cells
from gustline.operators.readings import with_reading
from gustline.plans.replies import DEFAULT_BASE_URL, reply_messages
from gustline.schemas import HISTORY
from gustline.sources.fetch import RecordedTransport, fetch_observations
from gustline.sources.stores import read_store
from gustline.sources.tables import read_table, stream_path
from gustline.sources.topic import Topic
from gustline.sources.workspace import Workspace
from gustline.streaming.alerting import AlertRule, HistoryJob, KeyedJob, SlotNotices, slot_tests
from gustline.streaming.runner import DEFAULT_TRIGGER, fan_out, run_to_end, start

# Parameters the jobs use unless told otherwise.
DEFAULT_RUN = "wind-alerts"
DEFAULT_RECIPIENT = "ops@example.com"

STATION_HISTORY = T.StructType([T.StructField("station", T.StringType(), True)] + list(HISTORY.fields))


def dump_topic(spark: SparkSession, data_dir: str) -> Topic:
    """The ``topic_messages`` table, a file or a folder of part files, read as a files topic."""
    return Topic(location=stream_path(spark, data_dir, "topic_messages"))


def stream_history(spark: SparkSession, topic: Topic, history_table: str, outbox_table: str | None,
                   checkpoint: str, run_name: str = DEFAULT_RUN, recipient: str = DEFAULT_RECIPIENT,
                   keys=("localtime",), by=(), batch_by: str = "arrival",
                   max_records_per_trigger: int | None = None, max_files_per_trigger: int | None = None,
                   available_now: bool = True, trigger: str = DEFAULT_TRIGGER, after_alert=None, after_store=None,
                   threshold: float = DEFAULT_THRESHOLD):
    """Start the history job; with ``available_now`` it runs to the end of the topic.

    Every micro-batch's slots are tested for alerts, so it must hold whole slots. For a feed
    that may cut a slot, leave out the outbox here and run ``stream_slot_alerts`` beside the job.
    """
    rule = outbox_table and AlertRule(outbox_table, run_name, recipient, threshold=threshold, by=by)
    job = HistoryJob(history_table, run_id(checkpoint), rule, keys=keys, batch_by=batch_by, threshold=threshold,
                     after_alert=after_alert, after_store=after_store)
    stream = topic.read_stream(spark, "earliest", max_records_per_trigger, max_files_per_trigger)
    return _run(start(stream, job, checkpoint, trigger, available_now), available_now)


def stream_keyed(spark: SparkSession, topic: Topic, cell_table: str, outbox_table: str | None,
                 checkpoint: str, run_name: str = DEFAULT_RUN, recipient: str = DEFAULT_RECIPIENT,
                 batch_by: str = "arrival", max_records_per_trigger: int | None = None,
                 max_files_per_trigger: int | None = None, available_now: bool = True,
                 trigger: str = DEFAULT_TRIGGER, after_alert=None, threshold: float = DEFAULT_THRESHOLD,
                 first_batch: int = 0, segmented: bool = False):
    """Start the keyed job; with ``available_now`` it runs to the end of the topic (see ``stream_history``).

    Say whether the store is ``segmented``; ``first_batch`` is the first batch id that a store with earlier versions has free.
    """
    rule = outbox_table and AlertRule(outbox_table, run_name, recipient, threshold=threshold)
    job = KeyedJob(cell_table, rule, batch_by=batch_by, threshold=threshold, after_alert=after_alert,
                   first_batch=first_batch, run_id=run_id(checkpoint) if segmented else None)
    stream = topic.read_stream(spark, "earliest", max_records_per_trigger, max_files_per_trigger)
    return _run(start(stream, job, checkpoint, trigger, available_now), available_now)


def stream_slot_alerts(spark: SparkSession, topic: Topic, outbox_table: str, checkpoint: str, clock: DataFrame | None = None,
                       log_path: str | None = None, run_name: str = DEFAULT_RUN, recipient: str = DEFAULT_RECIPIENT, by=(),
                       max_files_per_trigger: int | None = None, available_now: bool = True, trigger: str = DEFAULT_TRIGGER,
                       threshold: float = DEFAULT_THRESHOLD, lateness: str = "0 seconds"):
    """Give notice of each arrival slot that alerts, as soon as the feed's clock has passed it.

    ``clock`` is ``wall_clock(spark)`` on a live feed; without one, a slot waits for the next record.
    """
    slots = slot_tests(topic.read_stream(spark, "earliest", None, max_files_per_trigger), clock, threshold, by, lateness)
    notices = SlotNotices(AlertRule(outbox_table, run_name, recipient, threshold=threshold, by=by), log_path)
    return _run(start(slots, notices, checkpoint, trigger, available_now), available_now)


def wall_clock(spark: SparkSession) -> DataFrame:
    """Ticks of the real time, one a second."""
    return spark.readStream.format("rate").option("rowsPerSecond", "1").load().select(F.col("timestamp").alias("arrived_at"))


def run_id(checkpoint: str) -> str:
    """A name for the run that ``checkpoint`` belongs to."""
    return hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]


def _run(query, available_now: bool):
    return run_to_end(query) if available_now else query


def history_columns(spark, table, columns=("wind_mph", "localtime", "is_alert")) -> DataFrame:
    """A history store's rows, in the given columns."""
    return read_store(spark, table).select(*columns)


def run_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a history table that starts as ``wind_history``."""
    ws = Workspace(spark, "history-job")
    history = ws.history(read_table(spark, data_dir, "wind_history"))
    outbox = ws.outbox()
    stream_history(spark, dump_topic(spark, data_dir), history, outbox, ws.path("checkpoint"))
    return history_columns(spark, history)


def run_alert_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outbox the history job writes while streaming the whole topic."""
    ws = Workspace(spark, "alert-outbox")
    history = ws.history(read_table(spark, data_dir, "wind_history"))
    outbox = ws.outbox()
    stream_history(spark, dump_topic(spark, data_dir), history, outbox, ws.path("checkpoint"))
    return read_store(spark, outbox).select("run_name", "batch_id", "localtime", "wind_mph",
                                            "recipient", "subject", "body")


def run_history_job_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history job for many stations: dedup on (station, localtime), table starts empty."""
    ws = Workspace(spark, "history-by-station")
    history = ws.history(schema=STATION_HISTORY)
    outbox = ws.outbox()
    stream_history(spark, dump_topic(spark, data_dir), history, outbox, ws.path("checkpoint"),
                   keys=("station", "localtime"), by=("station",))
    return history_columns(spark, history, ("station", "wind_mph", "localtime", "is_alert"))


def run_history_rate_limited(spark: SparkSession, data_dir: str,
                             records_per_file: int = 20_000, files_per_trigger: int = 1) -> DataFrame:
    """Replay the topic into history in micro-batches of bounded size.

    The topic is republished into a files topic of at most ``records_per_file``
    records per file, and each micro-batch takes ``files_per_trigger`` files,
    so no batch holds more than their product. Batches are Spark's
    micro-batches here, so dedup and alerts follow those bounded batches.
    """
    ws = Workspace(spark, "history-rate-limited")
    topic = Topic(location=ws.path("topic"))
    topic.publish(read_table(spark, data_dir, "topic_messages")
                  .repartitionByRange(max(1, spark.sparkContext.defaultParallelism), "arrived_at",
                                      "partition", "offset")
                  .sortWithinPartitions("arrived_at", "partition", "offset"),
                  records_per_file=records_per_file)
    history = ws.history(read_table(spark, data_dir, "wind_history"))
    outbox = ws.outbox()
    stream_history(spark, topic, history, outbox, ws.path("checkpoint"), batch_by="trigger",
                   max_files_per_trigger=files_per_trigger)
    return history_columns(spark, history)


def run_keyed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into an empty keyed store; return its current cells."""
    ws = Workspace(spark, "keyed-job")
    cells = ws.cells()
    outbox = ws.outbox()
    stream_keyed(spark, dump_topic(spark, data_dir), cells, outbox, ws.path("checkpoint"))
    return current_cells(read_store(spark, cells))


def flag_records(records: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Topic records decoded and flagged: ``partition, offset, wind_mph, localtime, is_alert``."""
    decoded = with_reading(records)
    return decoded.select("partition", "offset", "wind_mph", "localtime",
                          alert_flag(F.col("wind_mph"), threshold).alias("is_alert"))


def stream_flags(spark: SparkSession, topic: Topic, path: str, checkpoint: str,
                 available_now: bool = True, trigger: str = DEFAULT_TRIGGER,
                 max_files_per_trigger: int | None = None):
    """Decode and flag every record into a Parquet table at ``path``, one append per batch.

    The file sink commits each micro-batch exactly once through its own log,
    so restarts neither lose nor repeat rows.
    """
    stream = flag_records(topic.read_stream(spark, "earliest", max_files_per_trigger=max_files_per_trigger))
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    query = writer.start()
    return run_to_end(query) if available_now else query


def run_flag_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic through decode and flag into a table; return the table."""
    ws = Workspace(spark, "flag-stream")
    stream_flags(spark, dump_topic(spark, data_dir), ws.path("flags"), ws.path("checkpoint"))
    return spark.read.parquet(ws.path("flags"))


REPLY_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType(), True), T.StructField("location_id", T.LongType(), True),
    T.StructField("city", T.StringType(), True), T.StructField("status", T.IntegerType(), True),
    T.StructField("body", T.StringType(), True), T.StructField("fetched_at", T.TimestampType(), True),
])


def stream_ingest(spark: SparkSession, replies_dir: str, topic: Topic, log_path: str, checkpoint: str,
                  available_now: bool = True, trigger: str = DEFAULT_TRIGGER):
    """Parse replies as they land and publish each micro-batch's readings to the topic.

    ``log_path`` receives the published messages with their reply ids, so a
    run can be audited against the replies it read.
    """
    replies = spark.readStream.schema(REPLY_SCHEMA).format("parquet").load(replies_dir)

    def publish(messages: DataFrame, batch_id: int) -> None:
        topic.publish(messages, key=None, value="value")

    def log(messages: DataFrame, batch_id: int) -> None:
        messages.withColumn("ingest_batch", F.lit(int(batch_id))).write.mode("append").parquet(log_path)

    query = start(replies.transform(reply_messages).drop("position"), fan_out(publish, log), checkpoint, trigger, available_now)
    return run_to_end(query) if available_now else query


def run_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the replies into a fresh topic; return the messages published."""
    ws = Workspace(spark, "ingest-stream")
    topic = Topic(location=ws.path("topic"))
    stream_ingest(spark, stream_path(spark, data_dir, "api_responses"), topic, ws.path("published"),
                  ws.path("checkpoint"))
    return spark.read.parquet(ws.path("published")).select("response_id", "wind_mph", "localtime", "value")


def run_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every recorded reply, poll by poll: publish the readings, return them."""
    from gustline.plans.replies import ingest

    ws = Workspace(spark, "ingest-job")
    topic = Topic(location=ws.path("topic"))
    published = ingest(read_table(spark, data_dir, "api_responses"), topic, polls=read_table(spark, data_dir, "poll_calls"))
    return published


def roundtrip(spark: SparkSession, records: DataFrame, topic: Topic, out_path: str, checkpoint: str) -> DataFrame:
    """Publish ``key, value`` with a batch write, then read the topic back as a stream."""
    topic.publish(records, key="key", value="value")
    stream = topic.read_stream(spark, "earliest").select("key", "value")
    query = (stream.writeStream.format("parquet").option("path", out_path)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(query)
    return spark.read.parquet(out_path)


def run_topic_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the topic's records to a fresh topic and read them back as a stream."""
    ws = Workspace(spark, "topic-roundtrip")
    return roundtrip(spark, read_table(spark, data_dir, "topic_messages"), Topic(location=ws.path("topic")),
                     ws.path("readback"), ws.path("checkpoint"))


def poll_once(locations: DataFrame, transport, topic: Topic, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """One poll: fetch every active location and publish the readings; returns them."""
    from gustline.plans.replies import ingest

    active = locations.where(F.coalesce(F.col("active"), F.lit(False)))
    replies = fetch_observations(active, transport, base_url)
    replies = replies.withColumn("response_id", F.xxhash64("location_id", "fetched_at")).persist()
    try:
        return ingest(replies, topic)
    finally:
        replies.unpersist()


def stream_polls(spark: SparkSession, locations: DataFrame, transport, topic: Topic, checkpoint: str,
                 every: str = "60 seconds", base_url: str = DEFAULT_BASE_URL):
    """Poll every ``every``: a one-row-per-trigger rate source drives ``poll_once``."""
    ticks = (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", "1").load())

    def poll(batch_df: DataFrame, batch_id: int) -> None:
        poll_once(locations, transport, topic, base_url).unpersist()

    return start(ticks, poll, checkpoint, every)


def run_fetch_observations(spark: SparkSession, data_dir: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Fetch every location once, answered from the recorded replies (no network)."""
    transport = RecordedTransport(read_table(spark, data_dir, "api_responses"), base_url)
    return fetch_observations(read_table(spark, data_dir, "locations"), transport, base_url)


def run_poll_job(spark: SparkSession, data_dir: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """One poll cycle of the active locations, answered from the recorded replies."""
    ws = Workspace(spark, "poll-job")
    transport = RecordedTransport(read_table(spark, data_dir, "api_responses"), base_url)
    return poll_once(read_table(spark, data_dir, "locations"), transport, Topic(location=ws.path("topic")),
                     base_url)
