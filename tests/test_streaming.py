"""The alerting stream jobs over a small made-up files topic, one file per micro-batch."""

import math
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from gustline.sources.topic import Topic
from gustline.streaming.jobs import roundtrip, stream_flags, stream_history, stream_keyed

NaN = float("nan")
T0 = datetime(2026, 6, 1, 12, 0, tzinfo=timezone.utc)

# Batches of (localtime, wind_mph), in arrival order; t1 < ... < t6.
BATCHES = [
    [("t1", 20.0), ("t2", 8.0)],
    [("t2", 30.0), ("t3", 9.0)],
    [("t4", 9.0), ("t4", 2.0)],
    [("t1", 20.0)],
    [(None, None), ("t5", None)],
    [("t6", NaN)],
]


def message(localtime, wind):
    parts = []
    if wind is not None:
        parts.append('"wind_mph":' + ('"NaN"' if math.isnan(wind) else repr(wind)))
    if localtime is not None:
        parts.append(f'"localtime":"{localtime}"')
    return "{" + ",".join(parts) + "}"


def land(spark, topic, batches, first=0):
    offset = 1000 * first
    for b, rows in enumerate(batches, start=first):
        data = []
        for i, (lt, w) in enumerate(rows):
            offset += 1
            data.append((0, offset, T0 + timedelta(seconds=5 * b, milliseconds=i),
                         bytearray(b"W1"), bytearray(message(lt, w).encode())))
        topic.append_records(spark.createDataFrame(
            data, "partition int, offset long, arrived_at timestamp, key binary, value binary").coalesce(1))


EXPECTED_HISTORY = sorted([("t1", 20.0), ("t2", 8.0), ("t3", 9.0), ("t4", 9.0), ("t4", 2.0), ("", None),
                           ("t5", None), ("t6", "nan")])
EXPECTED_ALERTS = [("t1", 20.0), ("t3", 9.0)]
EXPECTED_KEYED = {"t1": "20.0", "t2": "30.0", "t3": "9.0", "t4": "2.0", "t6": "NaN"}


def run_both(spark, topic, stores, checkpoint, **kw):
    stream_history(spark, topic, stores.history, stores.outbox, checkpoint + "-h", max_files_per_trigger=1,
                   run_name="wind-alerts", **kw)
    stream_keyed(spark, topic, stores.cells, stores.outbox, checkpoint + "-k", max_files_per_trigger=1,
                 run_name="wind-keyed", **kw)


def test_flag_stream_and_roundtrip(spark, scratch):
    topic = Topic(location=f"{scratch}/topic")
    land(spark, topic, BATCHES)
    stream_flags(spark, topic, f"{scratch}/flags", f"{scratch}/ck-f", max_files_per_trigger=1)
    flags = spark.read.parquet(f"{scratch}/flags")
    assert flags.count() == 10 and flags.where("is_alert = 1").count() == 6
    records = topic.read_batch(spark).select("key", "value")
    back = roundtrip(spark, records, Topic(location=f"{scratch}/topic2"), f"{scratch}/back", f"{scratch}/ck-r")
    assert sorted(map(lambda r: (bytes(r[0]), bytes(r[1])), back.collect())) == \
        sorted(map(lambda r: (bytes(r[0]), bytes(r[1])), records.collect()))


class CannedService:
    """An in-process stand-in for the weather service: made-up replies, no network."""

    def __init__(self):
        from gustline.sources.fetch import HttpTransport

        class Canned(HttpTransport):
            def get(self, url):
                if "Nowhere" in url:
                    return 400, '{"error":{"code":1006,"message":"No location matched the query."}}'
                return 200, '{"current":{"wind_mph":12.5}}'

        self.transport = Canned(partitions=2)


def test_poll_stream_publishes_each_cycle(spark, scratch):
    import time

    from gustline.streaming.jobs import stream_polls

    locations = spark.createDataFrame([(1, "Brenholt", True), (2, "Nowhere", True), (3, "Idle", False)],
                                      "location_id long, city string, active boolean")
    topic = Topic(location=f"{scratch}/topic")
    query = stream_polls(spark, locations, CannedService().transport, topic, f"{scratch}/ck", every="1 second")
    try:
        deadline = time.time() + 90
        while time.time() < deadline and len(query.recentProgress) < 2:
            time.sleep(1)
    finally:
        query.stop()
    records = topic.read_batch(spark)
    values = [bytes(r["value"]).decode() for r in records.collect()]
    assert values and len(values) % 2 == 0
    assert sum('"wind_mph":12.5' in v for v in values) == len(values) // 2
    assert all(r["key"] is None for r in records.select("key").collect())


def test_jobs_read_tables_stored_as_folders(spark, data_root, scratch):
    """A table gives the same history whether it is one file or a folder of part files."""
    from gustline.streaming.jobs import run_history_job

    source = f"{data_root}/sf0.001"
    for name in ("topic_messages", "wind_history"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    found = [sorted(map(str, run_history_job(spark, d).select("localtime").collect())) for d in (scratch, source)]
    assert found[0] == found[1]
    with pytest.raises(AnalysisException):
        run_history_job(spark, f"{scratch}/nowhere")


def test_finished_job_run_again_without_new_data_stores_nothing(spark, scratch):
    """Made-up readings: one without a key in the second-newest slot must not be stored again."""
    from gustline.sources.topic import Topic
    from gustline.sources.workspace import Workspace
    from gustline.streaming.jobs import stream_history

    ws = Workspace(spark, "again")
    topic = Topic(location=f"{scratch}/topic")
    for k, value in enumerate(['{"wind_mph":1.0,"localtime":"2026-05-01 10:00:00"}', '{"wind_mph":2.0}',
                               '{"wind_mph":3.0,"localtime":"2026-05-01 10:00:10"}']):
        made = spark.sql(f"select 0 partition, {k}L offset, timestamp'2026-05-01 09:00:00' + make_interval(0,0,0,0,0,0,{k * 5}) arrived_at")
        topic.append_records(made.withColumn("key", F.lit(None).cast("binary")).withColumn("value", F.lit(value).cast("binary")))
    history, outbox = ws.history(), ws.outbox()
    for _ in range(3):
        stream_history(spark, topic, history, outbox, f"{scratch}/checkpoint", max_files_per_trigger=1)
        assert spark.table(history).count() == 3
