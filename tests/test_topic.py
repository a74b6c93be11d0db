"""The topic's two backends agree on record columns; the Kafka one is checked on its column mapping."""

from datetime import datetime, timezone

from gustline.schemas import TOPIC_RECORD
from gustline.sources.topic import RECORD_COLUMNS, Topic, _kafka_records


def test_kafka_rows_map_to_record_columns(spark):
    # Rows shaped like the Kafka connector's output; made up for the test.
    kafka = spark.createDataFrame(
        [(bytearray(b"W1"), bytearray(b'{"wind_mph":9.0}'), "readings", 3, 41, datetime(2026, 5, 1, tzinfo=timezone.utc), 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    records = _kafka_records(kafka)
    assert tuple(records.columns) == RECORD_COLUMNS
    assert [f.dataType for f in records.schema.fields] == [f.dataType for f in TOPIC_RECORD.fields]
    row = records.first()
    assert (row["partition"], row["offset"], bytes(row["key"])) == (3, 41, b"W1")


def test_files_topic_publish_and_read_back(spark, scratch):
    topic = Topic(location=f"{scratch}/topic")
    df = spark.createDataFrame([("a", '{"wind_mph":1.0}'), (None, "not json"), (None, None)], "key string, value string")
    topic.publish(df)
    back = topic.read_batch(spark)
    assert tuple(back.columns) == RECORD_COLUMNS
    def order(pair):
        return tuple((v is not None, v or b"") for v in pair)

    got = sorted(((None if r["key"] is None else bytes(r["key"]), None if r["value"] is None else bytes(r["value"]))
                  for r in back.collect()), key=order)
    assert got == sorted([(b"a", b'{"wind_mph":1.0}'), (None, b"not json"), (None, None)], key=order)
    assert back.select("partition", "offset").distinct().count() == 3


def test_files_topic_reads_from_the_earliest_file_only(spark, scratch):
    import pytest

    with pytest.raises(ValueError):
        Topic(location=f"{scratch}/topic").read_stream(spark, starting_offsets="latest")
