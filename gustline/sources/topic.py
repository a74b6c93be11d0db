"""The readings topic: a Kafka topic, or a directory of Parquet files.

Both backends give the same record columns: ``partition, offset, arrived_at,
key, value``. The Kafka backend passes its options to Spark's Kafka connector,
which must be on the classpath. The files backend is a directory of Parquet
files holding those columns; a topic dump is itself a valid files topic, and
each ``publish`` adds files whose records are read in the order they landed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.schemas import TOPIC_RECORD

RECORD_COLUMNS = tuple(f.name for f in TOPIC_RECORD.fields)


@dataclass(frozen=True)
class Topic:
    """Where a topic lives. ``backend`` is ``"files"`` or ``"kafka"``.

    ``location`` is the directory (files) or the topic name (kafka);
    ``options`` go to the Kafka connector, e.g. ``kafka.bootstrap.servers``.
    """

    location: str
    backend: str = "files"
    options: dict = field(default_factory=dict)

    def read_stream(self, spark: SparkSession, starting_offsets: str = "earliest",
                    max_records_per_trigger: int | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
        """Subscribe to the topic as a stream of records, from the earliest by default."""
        if self.backend == "kafka":
            reader = (spark.readStream.format("kafka").options(**self.options)
                      .option("subscribe", self.location)
                      .option("startingOffsets", starting_offsets))
            if max_records_per_trigger:
                reader = reader.option("maxOffsetsPerTrigger", str(max_records_per_trigger))
            return _kafka_records(reader.load())
        if starting_offsets != "earliest":
            raise ValueError("a files topic is always read from its earliest file")
        reader = spark.readStream.schema(TOPIC_RECORD).format("parquet")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.load(self.location).select(*RECORD_COLUMNS)

    def read_batch(self, spark: SparkSession) -> DataFrame:
        """Read every record currently in the topic as a bounded DataFrame."""
        if self.backend == "kafka":
            return _kafka_records(
                spark.read.format("kafka").options(**self.options)
                .option("subscribe", self.location)
                .option("startingOffsets", "earliest").option("endingOffsets", "latest").load())
        reader = spark.read.schema(TOPIC_RECORD)
        return reader.parquet(self.location).select(*RECORD_COLUMNS)

    def publish(self, df: DataFrame, key: Column | str | None = "key",
                value: Column | str = "value", records_per_file: int | None = None) -> None:
        """Publish each row's ``value`` (and ``key``; null for unkeyed) with one batch write.

        For the files backend the records of one call land as new files in one
        write; ``arrived_at`` is the publish time, ``partition`` the writing task
        and ``offset`` the row's position among that call's records.
        """
        key_col = F.lit(None).cast("binary") if key is None else _col(key).cast("binary")
        records = df.select(key_col.alias("key"), _col(value).cast("binary").alias("value"))
        if self.backend == "kafka":
            (records.write.format("kafka").options(**self.options)
             .option("topic", self.location).save())
            return
        landed = records.select(
            F.spark_partition_id().alias("partition"),
            F.monotonically_increasing_id().alias("offset"),
            F.current_timestamp().alias("arrived_at"),
            "key", "value",
        )
        writer = landed.write.mode("append")
        if records_per_file:
            writer = writer.option("maxRecordsPerFile", str(records_per_file))
        writer.parquet(self.location)


    def append_records(self, records: DataFrame) -> None:
        """Land records that already carry ``partition, offset, arrived_at`` (a dump or mirror).

        Files topic only. Every writing task lands files of its own. A job that runs to
        the end of the topic between two calls takes each call as one micro-batch.
        """
        if self.backend != "files":
            raise ValueError("append_records lands files; publish to Kafka with publish()")
        records.select(*RECORD_COLUMNS).write.mode("append").parquet(self.location)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _kafka_records(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"),
        F.col("timestamp").alias("arrived_at"),
        "key", "value",
    )
