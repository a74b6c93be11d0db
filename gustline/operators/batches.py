"""Micro-batches of the readings topic.

A streaming job with a 5-second trigger sees, in each micro-batch, the records
that arrived during those 5 seconds. For a bounded copy of the topic the same
batches are recovered from the broker time: batch ``b`` holds the records with
``floor(epoch micros of arrived_at / 5,000,000) = b``. The batch id is then a
property of the record, so every result below is the same however Spark
partitions or re-runs the work.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BATCH_SECONDS = 5
# Ties between records go to the latest arrival, in this order.
ARRIVAL_ORDER = ("arrived_at", "partition", "offset")


def arrival_batch(arrived_at: Column, seconds: int = BATCH_SECONDS) -> Column:
    """Batch id of an arrival time: floor division of its epoch micros, exact in BIGINT."""
    micros = F.unix_micros(arrived_at)
    width = F.lit(int(seconds * 1_000_000))
    return ((micros - F.pmod(micros, width)) / width).cast("long")


def with_arrival_batch(df: DataFrame, seconds: int = BATCH_SECONDS,
                       arrived_at: str = "arrived_at", name: str = "batch_id") -> DataFrame:
    """Add the record's arrival batch id as ``name``."""
    return df.withColumn(name, arrival_batch(F.col(arrived_at), seconds))
