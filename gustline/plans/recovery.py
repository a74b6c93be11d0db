"""Repairing quarantined topic records whose reading is complete but wrongly written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.codec import encode_reading
from gustline.operators.readings import quarantine_messages
from gustline.session import stage
from gustline.sources.observations import STRICT_JSON, is_json_array, is_json_object
from gustline.sources.tables import read_table
from gustline.sources.topic import Topic
from gustline.sources.workspace import Workspace

# A number as JSON writes it, and the one other text that stands for a wind.
_WIND = r"\A(-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN)\z"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _member(members: Column, name: str) -> Column:
    """The text of the one member called ``name`` in any ASCII case; null if there is none or more than one."""
    named = F.filter(F.map_entries(members), lambda m: F.translate(m["key"], _CAPITALS, _SMALL) == name)
    return F.when(F.size(named) == 1, F.get(named, 0)["value"])


def with_lenient_reading(records: DataFrame) -> DataFrame:
    """Add ``wind_mph, localtime`` read leniently from ``value``; both are null unless both are found.

    The reading may be the only element of a root array, its names may be in any case, and
    its wind may be a number written as a string.
    """
    text = F.col("value").cast("string")
    only = F.when(F.json_array_length(text) == 1, F.get(F.from_json(text, "array<string>", STRICT_JSON), 0))
    body = F.when(is_json_object(text), text).when(is_json_array(text), only)
    members = F.when(is_json_object(body), F.from_json(body, "map<string,string>", STRICT_JSON))
    read = records.withColumn("_members", members)
    wind, localtime = _member(F.col("_members"), "wind_mph"), _member(F.col("_members"), "localtime")
    complete = wind.rlike(_WIND) & localtime.isNotNull()
    return read.select(*records.columns, F.when(complete, wind.try_cast("double")).alias("wind_mph"),
                       F.when(complete, localtime).alias("localtime"))


def recover(quarantined: DataFrame, topic: Topic, still_quarantined: str) -> DataFrame:
    """Publish every reading that can be repaired under its old key, and write the other records to a new folder.

    Returns ``partition, offset, wind_mph, localtime`` of the repaired ones.
    """
    read = stage(with_lenient_reading(quarantined), "recovery")
    repaired = read.where(F.col("wind_mph").isNotNull())
    topic.publish(repaired.withColumn("value", encode_reading(F.col("wind_mph"), F.col("localtime"))))
    read.where(F.col("wind_mph").isNull()).select(*quarantined.columns).write.parquet(still_quarantined)
    return repaired.select("partition", "offset", "wind_mph", "localtime")


def run_recover_quarantined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the topic's quarantined records and publish them to a fresh readings topic."""
    ws = Workspace(spark, "recovery")
    quarantined = quarantine_messages(read_table(spark, data_dir, "topic_messages"))
    return recover(quarantined, Topic(location=ws.path("topic")), ws.path("quarantine"))
