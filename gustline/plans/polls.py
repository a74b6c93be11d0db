"""The whole application driven by polls: publish, store and notify for each poll in turn.

A poll takes the place of a micro-batch. Any number of recorded polls is worked off at
once, with the results of taking them one after the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import DEFAULT_ZONE
from gustline.functions.codec import DEFAULT_THRESHOLD, alert_flag, alerts_on
from gustline.operators.latest import newest_per_group
from gustline.operators.outbox import alert_notices
from gustline.plans.history import with_stored_before
from gustline.plans.replies import reply_messages
from gustline.session import stage
from gustline.sources.stores import append_by_position, append_new_alerts, read_store
from gustline.sources.tables import read_table
from gustline.sources.topic import Topic
from gustline.sources.workspace import Workspace


def polled_readings(replies: DataFrame, polls: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The messages of every reply that belongs to a poll, with ``batch_id``, the poll's id."""
    calls = polls.select("response_id", F.col("poll_id").alias("batch_id"))
    return reply_messages(replies, zone).join(calls, "response_id")


def judge_polls(readings: DataFrame, history: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Add ``is_alert``, ``stored`` (its key is new to the history) and ``notified`` (its poll's newest, and high)."""
    place = ["response_id", "position"]
    newest = newest_per_group(readings, by=("batch_id",), tiebreak=place, keep=[*place, "wind_mph"])
    fired = newest.where(alerts_on(F.col("wind_mph"), threshold)).select("batch_id", *place, F.lit(True).alias("notified"))
    judged = with_stored_before(readings.withColumn("is_alert", alert_flag(F.col("wind_mph"), threshold)), history)
    return (judged.withColumn("stored", ~F.col("stored_before")).drop("stored_before")
            .join(fired, ["batch_id", *place], "left").withColumn("notified", F.coalesce("notified", F.lit(False))))


def watch_polls(replies: DataFrame, polls: DataFrame, topic: Topic, history_table: str, outbox_table: str,
                run_name: str = "wind-watch", recipient: str = "ops@example.com",
                threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Publish the polls' readings in poll order, append the new ones to history and write one notice for each high poll."""
    spark = replies.sparkSession
    judged = stage(judge_polls(polled_readings(replies, polls), read_store(spark, history_table), threshold), "polls")
    order = ["batch_id", "response_id", "position"]
    topic.publish(judged.repartitionByRange(*order).sortWithinPartitions(*order), key=None)
    append_new_alerts(alert_notices(judged.where("notified"), run_name, recipient), outbox_table, run_name)
    append_by_position(judged.where("stored"), history_table)
    return judged


def run_wind_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading of the recorded polls, and whether it was stored and gave notice."""
    ws = Workspace(spark, "wind-watch")
    judged = watch_polls(read_table(spark, data_dir, "api_responses"), read_table(spark, data_dir, "poll_calls"),
                         Topic(location=ws.path("topic")), ws.history(read_table(spark, data_dir, "wind_history")), ws.outbox())
    return judged.select(F.col("batch_id").alias("poll_id"), "response_id", "wind_mph", "localtime", "is_alert", "stored", "notified")
