"""Decoding topic records into readings and flagging them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.codec import DEFAULT_THRESHOLD, alert_flag, checked_wind, key_text, parse_reading


def with_reading(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``wind_mph`` and ``localtime`` decoded from the message value; nothing is dropped.

    The value is parsed once, in its own projection; the wind check and the
    field extraction then run in generated code on the parsed struct.
    """
    parsed = df.withColumn("_reading", parse_reading(F.col(value)))
    return parsed.select(
        *[c for c in df.columns], checked_wind(F.col("_reading.wind_mph"), F.col(value)).alias("wind_mph"),
        F.col("_reading.localtime").alias("localtime"))


def with_station(df: DataFrame, key: str = "key") -> DataFrame:
    """Add ``station``: the message key as exact UTF-8 text (case and spaces kept)."""
    return df.withColumn("station", key_text(F.col(key)))


def decode_messages(records: DataFrame, keep=("partition", "offset")) -> DataFrame:
    """One reading per record, repeats kept: ``*keep, wind_mph, localtime``."""
    return with_reading(records).select(*keep, "wind_mph", "localtime")


def flag_threshold(df: DataFrame, col: str = "wind_mph", threshold: float = DEFAULT_THRESHOLD,
                   name: str = "is_alert") -> DataFrame:
    """Add ``is_alert``: 1 if strictly above the threshold or NaN, else 0. Keeps every row."""
    return df.withColumn(name, alert_flag(F.col(col), threshold))


def quarantine_messages(records: DataFrame) -> DataFrame:
    """Records that do not decode to a complete reading, kept exactly as received.

    A record is rejected when its wind or its local time decodes to null; NaN
    wind is a complete reading.
    """
    decoded = with_reading(records)
    return decoded.where(F.col("wind_mph").isNull() | F.col("localtime").isNull()).select(*records.columns)


def extract_fields(df: DataFrame, fields: dict, keep=()) -> DataFrame:
    """Lift nested fields to named columns: ``{"wind_mph": "obs.current.wind_mph"}``.

    A null parent at any level gives null.
    """
    return df.select(*keep, *[F.col(path).alias(name) for name, path in fields.items()])
