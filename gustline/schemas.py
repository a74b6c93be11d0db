"""Schemas of the wind telemetry data model.

Every schema is applied on read; nothing is inferred. All fields are nullable
because upstream replies and messages can omit any member.
"""

from pyspark.sql import types as T

_S, _D, _L, _I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The weather service's current-conditions reply: 8 location leaves and
# 25 current leaves (3 of them under current.condition), 33 in all.
LOCATION = _struct(
    ("name", _S), ("region", _S), ("country", _S), ("lat", _D), ("lon", _D),
    ("tz_id", _S), ("localtime_epoch", _L), ("localtime", _S),
)
CONDITION = _struct(("text", _S), ("icon", _S), ("code", _I))
CURRENT = _struct(
    ("last_updated_epoch", _L), ("last_updated", _S), ("temp_c", _D), ("temp_f", _D),
    ("is_day", _I), ("condition", CONDITION),
    ("wind_mph", _D), ("wind_kph", _D), ("wind_degree", _I), ("wind_dir", _S),
    ("pressure_mb", _D), ("pressure_in", _D), ("precip_mm", _D), ("precip_in", _D),
    ("humidity", _I), ("cloud", _I), ("feelslike_c", _D), ("feelslike_f", _D),
    ("vis_km", _D), ("vis_miles", _D), ("uv", _D), ("gust_mph", _D), ("gust_kph", _D),
)
OBSERVATION = _struct(("location", LOCATION), ("current", CURRENT))

# One reading as carried by the readings topic.
READING = _struct(("wind_mph", _D), ("localtime", _S))

# A record of the readings topic, as the topic dump and the file-backed topic hold it.
TOPIC_RECORD = _struct(
    ("partition", _I), ("offset", _L), ("arrived_at", T.TimestampType()),
    ("key", T.BinaryType()), ("value", T.BinaryType()),
)

# The history store: positional, first batch wins per key.
HISTORY = _struct(("wind_mph", _D), ("localtime", _S), ("is_alert", _I))

# Where a history row comes from: its batch, and the write that added it (null for rows from elsewhere).
HISTORY_ORIGIN = _struct(("batch_id", _L), ("written_by", _S))

# A versioned cell of the keyed store; the newest (batch_id, seq) wins.
CELL = _struct(
    ("row_key", _S), ("family", _S), ("qualifier", _S), ("value", _S),
    ("batch_id", _L), ("seq", _L),
)

# A notice in the alert outbox; its id is (run_name, batch_id, station).
ALERT = _struct(
    ("run_name", _S), ("batch_id", _L), ("station", _S), ("recipient", _S),
    ("subject", _S), ("body", _S), ("localtime", _S), ("wind_mph", _D),
    ("written_at", T.TimestampType()),
)


def leaf_paths(schema=OBSERVATION, prefix=()):
    """Yield the dotted path of every leaf of a nested struct, in field order."""
    for field in schema.fields:
        path = prefix + (field.name,)
        if isinstance(field.dataType, T.StructType):
            yield from leaf_paths(field.dataType, path)
        else:
            yield path
