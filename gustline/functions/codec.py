"""Column functions for the readings wire format.

A reading travels as UTF-8 JSON ``{"wind_mph":W,"localtime":"L"}``. These
helpers are built from Spark's own expressions, so they run in the JVM on
executors with no Python in the path.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gustline.schemas import READING

# Default alert threshold in mph; the flag is strictly above it.
DEFAULT_THRESHOLD = 8.0

# A quoted non-number such as "Infinity" must not decode as a number; only
# the string "NaN" does. Spark's JSON reader accepts a few such spellings, so
# any infinite result is checked against the raw text.
_QUOTED_WIND = r'"wind_mph"\s*:\s*"'

# Passing any option keeps Catalyst from splitting the parse into one pruned
# parse per extracted field; with the full schema every field reference is
# the same expression, which subexpression elimination evaluates once.
_ONE_PARSE = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}

# A number that JSON does not have, unquoted; Spark would read it and the rest of the value.
_BARE_NAN = r'"wind_mph"\s*:\s*[-+]?NaN'


def decode_reading(value: Column, schema=READING) -> Column:
    """Decode a message value (binary or text) into a ``wind_mph, localtime`` struct.

    A member that is a JSON number or the string "NaN" gives the double; any
    other member type gives null, as does a value that is not one JSON object.
    Bad input never fails the job: it decodes to nulls.
    """
    parsed = parse_reading(value, schema)
    return F.struct(checked_wind(parsed.getField("wind_mph"), value).alias("wind_mph"),
                    parsed.getField("localtime").alias("localtime"))


def parse_reading(value: Column, schema=READING) -> Column:
    """The raw JSON parse of a message value, before the wind check of ``checked_wind``."""
    text = value.cast("string")
    return F.from_json(F.when(~(text.contains("NaN") & text.rlike(_BARE_NAN)), text), schema, _ONE_PARSE)


def checked_wind(wind: Column, value: Column) -> Column:
    """Null out an infinite wind that came from a quoted string rather than a JSON number."""
    return F.when(~_is_infinite(wind) | ~value.cast("string").rlike(_QUOTED_WIND), wind)


def _is_infinite(c: Column) -> Column:
    return (c == F.lit(float("inf"))) | (c == F.lit(float("-inf")))


def encode_reading(wind_mph: Column, localtime: Column) -> Column:
    """Pack a reading into its JSON message text, members in wire order.

    Null members are left out, NaN is written as the string "NaN" and doubles
    use the JVM's shortest round-trip text (``8.0``, ``1.0E7``).
    """
    return F.to_json(F.struct(wind_mph.alias("wind_mph"), localtime.alias("localtime")))


def wind_text(wind_mph: Column) -> Column:
    """Render a double as the keyed store's text: ``8.0``, ``12.5``, ``1.0E7``, ``NaN``."""
    return wind_mph.cast("string")


def alert_flag(wind_mph: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """1 when the wind is strictly above the threshold or NaN, else 0 (null gives 0)."""
    return F.when(wind_mph > F.lit(float(threshold)), F.lit(1)).otherwise(F.lit(0))


def alerts_on(wind_mph: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """True when a newest reading raises an alert: above the threshold and not NaN."""
    return (wind_mph > F.lit(float(threshold))) & ~F.isnan(wind_mph)


def key_text(key: Column) -> Column:
    """A message key as exact UTF-8 text; null stays null."""
    return key.cast("string")
