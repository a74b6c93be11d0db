import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gustline.functions import alert_flag, decode_reading, encode_reading, request_url, wind_text

NaN = float("nan")

# (value, wind_mph, localtime): made-up message texts, many of them malformed on purpose.
DECODE_CASES = [
    ('{"wind_mph":8.0,"localtime":"a"}', 8.0, "a"),
    ('{"wind_mph":8.1,"localtime":"a"}', 8.1, "a"),
    ('{"wind_mph":9,"localtime":"a","x":1}', 9.0, "a"),
    ('{"localtime":"a"}', None, "a"),
    ('{"wind_mph":9.5}', 9.5, None),
    ('{"wind_mph":"9.5","localtime":"a"}', None, "a"),
    ('{"wind_mph":"NaN","localtime":"a"}', NaN, "a"),
    ('{"wind_mph":"Infinity","localtime":"a"}', None, "a"),
    ('{"wind_mph":9.5,"localtime":123}', 9.5, "123"),
    ('{"WIND_MPH":9.5,"localtime":"a"}', None, "a"),
    ('{ "localtime" : "a",\n "wind_mph" : 1.0E7 }', 1.0e7, "a"),
    ('[{"wind_mph":2.8,"localtime":"a"}]', None, None),
    ('{"wind_mph":6.8,"localtime":"2026-06-12 14:16', None, None),
    ('not json', None, None),
    ('{}', None, None),
    ('', None, None),
    (None, None, None),
]


def same(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


def test_decode_cases(spark):
    df = spark.createDataFrame([(i, None if v is None else bytearray(v.encode())) for i, (v, _, _) in
                                enumerate(DECODE_CASES)], "i int, value binary")
    got = {r["i"]: r for r in df.select("i", decode_reading(F.col("value")).alias("d")).select("i", "d.*").collect()}
    for i, (value, wind, localtime) in enumerate(DECODE_CASES):
        assert same(got[i]["wind_mph"], wind), value
        assert got[i]["localtime"] == localtime, value


def test_flag_is_strict_and_nan_flags(spark):
    df = spark.createDataFrame([(8.0,), (8.000001,), (None,), (NaN,), (-1.0,)], "w double")
    flags = [r[0] for r in df.select(alert_flag(F.col("w"))).collect()]
    assert flags == [0, 1, 0, 1, 0]


def test_wind_text_forms(spark):
    values = [8.0, 12.5, 0.0, 1.0e7, 1.0e-4, 0.001, 123456789.0, NaN, None]
    df = spark.createDataFrame([(v,) for v in values], "w double")
    texts = [r[0] for r in df.select(wind_text(F.col("w"))).collect()]
    assert texts == ["8.0", "12.5", "0.0", "1.0E7", "1.0E-4", "0.001", "1.23456789E8", "NaN", None]


def test_encode_leaves_out_nulls_and_escapes(spark):
    rows = [(8.0, "2026-05-01 10:00:00"), (None, "a"), (NaN, None), (None, None), (1.0e7, 'q"\\\né')]
    df = spark.createDataFrame(rows, "w double, t string")
    got = [r[0] for r in df.select(encode_reading(F.col("w"), F.col("t"))).collect()]
    assert got == ['{"wind_mph":8.0,"localtime":"2026-05-01 10:00:00"}', '{"localtime":"a"}',
                   '{"wind_mph":"NaN"}', "{}", '{"wind_mph":1.0E7,"localtime":"q\\"\\\\\\né"}']


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.floats(allow_infinity=False)),
                          st.one_of(st.none(), st.text(max_size=12))), min_size=1, max_size=20))
def test_decode_undoes_encode(spark, rows):
    df = spark.createDataFrame(rows, "w double, t string")
    back = df.select("w", "t", decode_reading(encode_reading(F.col("w"), F.col("t"))).alias("d")).collect()
    for r in back:
        assert same(r["d"]["wind_mph"], r["w"])
        assert r["d"]["localtime"] == r["t"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(allow_infinity=False), min_size=1, max_size=30))
def test_wind_text_reads_back(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "w double")
    for r in df.select("w", wind_text(F.col("w")).alias("s")).collect():
        assert same(float(r["s"]), r["w"])


# UTC instant -> London wall clock across both 2026 clock changes.
LONDON = [
    ("2026-03-29 00:59:59.999", "2026-03-29 00:59:59"),
    ("2026-03-29 01:00:00", "2026-03-29 02:00:00"),
    ("2026-10-25 00:30:00", "2026-10-25 01:30:00"),
    ("2026-10-25 01:30:00", "2026-10-25 01:30:00"),
    ("2026-01-15 12:00:00", "2026-01-15 12:00:00"),
]


def test_request_url_form_encoding(spark):
    cities = [" Brenholt ", "brenholt", "São Paulo, BR", "a*b-c.d_e~f", "Cafe\u0301", None]
    df = spark.createDataFrame([(c,) for c in cities], "city string")
    urls = [r[0] for r in df.select(request_url("https://weather.example/v1", F.col("city"))).collect()]
    base = "https://weather.example/v1/current.json?q="
    assert urls == [base + "+Brenholt+", base + "brenholt", base + "S%C3%A3o+Paulo%2C+BR",
                    base + "a*b-c.d_e%7Ef", base + "Cafe%CC%81", None]


def test_text_that_is_not_json_decodes_to_nulls(spark):
    """Single quotes and a bare NaN are not JSON; the quoted "NaN" is."""
    from gustline.functions.codec import decode_reading

    texts = ["{'wind_mph':9.5,'localtime':'a'}", '{"wind_mph":NaN,"localtime":"a"}', '{"wind_mph":"NaN","localtime":"a"}']
    rows = [spark.createDataFrame([(t,)], "v string").select(decode_reading(F.col("v")).alias("r")).first()["r"] for t in texts]
    assert rows[0] == rows[1] == (None, None) and rows[2].wind_mph != rows[2].wind_mph and rows[2].localtime == "a"
