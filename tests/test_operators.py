import math
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F
from gustline.operators.dedup import first_batch_rows, new_records
from gustline.operators.latest import latest_alert, latest_record
from gustline.plans.history import duplicate_history_keys, history_flag_check, store_conflicts
from gustline.plans.messages import ambiguous_localtimes, in_repeated_hour, late_deliveries, readings

T0 = datetime(2026, 5, 1, tzinfo=timezone.utc)


def topic_rows(spark, rows):
    """rows: (seconds after T0, partition, offset, key, value text); made-up deliveries."""
    data = [(p, o, T0 + timedelta(seconds=s), None if k is None else bytearray(k.encode()),
             None if v is None else bytearray(v.encode())) for s, p, o, k, v in rows]
    return spark.createDataFrame(data, "partition int, offset long, arrived_at timestamp, key binary, value binary")


def msg(w, t):
    parts = []
    if w is not None:
        parts.append('"wind_mph":' + ('"NaN"' if isinstance(w, float) and math.isnan(w) else repr(float(w))))
    if t is not None:
        parts.append('"localtime":"%s"' % t)
    return "{" + ",".join(parts) + "}"


def test_latest_record_nulls_last_and_ties(spark):
    rows = topic_rows(spark, [
        (0, 0, 1, "A", msg(20.0, "t1")), (1, 0, 2, "A", msg(3.0, "t2")), (2, 1, 1, "A", msg(4.0, "t2")),
        (3, 0, 3, "A", msg(50.0, None)),                      # batch 0: t2 wins, latest arrival of the tie
        (6, 0, 4, "A", msg(9.0, None)), (7, 0, 5, "A", "not json"),   # batch 1: only null keys
        (11, 0, 6, "A", msg(9.0, "z")), (11, 0, 6, "A", msg(9.0, "z")),  # batch 2: exact repeats
    ])
    got = {r["batch_id"] - rows.select(F.unix_micros("arrived_at")).first()[0] // 5_000_000: r
           for r in latest_record(readings(rows), keep=["offset", "localtime", "wind_mph"]).collect()}
    assert (got[0]["localtime"], got[0]["wind_mph"]) == ("t2", 4.0)
    assert got[1]["offset"] == 5 and got[1]["localtime"] is None
    assert (got[2]["localtime"], got[2]["wind_mph"]) == ("z", 9.0)


def test_alert_picks_first_then_tests(spark):
    rows = topic_rows(spark, [
        (0, 0, 1, "A", msg(30.0, "t1")), (1, 0, 2, "A", msg(2.0, "t2")),   # gust then calm: nothing
        (5, 0, 3, "A", msg(9.0, "t3")),                                    # alert
        (10, 0, 4, "A", msg(float("nan"), "t4")),                          # NaN newest: nothing
        (15, 0, 5, "A", msg(None, "t5")), (16, 0, 6, "A", msg(30.0, "t0")),  # null wind newest: nothing
        (20, 0, 7, "B", msg(8.0, "t6")),                                   # exactly 8.0: nothing
    ])
    got = [(r["localtime"], r["wind_mph"]) for r in latest_alert(readings(rows), keep=["localtime", "wind_mph"]).collect()]
    assert got == [("t3", 9.0)]


def test_new_records_keeps_null_keys_and_duplicates(spark):
    batch = spark.createDataFrame([(1.0, "a"), (2.0, "a"), (3.0, None), (4.0, "b"), (5.0, "c")], "wind_mph double, localtime string")
    history = spark.createDataFrame([("b",), (None,)], "localtime string")
    got = sorted(r["wind_mph"] for r in new_records(batch, history).collect())
    assert got == [1.0, 2.0, 3.0, 5.0]
    assert new_records(batch, history).columns == batch.columns


def test_first_batch_rows_brute_force(spark):
    data = [(b, k, float(i)) for i, (b, k) in enumerate(
        [(0, "a"), (0, "a"), (1, "a"), (1, "b"), (2, "b"), (2, None), (3, None), (3, "c"), (3, "c"), (4, "a")])]
    df = spark.createDataFrame(data, "batch_id long, localtime string, wind_mph double")
    got = sorted(r["wind_mph"] for r in first_batch_rows(df).collect())
    first = {}
    for b, k, _ in data:
        if k is not None:
            first[k] = min(first.get(k, b), b)
    expect = sorted(w for b, k, w in data if k is None or first[k] == b)
    assert got == expect


def test_late_deliveries_brute_force(spark):
    spec = [(0, "A", "05"), (0, "A", "09"), (6, "A", "07"), (6, "B", "01"), (12, "A", "08"), (12, "A", "10"),
            (12, None, "00"), (18, "B", "00"), (18, "A", None), (24, "a", "01")]
    rows = topic_rows(spark, [(s, 0, i, k, msg(1.0, t)) for i, (s, k, t) in enumerate(spec)])
    got = sorted((r["offset"], r["newest_before"]) for r in late_deliveries(readings(rows)).collect())
    expect = []
    for i, (s, k, t) in enumerate(spec):
        if k is None or t is None:
            continue
        before = [t2 for s2, k2, t2 in spec if k2 == k and t2 is not None and s2 // 5 < s // 5]
        if before and max(before) > t:
            expect.append((i, max(before)))
    assert got == sorted(expect)


def test_repeated_hours_follow_zone_rules(spark):
    texts = ["2026-10-25 01:00:00", "2026-10-25 01:59:59", "2026-10-25 00:59:59", "2026-10-25 02:00:00",
             "2026-03-29 01:30:00", "2026-10-25T01:30:00", "2027-10-31 01:15:00", "garbage", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    london = [r[0] for r in df.select(F.coalesce(in_repeated_hour(F.col("t"), "Europe/London"), F.lit(False))).collect()]
    assert london == [True, True, False, False, False, False, True, False, False]
    ny = spark.createDataFrame([("2026-11-01 01:10:00",), ("2026-10-25 01:10:00",)], "t string")
    assert [r[0] for r in ny.select(in_repeated_hour(F.col("t"), "America/New_York")).collect()] == [True, False]


def test_ambiguous_counts(spark):
    rows = topic_rows(spark, [(0, 0, 1, "A", msg(1.0, "2026-10-25 01:30:00")), (1, 0, 2, "A", msg(1.0, "2026-10-25 01:30:00")),
                              (2, 0, 3, "B", msg(1.0, "2026-10-25 01:30:00")), (3, 0, 4, None, msg(1.0, "2026-10-25 01:30:00")),
                              (4, 0, 5, "A", msg(1.0, "2026-10-25 02:30:00"))])
    got = [tuple(r) for r in ambiguous_localtimes(readings(rows)).collect()]
    assert got == [("2026-10-25 01:30:00", 4, 2)]


def test_history_audits(spark):
    h = spark.createDataFrame([(1.0, "a", 0), (1.0, "a", 0), (float("nan"), "b", 1), (float("nan"), "b", 1),
                               (None, "c", 0), (2.0, "c", 0), (None, None, 0), (8.0, None, 1), (9.0, "d", 0)],
                              "wind_mph double, localtime string, is_alert int")
    dup = {r["localtime"]: (r["n_rows"], r["n_values"]) for r in duplicate_history_keys(h).collect()}
    assert dup == {"a": (2, 1), "b": (2, 1), "c": (2, 2), None: (2, 2)}
    bad = sorted((r["localtime"] or "", r["expected"]) for r in history_flag_check(h).collect())
    assert bad == [("", 0), ("d", 1)]


def test_store_conflicts_small(spark):
    rows = topic_rows(spark, [
        (0, 0, 1, "A", msg(1.0, "k")), (1, 0, 2, "A", msg(2.0, "k")),   # history keeps both
        (6, 0, 3, "A", msg(3.0, "k")),                                  # keyed ends with 3.0
        (6, 0, 4, "A", msg(5.0, "m")), (12, 0, 5, "A", msg(None, "m")),  # keyed ignores null wind
        (12, 0, 6, "A", msg(float("nan"), "n")), (13, 0, 7, "A", msg(float("nan"), "n")),
    ])
    got = [tuple(r) for r in store_conflicts(readings(rows)).collect()]
    assert got == [("k", 3.0, 2, 2)]


def test_backfill_twice_adds_only_null_keys(spark, scratch):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from gustline.plans.history import backfill_history
    from gustline.schemas import HISTORY
    from gustline.sources.stores import create_history_table

    counter = iter(range(10_000))

    @settings(max_examples=8, deadline=None)
    @given(st.lists(st.tuples(st.one_of(st.none(), st.sampled_from([0.0, 8.0, 9.5, float("nan")])),
                              st.one_of(st.none(), st.sampled_from(["a", "b", "c", "a "]))), max_size=12))
    def check(rows):
        n = next(counter)
        table = create_history_table(spark, f"h_twice_{n}", f"{scratch}/h{n}", spark.createDataFrame(
            [(1.0, "a", 0)], "wind_mph double, localtime string, is_alert int"), HISTORY)
        batch = spark.createDataFrame([(w, t, 0) for w, t in rows], "wind_mph double, localtime string, is_alert int")
        once = backfill_history(batch, table).count()
        twice = backfill_history(batch, table).count()
        assert twice - once == sum(1 for _, t in rows if t is None)

    check()


def test_compact_history_keeps_every_row(spark, scratch):
    from gustline.schemas import HISTORY
    from gustline.sources.stores import append_by_position, compact_history, create_history_table, read_store

    table = create_history_table(spark, "h_compact", f"{scratch}/h", None, HISTORY)
    rows = [(float(i % 7), f"2026-05-0{1 + i % 5} 10:00:0{i % 3}", i % 2) for i in range(40)] + [(None, None, 0)] * 2
    for i in range(0, len(rows), 6):
        append_by_position(spark.createDataFrame(rows[i:i + 6], HISTORY), table)
    before = sorted(map(tuple, read_store(spark, table).collect()), key=repr)
    after = compact_history(spark, table, f"{scratch}/h2")
    assert sorted(map(tuple, after.collect()), key=repr) == before
    assert after.inputFiles() and all(f"{scratch}/h2/" in f for f in after.inputFiles())


def test_history_closed_form_equals_batch_by_batch_run(spark):
    """The one-plan history equals applying the job's rule batch after batch (random made-up batches)."""
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from gustline.plans.history import history_appends

    key = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "a ", "A"]))
    batches = st.lists(st.lists(st.tuples(key, st.sampled_from([1.0, 9.0, float("nan")])), max_size=4), max_size=5)

    @settings(max_examples=15, deadline=None)
    @given(batches, st.lists(key, max_size=3))
    def check(spec, held):
        stored = list(held)
        expect = []
        for rows in spec:
            keys_before = {k for k in stored if k is not None}
            for k, w in rows:
                if k is None or k not in keys_before:
                    expect.append((k, w))
            stored.extend(k for k, _ in rows if k is None or k not in keys_before)
        data = [(b, k, w) for b, rows in enumerate(spec) for k, w in rows]
        rows_df = spark.createDataFrame(data, "batch_id long, localtime string, wind_mph double")
        history = spark.createDataFrame([(k,) for k in held], "localtime string")
        got = [(r["localtime"], r["wind_mph"]) for r in history_appends(rows_df, history).collect()]
        def norm(xs):
            return sorted((k is None, k or "", -1.0 if w != w else w) for k, w in xs)

        assert norm(got) == norm(expect)

    check()


def test_newest_row_alert_brute_force(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    lt = st.one_of(st.none(), st.sampled_from(["t1", "t2", "t3", "T1"]))
    wind = st.one_of(st.none(), st.sampled_from([2.0, 8.0, 8.5, float("nan")]))
    rows = st.lists(st.tuples(st.integers(0, 2), lt, wind, st.integers(0, 3)), min_size=1, max_size=12)

    @settings(max_examples=15, deadline=None)
    @given(rows)
    def check(spec):
        data = [(b, t, w, T0 + timedelta(seconds=a), p, i) for i, (b, t, w, a) in enumerate(spec) for p in [0]]
        df = spark.createDataFrame(data, "batch_id long, localtime string, wind_mph double, arrived_at timestamp, "
                                         "partition int, offset long")
        got = sorted((r["batch_id"], r["offset"]) for r in latest_alert(df, keep=["offset", "localtime", "wind_mph"]).collect())
        expect = []
        for b in {r[0] for r in data}:
            group = [r for r in data if r[0] == b]
            best = max(group, key=lambda r: (r[1] is not None, r[1] or "", r[3], r[4], r[5]))
            if best[2] is not None and best[2] == best[2] and best[2] > 8.0:
                expect.append((b, best[5]))
        assert got == sorted(expect)

    check()


def test_schema_drift_of_odd_replies(spark):
    from gustline.plans.drift import schema_drift

    # Made-up replies: a renamed member, wrong types, a root array, and bodies that are no objects.
    bodies = ['{"current": {"wind_mph": "9", "humidity": 4.5, "is_day": 1.0, "Wind_mph": 2, "uv": null}}',
              '[{"current": {"wind_mph": "9"}}, {"current": {"wind_mph": "8"}}, 3]', '{"location": [1], "current": {"condition": 7}}',
              '{"location.name": "x", "new": null}', '3', '', None, '{"current": {"wind', '{"current": {"humidity": 4, "condition": {"code": 1e3}}}']
    got = {(r[0], r[1]): r[2] for r in schema_drift(spark.createDataFrame([(b,) for b in bodies], "body string")).collect()}
    assert got == {("current.wind_mph", "string"): 2, ("current.humidity", "number"): 1, ("current.is_day", "number"): 1,
                   ("current.Wind_mph", "number"): 1, ("location", "array"): 1, ("current.condition", "number"): 1,
                   ("location.name", "string"): 1, ("new", "null"): 1, ("current.condition.code", "number"): 1}
