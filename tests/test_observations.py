from gustline.schemas import OBSERVATION, leaf_paths

# Made-up reply bodies of the weather service, good and bad.
FULL = ('{"location":{"name":"Brenholt","region":"North","country":"Aldmark","lat":51.5,"lon":-0.1,'
        '"tz_id":"Europe/London","localtime_epoch":1780000000,"localtime":"2026-05-28 21:06"},'
        '"current":{"last_updated_epoch":1779999900,"last_updated":"2026-05-28 21:05","temp_c":14.0,'
        '"temp_f":57.2,"is_day":0,"condition":{"text":"Clear","icon":"//x/113.png","code":1000},'
        '"wind_mph":9.4,"wind_kph":15.1,"wind_degree":250,"wind_dir":"WSW","pressure_mb":1012.0,'
        '"pressure_in":29.88,"precip_mm":0.0,"precip_in":0.0,"humidity":71,"cloud":0,"feelslike_c":12.9,'
        '"feelslike_f":55.2,"vis_km":10.0,"vis_miles":6.0,"uv":1.0,"gust_mph":13.2,"gust_kph":21.2}}')


def test_schema_has_33_leaves():
    assert len(list(leaf_paths(OBSERVATION))) == 33


def test_command_line_runs_a_plan(spark, data_root, scratch):
    from gustline.__main__ import main

    out = f"{scratch}/alerts"
    main(["plans.messages:run_latest_alert", f"{data_root}/sf0.001", "--out", out])
    assert spark.read.parquet(out).columns == ["batch_id", "localtime", "wind_mph"]


def test_recorded_transport_answers_latest_reply_per_url(spark):
    from datetime import datetime, timedelta, timezone

    from gustline.sources.fetch import RecordedTransport, fetch_observations

    t0 = datetime(2026, 5, 1, tzinfo=timezone.utc)
    # Made-up recorded replies: (response_id, city, status, body, minutes after t0).
    recorded = [(1, "Brenholt", 200, "a", 0), (2, "Brenholt", 503, "b", 5), (3, "Brenholt", 200, "c", 5),
                (4, "brenholt", 200, "d", 9), (5, " Fenstad ", 200, "e", 1), (6, None, 200, "f", 2)]
    replies = spark.createDataFrame([(i, c, s, b, t0 + timedelta(minutes=m)) for i, c, s, b, m in recorded],
                                    "response_id long, city string, status int, body string, fetched_at timestamp")
    locations = spark.createDataFrame([(10, "Brenholt"), (11, "brenholt"), (12, " Fenstad "), (13, "Nowhere"), (14, None)],
                                      "location_id long, city string")
    base = "https://weather.example/v1"
    got = {r["location_id"]: (r["status"], r["body"]) for r in
           fetch_observations(locations, RecordedTransport(replies, base), base).collect()}
    # Brute force: latest fetched_at per exact city text, ties to the greater response id.
    expect = {}
    for lid, city in [(10, "Brenholt"), (11, "brenholt"), (12, " Fenstad "), (13, "Nowhere"), (14, None)]:
        match = [r for r in recorded if city is not None and r[1] == city]
        best = max(match, key=lambda r: (r[4], r[0])) if match else None
        expect[lid] = (best[2], best[3]) if best else (None, None)
    assert got == expect


def test_http_transport_keeps_errors_and_hides_params(monkeypatch):
    import io
    import urllib.error

    from gustline.sources import fetch

    seen = []

    class Reply(io.BytesIO):
        status = 200

        def __enter__(self):
            return self

        def __exit__(self, *exc):
            return False

    def fake_urlopen(request, timeout):
        seen.append(request.full_url)
        if "Nowhere" in request.full_url:
            # A made-up error reply of the service.
            raise urllib.error.HTTPError(request.full_url, 400, "Bad Request", {},
                                         io.BytesIO(b'{"error":{"code":1006}}'))
        if "Offline" in request.full_url:
            raise urllib.error.URLError("no route")
        return Reply(b'{"current":{"wind_mph":3.0}}')

    monkeypatch.setattr(fetch.urllib.request, "urlopen", fake_urlopen)
    transport = fetch.HttpTransport(params={"key": "made-up-key"})
    assert transport.get("https://weather.example/v1/current.json?q=Brenholt") == (200, '{"current":{"wind_mph":3.0}}')
    assert transport.get("https://weather.example/v1/current.json?q=Nowhere") == (400, '{"error":{"code":1006}}')
    assert transport.get("https://weather.example/v1/current.json?q=Offline") == (None, None)
    assert seen[0] == "https://weather.example/v1/current.json?q=Brenholt&key=made-up-key"
