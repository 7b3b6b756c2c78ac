"""Streams over hand-built landing folders: equal to batch, restart-safe, replay-safe."""

import datetime as dt


from stratus import schemas
from stratus.plans import orders, sales
from stratus.streaming import read_landing
from stratus.streaming import orders as order_streams
from stratus.streaming import sales as sales_streams
from stratus.streaming import weather as weather_streams

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _sales_rows(n, start=0):
    # Made-up sales lines; every seventh repeats the line before it, some fields are dirty.
    rows = []
    for i in range(start, start + n):
        line = i if i % 7 else i - 1
        rows.append((f"sales_{line // 10}.csv", line % 10, f"cust{line % 5}", ["west", "east", " West"][line % 3],
                     "2026-01-%02d" % (1 + line % 20) if line % 11 else "2026-1-5",
                     None if line % 13 == 0 else ("abc" if line % 17 == 0 else f"{line}.5"),
                     T0 + dt.timedelta(hours=line // 10)))
    return rows


def _land(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def test_region_revenue_stream_equals_batch_across_restart(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    first, second = _sales_rows(60), _sales_rows(60, start=60)
    for part in (first, second):
        _land(spark, part, schemas.SALE_RECORDS, landing)
        src = read_landing(spark, landing, schemas.SALE_RECORDS, files_per_trigger=1)
        sales_streams.region_revenue_stream(src, out, ckpt, available_now=True).awaitTermination()
    got = dict(spark.read.schema(sales.REGION_REVENUE_SCHEMA).csv(out).collect())
    want = dict(sales.region_revenue(spark.createDataFrame(first + second, schemas.SALE_RECORDS)).collect())
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_incremental_merge_counts_relanded_lines_once(spark, scratch):
    landing, ckpt = f"{scratch}/landing", f"{scratch}/ckpt"
    rows = _sales_rows(80)
    batches = [rows[:30], rows[30:], rows[:30]]  # the last batch re-lands the first file
    for part in batches:
        _land(spark, part, schemas.SALE_RECORDS, landing)
        src = read_landing(spark, landing, schemas.SALE_RECORDS, files_per_trigger=1)
        sales_streams.region_revenue_incremental_stream(
            src, f"{scratch}/target", f"{scratch}/keys", ckpt, available_now=True).awaitTermination()
    got = {(r["region"], r["sale_date"]): (r["revenue"], r["lines"])
           for r in sales_streams.read_daily_revenue(spark, f"{scratch}/target").collect()}
    unique = spark.createDataFrame(rows, schemas.SALE_RECORDS).dropDuplicates(["file_name", "line_no"])
    want = {(r["region"], r["sale_date"]): (r["revenue"], r["lines"])
            for r in sales.region_daily_revenue(unique).collect()}
    assert got.keys() == want.keys()
    for k, (rev, n) in want.items():
        assert got[k][1] == n and (rev is None and got[k][0] is None or abs(got[k][0] - rev) < 1e-9)


def _order_rows(n, start=0):
    rows = []
    for i in range(start, start + n):
        oid = i // 3 if i % 9 else (i - 1) // 3  # some lines delivered twice
        line = i % 3 + 1 if i % 9 else (i - 1) % 3 + 1
        rows.append((oid, line, f"c{oid % 4}", f"p{line}", [50.0, 100.35, None][i % 3] if i % 9 else [50.0, 100.35, None][(i - 1) % 3],
                     2, T0 + dt.timedelta(hours=oid * 5)))
    return rows


def test_sales_report_stream_appends_each_row_once(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    rows = _order_rows(45)
    for part in (rows[:20], rows[20:]):
        _land(spark, part, schemas.ORDER_LINES, landing)
        src = read_landing(spark, landing, schemas.ORDER_LINES, files_per_trigger=1)
        order_streams.sales_report_stream(src, out, ckpt, available_now=True).awaitTermination()
    src = read_landing(spark, landing, schemas.ORDER_LINES)
    order_streams.sales_report_stream(src, out, ckpt, available_now=True).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(out).drop("order_id", "line_no").collect())
    want = sorted(tuple(r) for r in orders.sales_report(spark.createDataFrame(rows, schemas.ORDER_LINES)).collect())
    assert got == want


def test_daily_order_value_stream_equals_batch(spark, scratch):
    landing, ckpt = f"{scratch}/landing", f"{scratch}/ckpt"
    rows = _order_rows(60)
    for part in (rows[:25], rows[25:]):
        _land(spark, part, schemas.ORDER_LINES, landing)
        src = read_landing(spark, landing, schemas.ORDER_LINES, files_per_trigger=1)
        order_streams.daily_order_value_stream(src, f"{scratch}/target", ckpt,
                                               available_now=True).awaitTermination()
    got = {r["window_start"].date(): (r["lines"], r["gross"], r["net"])
           for r in order_streams.read_daily_order_value(spark, f"{scratch}/target").collect()}
    want = {r["order_date"]: (r["lines"], r["gross"], r["net"])
            for r in orders.daily_order_value(spark.createDataFrame(rows, schemas.ORDER_LINES)).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0]
        for a, b in zip(got[k][1:], want[k][1:]):
            assert (a is None and b is None) or abs(a - b) < 1e-9


def test_response_landing_ignores_replays(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    rows = [(i if i % 5 else i - 1, 7, T0 + dt.timedelta(minutes=5 * i), T0 + dt.timedelta(minutes=5 * i, seconds=1),
             200, 1, "{}") for i in range(1, 41)]
    rows = [(rid, loc, T0 + dt.timedelta(minutes=5 * rid), T0 + dt.timedelta(minutes=5 * rid, seconds=1), st, a, b)
            for rid, loc, _, _, st, a, b in rows]
    for part in (rows[:20], rows[20:], rows[:10]):
        _land(spark, part, schemas.WEATHER_RESPONSES, landing)
        src = read_landing(spark, landing, schemas.WEATHER_RESPONSES, files_per_trigger=1)
        weather_streams.response_landing_stream(src, out, ckpt, available_now=True).awaitTermination()
    landed = weather_streams.read_landed(spark, out)
    assert landed.columns == schemas.WEATHER_RESPONSES.names
    assert landed.count() == len({r[0] for r in rows}) == landed.select("response_id").distinct().count()


def test_response_landing_keeps_late_responses(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    on_time = [(i, 7, T0 + dt.timedelta(hours=i), T0 + dt.timedelta(hours=i), 200, 1, "{}") for i in range(1, 41)]
    late = [(99, 7, T0 + dt.timedelta(hours=2), T0 + dt.timedelta(hours=2), 200, 1, "{}")]
    for part in (on_time, late, late):
        _land(spark, part, schemas.WEATHER_RESPONSES, landing)
        src = read_landing(spark, landing, schemas.WEATHER_RESPONSES)
        weather_streams.response_landing_stream(src, out, ckpt, available_now=True).awaitTermination()
    assert spark.read.parquet(out).count() == 41


def test_hourly_windows_survive_observations_from_the_future(spark, scratch):
    import json
    landing = f"{scratch}/landing"
    # Made-up payloads; the first is dated a year ahead.
    rows = []
    for i in range(12):
        seen = T0 + dt.timedelta(hours=i) if i else T0 + dt.timedelta(days=365)
        body = {"name": "X", "timezone": 0, "dt": int(seen.timestamp()), "sys": {"country": "XX", "sunrise": 1, "sunset": 2},
                "weather": [{"main": "Clear", "description": "clear"}], "wind": {"speed": 1.0}, "clouds": {"all": 0},
                "main": {"temp": 280.0, "feels_like": 280.0, "temp_min": 280.0, "temp_max": 280.0, "pressure": 1000, "humidity": 50}}
        rows.append((i, 1, T0 + dt.timedelta(hours=i), T0 + dt.timedelta(hours=i, seconds=1), 200, 1, json.dumps(body)))
    for part in (rows[:4], rows[4:8], rows[8:]):
        _land(spark, part, schemas.WEATHER_RESPONSES, landing)
        src = read_landing(spark, landing, schemas.WEATHER_RESPONSES)
        weather_streams.city_hourly_stream(src, f"{scratch}/out", f"{scratch}/ckpt", available_now=True).awaitTermination()
    got = weather_streams.read_city_hourly(spark, f"{scratch}/out")
    assert (got.count(), got.agg({"observations": "sum"}).first()[0]) == (12, 12)


def test_archive_stream_writes_both_sinks_once(spark, scratch):
    import json
    landing, ckpt = f"{scratch}/landing", f"{scratch}/ckpt"
    # Made-up payloads: one usable body per response and one HTTP failure.
    body = {"name": "X", "timezone": 0, "dt": 1767225600, "sys": {"country": "XX", "sunrise": 1, "sunset": 2},
            "weather": [{"main": "Clear", "description": "clear"}],
            "main": {"temp": 280.0, "feels_like": 280.0, "temp_min": 280.0, "temp_max": 280.0,
                     "pressure": 1000, "humidity": 50}, "wind": {"speed": 1.0}, "clouds": {"all": 0}}
    rows = [(i, 1, T0 + dt.timedelta(minutes=5 * (i % 10)), T0 + dt.timedelta(minutes=5 * i, seconds=1),
             200 if i % 4 else 500, 1, json.dumps(body)) for i in range(1, 21)]
    for part in (rows[:10], rows[10:]):
        _land(spark, part, schemas.WEATHER_RESPONSES, landing)
        src = read_landing(spark, landing, schemas.WEATHER_RESPONSES, files_per_trigger=1)
        weather_streams.weather_archive_stream(src, f"{scratch}/snap", f"{scratch}/archive", ckpt,
                                               available_now=True).awaitTermination()
    assert spark.read.parquet(f"{scratch}/archive").count() == 15
    snap = spark.read.option("header", True).csv(f"{scratch}/snap")
    assert snap.count() == 15 and "created_at" in snap.columns


def test_closed_days_are_published_once(spark, scratch):
    from stratus.streaming import closing
    landing = f"{scratch}/landing"

    def line(name, number, landed_day, sale_date, amount="2.5", region="west", customer="Ann"):
        return name, number, customer, region, sale_date, amount, T0 + dt.timedelta(days=landed_day)

    first = [line("a", 1, 0, "2026-01-01"), line("a", 2, 0, "2026-01-01", "n/a"), line("a", 3, 0, "2025-12-20"),
             line("a", 4, 0, "2026-01-01", "x", "east"), line("a", 1, 0, "2026-01-01"), line("a", 5, 0, "not-a-date")]
    second = [line("b", 1, 7, "2026-01-01", "4"), line("b", 2, 7, "2026-01-05")]
    third = [line("c", 1, 8, "2026-01-01", "100", customer=None)]  # closes the first day, though it is incomplete
    fourth = [line("d", 1, 9, "2026-01-01", "7"), line("d", 2, 9, "2026-01-09")]
    published = []
    for part in (first, second, third, fourth, first):
        _land(spark, part, schemas.SALE_RECORDS, landing)
        source = read_landing(spark, landing, schemas.SALE_RECORDS)
        closing.daily_revenue_close_stream(source, f"{scratch}/closed", f"{scratch}/late", f"{scratch}/ckpt", available_now=True).awaitTermination()
        published.append(sorted((r.region, str(r.sale_date), r.lines, r.revenue) for r in closing.read_closed_days(spark, f"{scratch}/closed").collect()))
    assert published == [[], [], *[[("east", "2026-01-01", 1, None), ("west", "2026-01-01", 3, 6.5)]] * 3]
    late = sorted((r.file_name, r.line_no, r.amount) for r in closing.read_corrections(spark, f"{scratch}/late").collect())
    assert late == [("a", 3, 2.5), ("d", 1, 7.0)]


def test_day_closing_reserves_no_disk_for_its_state(spark, scratch, monkeypatch):
    from stratus.streaming import closing
    name, seen = "spark.sql.streaming.stateStore.rocksdb.allowFAllocate", []
    monkeypatch.setattr(closing, "start", lambda *args: seen.append(spark.conf.get(name, "true")))
    closing.daily_revenue_close_stream(read_landing(spark, scratch, schemas.SALE_RECORDS), f"{scratch}/closed", f"{scratch}/late", f"{scratch}/ckpt")
    assert seen == ["false"] and spark.conf.get(name, "true") == "true"


def test_day_closing_keeps_odd_lines_and_instants(spark, scratch):
    from stratus.streaming import closing
    landing = f"{scratch}/landing"
    last = dt.datetime(2026, 11, 1, 23, 30, tzinfo=dt.timezone.utc)  # the last half hour in which lines of 25 October are in time
    repeated = dt.datetime(2026, 11, 1, 6, 30, tzinfo=dt.timezone.utc)  # 01:30 for the second time in New York

    def line(name, number, landed, sale_date="2026-10-25", amount="2.5", region="west"):
        return name, number, "Ann", region, sale_date, amount, landed

    first = [line("a", 1, repeated), line("a", None, repeated, amount="x"), line(None, 3, repeated, region=""), line("a", 4, repeated, region=None),
             line("a", 5, repeated, "2026-10-01"), line(None, None, repeated, "2026-10-01", "n/a"), line("a", 6, None)]
    second = [line("b", 1, last + dt.timedelta(minutes=40), "2026-11-01")]  # closes 25 October
    third = [line("c", 1, last, amount="7"), line("c", 2, last, region="east")]  # in time by their date, but one is published already
    for part in (first, second, third):
        _land(spark, part, schemas.SALE_RECORDS, landing)
        source = read_landing(spark, landing, schemas.SALE_RECORDS)
        closing.daily_revenue_close_stream(source, f"{scratch}/closed", f"{scratch}/late", f"{scratch}/ckpt", available_now=True).awaitTermination()
    closed = sorted((r.region, str(r.sale_date), r.lines, r.revenue) for r in closing.read_closed_days(spark, f"{scratch}/closed").collect())
    assert closed == [("", "2026-10-25", 1, 2.5), ("east", "2026-10-25", 1, 2.5), ("west", "2026-10-25", 2, 2.5)]
    late = closing.read_corrections(spark, f"{scratch}/late").selectExpr("file_name", "line_no", "unix_seconds(landed_at)", "amount").collect()
    assert {tuple(r) for r in late} == {("a", 5, int(repeated.timestamp()), 2.5), (None, None, int(repeated.timestamp()), None), ("c", 1, int(last.timestamp()), 7.0)}


def test_day_closing_sums_whole_frames():
    import pandas as pd
    from stratus.streaming.closing import DayClosing

    class Total:
        value = None

        def get(self):
            return self.value

        def update(self, value):
            self.value = value

    day = dt.date(2026, 1, 1)
    closing, timers = DayClosing(7, 3_600_000), []
    closing.total, closing.handle = Total(), type("Handle", (), {"registerTimer": staticmethod(timers.append)})
    frame = pd.DataFrame({"region": "west", "sale_date": day, "file_name": "a", "line_no": [1, 2, 3], "landed_us": 0,
                          "amount": [2.5, None, 4.0], "in_time": [True, True, False]})
    late = pd.concat(closing.handleInputRows(("west", day), iter([frame, frame]), None))
    assert closing.total.value == (4, 2, 5.0, False) and len(timers) == 2
    assert list(late["line_no"]) == [3, 3] and late["lines"].isna().all()


def _response(number, location, seen, temp=280.0):
    # A made-up usable response.
    import json
    body = {"name": "X", "timezone": 0, "dt": int(seen.timestamp()), "sys": {"country": "XX", "sunrise": 1, "sunset": 2},
            "weather": [{"main": "Clear", "description": "clear"}], "wind": {"speed": 1.0}, "clouds": {"all": 0},
            "main": {"temp": temp, "feels_like": temp, "temp_min": temp, "temp_max": temp, "pressure": 1000, "humidity": 50}}
    return number, location, seen, seen + dt.timedelta(seconds=1), 200, 1, json.dumps(body)


def _kept_for_merging(monkeypatch):
    """Records for each merge whether its updates were kept, so that the batch is computed once."""
    kept, merge = [], weather_streams.merge_keyed
    monkeypatch.setattr(weather_streams, "merge_keyed", lambda spark, path, updates, *args: (
        kept.append(updates.storageLevel.useMemory), merge(spark, path, updates, *args))[1])
    return kept


def test_latest_upsert_computes_a_batch_once(spark, scratch, monkeypatch):
    kept = _kept_for_merging(monkeypatch)
    hour = dt.timedelta(hours=1)
    batches = [[_response(1, 1, T0 + hour), _response(1, 1, T0 + hour), _response(2, None, T0)],
               [_response(3, 1, T0), _response(4, 2, T0), _response(5, None, T0 + hour)], []]
    for number, rows in enumerate([*batches, batches[1]]):
        batch = spark.createDataFrame(rows, schemas.WEATHER_RESPONSES)
        weather_streams.merge_latest_batch(spark, batch, number, f"{scratch}/target")
    got = [(r.location_id, r.response_id) for r in weather_streams.read_latest(spark, f"{scratch}/target").collect()]
    # Responses of no known location are never matched with earlier ones.
    assert sorted(got, key=str) == [(1, 1), (2, 4), (None, 2), (None, 5), (None, 5)]
    assert kept == [True] * 4


def test_hourly_windows_compute_a_batch_once(spark, scratch, monkeypatch):
    plans, merge = [], weather_streams.merge_keyed
    monkeypatch.setattr(weather_streams, "merge_keyed", lambda spark, path, updates, *args: (
        plans.append(updates._jdf.queryExecution().toString()), merge(spark, path, updates, *args)))
    hour = dt.timedelta(hours=1)
    batches = [[_response(1, 1, T0), _response(2, 1, T0), _response(3, None, T0)],
               [_response(4, 1, T0 + hour / 2), _response(5, 1, T0), _response(6, None, T0 + hour / 2)]]
    for rows in batches:
        _land(spark, rows, schemas.WEATHER_RESPONSES, f"{scratch}/landing")
        src = read_landing(spark, f"{scratch}/landing", schemas.WEATHER_RESPONSES)
        weather_streams.city_hourly_stream(src, f"{scratch}/out", f"{scratch}/ckpt", available_now=True).awaitTermination()
    got = [(r.location_id, r.observations) for r in weather_streams.read_city_hourly(spark, f"{scratch}/out").collect()]
    # Observations of no known location are never matched with earlier windows.
    assert sorted(got, key=str) == [(1, 2), (None, 1), (None, 1)]
    assert plans and not any("Aggregate" in plan for plan in plans)
