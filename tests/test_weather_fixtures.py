"""Payload validation and flattening on hand-built responses (payloads are made up for the test)."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from stratus.operators import observations
from stratus.plans import weather, weather_checks

BASE = {
    "coord": {"lon": -95.36, "lat": 29.76},
    "weather": [{"id": 804, "main": "Clouds", "description": "overcast clouds", "icon": "04n"}],
    "base": "stations",
    "main": {"temp": 304.20, "feels_like": 311.20, "temp_min": 303.74, "temp_max": 304.93,
             "pressure": 1015, "humidity": 73},
    "visibility": 10000, "wind": {"speed": 2.24, "deg": 170}, "clouds": {"all": 99},
    "dt": 1783557464, "sys": {"country": "US", "sunrise": 1783510043, "sunset": 1783560317},
    "timezone": -18000, "id": 4699066, "name": "Houston", "cod": 200,
}


def _variant(**changes):
    body = json.loads(json.dumps(BASE))
    for path, value in changes.items():
        node = body
        keys = path.split("__")
        for k in keys[:-1]:
            node = node[k]
        if value is _DROP:
            node.pop(keys[-1])
        else:
            node[keys[-1]] = value
    return json.dumps(body)


_DROP = object()

RESPONSES = [
    (1, 200, json.dumps(BASE), None),
    (2, 200, _variant(visibility=_DROP), None),
    (3, 200, _variant(weather=[{"main": "Rain", "description": "light rain"}, {"main": "Mist", "description": "mist"}]), None),
    (4, 200, _variant(extra={"nested": [1, 2]}), None),
    (5, 200, _variant(timezone=0), None),
    (6, 200, _variant(timezone=20700), None),
    (7, 200, _variant(timezone=-12600), None),
    (8, 200, _variant(weather=[]), "missing_field"),
    (9, 200, _variant(main=_DROP), "missing_field"),
    (10, 200, json.dumps(BASE)[:40], "malformed"),
    (11, 200, _variant(main__temp="304.2"), "malformed"),
    (12, 200, _variant(main__pressure=None), "missing_field"),
    (13, 200, _variant(name=None), "missing_field"),
    (14, 500, json.dumps(BASE), "http_status"),
    (15, None, None, "http_status"),
    (16, 200, None, "malformed"),
    (17, 200, "<html>busy</html>", "malformed"),
    (18, 200, "[1, 2]", "malformed"),
    (19, 200, _variant(visibility=9999.5), "malformed"),
    (20, 200, "{}", "missing_field"),
    (21, 200, json.dumps(BASE) + " and more", "malformed"),
    (22, 200, json.dumps(BASE) * 2, "malformed"),
    (23, 200, json.dumps(BASE).replace('"', "'"), "malformed"),
    (24, 200, _variant(main__temp="NaN"), "malformed"),
    (25, 200, _variant(name=5), "malformed"),
    (26, 200, _variant(name={"en": "Houston"}), "malformed"),
    (27, 200, _variant(sys__country=True), "malformed"),
    (28, 200, json.dumps(BASE) + ',"x":1', "malformed"),
    (29, 200, json.dumps(BASE) + ',"it":' + json.dumps(BASE), "malformed"),
    (30, 200, _variant(weather=[*BASE["weather"], "sunny", 3]), None),
    (31, 200, _variant(weather=["sunny"]), "malformed"),
    (32, 200, _variant(weather=[{"main": 1, "description": "x"}]), "malformed"),
    (33, 200, _variant(weather=[{"main": "Clouds"}]), "missing_field"),
    (34, 200, _variant(weather=[None]), "missing_field"),
    (35, 200, json.dumps(BASE)[:-1] + ', "name": "Austin"}', None),
    (1, 200, json.dumps(BASE), None),  # an exact copy of the first row
]


@pytest.fixture()
def responses(spark):
    at = dt.datetime(2026, 7, 9, 0, 45, 35, tzinfo=dt.timezone.utc)
    rows = [(rid, 4699066, at, at, status, 1, body) for rid, status, body, _ in RESPONSES]
    return spark.createDataFrame(rows, "response_id long, location_id long, requested_at timestamp, "
                                       "received_at timestamp, status int, attempts int, body string")


def test_every_row_is_either_an_observation_or_a_reject(responses):
    flat = weather.weather_snapshot(responses).collect()
    rejects = {r["response_id"]: r["reject_reason"] for r in weather.weather_rejects(responses).collect()}
    assert rejects == {rid: reason for rid, _, _, reason in RESPONSES if reason}
    assert sorted(r["response_id"] for r in flat) == sorted(rid for rid, _, _, reason in RESPONSES if not reason)


def test_flat_values(responses):
    rows = {r["response_id"]: r for r in weather.weather_snapshot(responses).collect()}
    d = rows[1]
    assert (d["city"], d["country"], d["weather"], d["description"]) == ("Houston", "US", "Clouds", "overcast clouds")
    assert (d["temperature_f"], d["feels_like_f"], d["min_temp_f"], d["max_temp_f"]) == (87.89, 100.49, 87.06, 89.2)
    assert (d["pressure"], d["humidity"], d["wind_speed"], d["cloudiness"], d["visibility"]) == (1015, 73, 2.24, 99, 10000)
    assert (d["recorded_at"], d["sunrise"], d["sunset"]) == (
        "2026-07-08 19:37:44-05:00", "2026-07-08 06:27:23-05:00", "2026-07-08 20:25:17-05:00")
    assert d["run_stamp"] == "20260709_004535"
    assert rows[2]["visibility"] is None
    assert rows[3]["weather"] == "Rain"
    assert rows[5]["recorded_at"] == "2026-07-09 00:37:44+00:00"
    assert rows[6]["recorded_at"] == "2026-07-09 06:22:44+05:45"
    assert rows[7]["recorded_at"] == "2026-07-08 21:07:44-03:30"


def test_archive_keeps_raw_bodies_and_replays_replace(spark, responses, scratch):
    run_ts = "2026-07-09 00:45:35+00:00"
    for _ in range(2):
        weather.weather_archive_job(responses, f"{scratch}/snap", f"{scratch}/archive", run_ts, "r1")
    docs = spark.read.parquet(f"{scratch}/archive").collect()
    assert len(docs) == 10
    assert any('"extra": {"nested": [1, 2]}' in d["body"] for d in docs)
    weather.weather_archive_job(responses, f"{scratch}/snap", f"{scratch}/archive", run_ts, "r2")
    assert spark.read.parquet(f"{scratch}/archive").count() == 20
    assert os.listdir(f"{scratch}/snap") and all(
        p.startswith("run_stamp=") or p.startswith("_") or p.startswith(".") for p in os.listdir(f"{scratch}/snap"))


def test_snapshot_folders_keep_earlier_runs(spark, responses, scratch):
    weather.snapshot_job(responses, f"{scratch}/snap", f"{scratch}/q")
    later = responses.withColumn("requested_at", responses.requested_at + __import__("pyspark.sql.functions", fromlist=["expr"]).expr("INTERVAL 5 MINUTES"))
    weather.snapshot_job(later, f"{scratch}/snap", f"{scratch}/q")
    weather.snapshot_job(later, f"{scratch}/snap", f"{scratch}/q")
    stamps = sorted(p for p in __import__("os").listdir(f"{scratch}/snap") if p.startswith("run_stamp="))
    assert stamps == ["run_stamp=20260709_004535", "run_stamp=20260709_005035"]
    assert weather.read_snapshots(spark, f"{scratch}/snap").count() == 20


def _paths(node, prefix=""):
    if isinstance(node, dict):
        for k, v in node.items():
            p = f"{prefix}.{k}" if prefix else k
            yield p
            yield from _paths(v, p)
    elif isinstance(node, list):
        for v in node:
            yield from _paths(v, prefix + "[]")


def test_unknown_fields_match_a_json_walk(responses):
    from stratus.schemas import KNOWN_PAYLOAD_PATHS
    want = {}
    for rid, status, body, _ in dict((r[0], r) for r in RESPONSES).values():
        try:
            doc = json.loads(body) if status == 200 and body else None
        except ValueError:
            doc = None
        if isinstance(doc, dict):
            for p in set(_paths(doc)) - set(KNOWN_PAYLOAD_PATHS):
                want[p] = want.get(p, 0) + 1
    got = {r["field_path"]: r["bodies"] for r in weather.unknown_fields_inventory(responses).collect()}
    assert got == want and got["extra.nested"] == 1


def test_field_paths_count_repeated_keys_and_any_depth():
    deep = '{"a":' * 80 + "1" + "}" * 80
    assert len(weather.json_field_paths(deep)) == 80
    assert weather.json_field_paths('{"a": 1, "a": [{"b": 2}], "c": []}') == ["a", "a[].b", "c"]
    assert weather.json_field_paths('[{"a": 1}]') == weather.json_field_paths('{"a": NaN}') == weather.json_field_paths(None) == []


def test_compacting_an_archive_twice_keeps_the_counts(spark):
    at = dt.datetime(2026, 1, 1)
    docs = spark.createDataFrame([(i, i, at + dt.timedelta(hours=i), "{}") for i in range(3)],
                                 "response_id long, location_id long, received_at timestamp, body string")
    once = weather.compact_documents(docs)
    assert once.collect() == weather.compact_documents(once).collect() == [("{}", 0, 3, at)]


def test_a_delay_just_over_the_limit_is_late(spark):
    at = dt.datetime(2026, 1, 1)
    rows = [(1, 1, 200, at, at + dt.timedelta(seconds=3600), 1, ""), (2, 1, 200, at, at + dt.timedelta(seconds=3600.5), 1, "")]
    df = spark.createDataFrame(rows, "response_id long, location_id long, status int, requested_at timestamp, "
                                     "received_at timestamp, attempts int, body string")
    assert [r.response_id for r in weather.late_arrivals(df).collect()] == [2]


def test_required_fields_can_be_chosen(responses):
    valid, rejected = observations.split_invalid(responses, required=["dt", "visibility"])
    assert {9, 12, 13} <= {r.response_id for r in valid.collect()}
    reasons = {r.response_id: r.reject_reason for r in rejected.collect()}
    assert (reasons[2], reasons[11]) == ("missing_field", "malformed")


def test_archived_documents_keep_repeated_members(spark, responses, scratch):
    twice = responses.filter("response_id = 35").withColumn("body", F.regexp_replace("body", '"deg": 170', '"gust": 1, "gust": 7.5'))
    weather_checks.document_archive(twice, scratch)
    got = spark.read.parquet(scratch).select(weather_checks._number("document", "$.wind.gust").alias("gust")).collect()
    assert [r.gust for r in got] == [7.5]


def test_field_paths_at_any_depth():
    assert weather.json_field_paths('{"a":' * 300 + "1" + "}" * 300)[-1] == ".".join("a" * 300)
    assert weather.json_field_paths('{"a":' + "[" * 20_000 + '{"b":1}' + "]" * 20_000 + "}") == ["a", "a" + "[]" * 20_000 + ".b"]
    assert weather.json_field_paths("[" * 20_000) == []


def test_no_missed_runs_before_the_schedule_starts(spark, responses):
    places = spark.createDataFrame([(4699066, "Houston,US", True)], "location_id long, query string, enabled boolean")
    assert weather_checks.missed_runs(places, responses, start="2027-01-01 00:00:00+00:00").count() == 0


def test_new_snapshots_start_no_process_per_folder(spark, responses, scratch):
    """Spark's writer leaves a checksum file in every folder; folders made by the tasks have only the rows."""
    later = responses.withColumn("requested_at", F.expr("requested_at + make_interval(0, 0, 0, 0, 0, 0, response_id % 7)"))
    weather.snapshot_job(later, f"file:{scratch}/snap", f"file:{scratch}/q")
    for kind in ("snap", "q"):
        files = [f for _, _, names in os.walk(f"{scratch}/{kind}") for f in names]
        assert files and all(f.startswith("part-") for f in files)
    assert weather.read_snapshots(spark, f"{scratch}/snap").count() == 10
    rejected = spark.read.parquet(f"{scratch}/q")
    assert rejected.count() == responses.count() - 10 and rejected.filter("reject_reason IS NULL").count() == 0
    weather.snapshot_job(later, f"file:{scratch}/snap", f"file:{scratch}/q")
    assert weather.read_snapshots(spark, f"{scratch}/snap").count() == 10
