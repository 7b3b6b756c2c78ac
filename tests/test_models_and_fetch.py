"""Model jobs against brute-force or held-out checks, and the fetch with a fake transport."""

import datetime as dt
import json

import numpy as np

from stratus.plans import models
from stratus.sources.http import http_json_fetch


def _responses(spark, n_locations=4, n_obs=30):
    # Made-up payloads: a steady warming trend per location plus repeated fetches.
    rows, rid = [], 0
    base = 1767225600
    for loc in range(n_locations):
        for i in range(n_obs):
            dt_s = base + i * 600
            temp = 280.0 + loc + i * 0.05
            body = {"name": f"p{loc}", "timezone": 3600, "dt": dt_s, "visibility": None if i % 4 == 0 else 8000 + i * 10,
                    "sys": {"country": "XX", "sunrise": base, "sunset": base + 30000},
                    "weather": [{"main": "Clouds" if i % 2 else "Clear", "description": "x"}],
                    "main": {"temp": temp, "feels_like": temp, "temp_min": temp, "temp_max": temp,
                             "pressure": 1000 + i, "humidity": 50 + i % 10},
                    "wind": {"speed": 1.5}, "clouds": {"all": (i * 7) % 100}}
            for _ in range(1 + i % 2):
                rid += 1
                at = dt.datetime.fromtimestamp(dt_s + 30, dt.timezone.utc)
                rows.append((rid, loc, at, at, 200, 1, json.dumps(body)))
    return spark.createDataFrame(rows, "response_id long, location_id long, requested_at timestamp, "
                                       "received_at timestamp, status int, attempts int, body string")


def test_forecast_matches_least_squares(spark):
    got = {r["location_id"]: r for r in models.temperature_forecast(_responses(spark)).collect()}
    for loc, row in got.items():
        xs = np.array([i * 600 for i in range(30) if i * 600 >= 29 * 600 - 6 * 3600], dtype=float)
        ys = np.array([round((280.0 + loc + (x / 600) * 0.05 - 273.15) * 9 / 5 + 32, 2) for x in xs])
        slope, intercept = np.polyfit(xs - xs.max(), ys, 1)
        assert row["method"] == "trend"
        assert abs(row["forecast_temp_f"] - round(intercept + slope * 3600, 2)) <= 0.011


def test_imputation_fills_every_gap_and_beats_the_overall_median(spark):
    out = models.visibility_imputation(_responses(spark)).collect()
    assert all(r["visibility_filled"] is not None for r in out)
    filled = [r for r in out if r["visibility"] is None]
    assert filled and all(r["method"] == "neighbours" for r in filled)
    truth = {(r["location_id"], r["observed_at"]): 8000 + ((r["observed_at"].timestamp() - 1767225600) // 600) * 10
             for r in filled}
    err = np.mean([abs(r["visibility_filled"] - truth[(r["location_id"], r["observed_at"])]) for r in filled])
    known = [r["visibility"] for r in out if r["visibility"] is not None]
    base = np.mean([abs(np.median(known) - t) for t in truth.values()])
    assert err < base


def test_classifier_and_clusters_cover_their_inputs(spark):
    preds, _ = models.condition_classifier(_responses(spark, n_locations=6, n_obs=40), num_trees=5)
    rows = preds.collect()
    assert rows and all(r["predicted_condition"] in ("Clouds", "Clear") for r in rows)
    locations = spark.createDataFrame([(i, f"p{i}", "XX") for i in range(6)], "location_id long, city string, country string")
    clusters = models.location_climate_clusters(_responses(spark, n_locations=6), locations, k=2).collect()
    assert sorted(r["location_id"] for r in clusters) == list(range(6))


def test_fetch_retries_transient_failures_only(spark):
    locations = spark.createDataFrame(
        [(i, f"City{i},XX", i != 5) for i in range(8)], "location_id long, query string, enabled boolean")

    def factory():
        calls = {}

        def send(row):
            n = calls[row["location_id"]] = calls.get(row["location_id"], 0) + 1
            loc = row["location_id"]
            if loc == 1:
                return (503, "busy") if n == 1 else (200, "{}")
            if loc == 2:
                return None, None  # never answers
            if loc == 3:
                return 404, "{}"
            return 200, "{}"
        return send

    got = {r["location_id"]: (r["status"], r["attempts"]) for r in
           http_json_fetch(locations, factory, retries=2, partitions=3).collect()}
    assert 5 not in got
    assert got[1] == (200, 2) and got[2] == (None, 3) and got[3] == (404, 1) and got[0] == (200, 1)


def test_fetch_landing_replay_replaces_the_run(spark, scratch):
    from stratus.sources.http import fetch_and_land
    locations = spark.createDataFrame([(i, f"City{i},XX", True) for i in range(5)],
                                      "location_id long, query string, enabled boolean")

    def factory():
        return lambda row: (200, "{}")

    for _ in range(2):
        landed = fetch_and_land(locations, factory, f"{scratch}/landing", "r1", partitions=2)
    fetch_and_land(locations, factory, f"{scratch}/landing", "r2", partitions=2)
    assert landed.count() == 5
    assert spark.read.parquet(f"{scratch}/landing").count() == 10


def test_classifier_beats_the_most_common_condition(spark, data_root):
    predictions = models.run_condition_classifier(spark, f"{data_root}/sf0.01").cache()
    n = predictions.count()
    right = predictions.filter("condition = predicted_condition").count() / n
    most_common = predictions.groupBy("condition").count().agg({"count": "max"}).first()[0] / n
    assert right > most_common + 0.15
