"""Approximate jobs against brute-force exact answers: quantile ranks and distinct counts."""

import math
import os

import pytest

from stratus.plans import orders, sales, weather
from tests.compare import duck

QUANTILE_CASES = {
    "sale_amount_quantiles": (
        sales.run_sale_amount_quantiles, "region",
        {"p50": 0.5, "p90": 0.9, "p99": 0.99},
        r"""SELECT region AS g, v FROM (
              SELECT region, CASE WHEN regexp_full_match(regexp_replace(total_amount, '^\s+|\s+$', '', 'g'),
                     '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?')
                THEN CAST(regexp_replace(regexp_replace(total_amount, '^\s+|\s+$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END AS v
              FROM sale_records WHERE customer_name IS NOT NULL AND region IS NOT NULL
                AND sale_date IS NOT NULL AND total_amount IS NOT NULL) WHERE v IS NOT NULL"""),
    "fetch_latency_quantiles": (
        weather.run_fetch_latency_quantiles, "status",
        {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99},
        """SELECT status AS g, (epoch_us(received_at) - epoch_us(requested_at)) // 1000 AS v
           FROM (SELECT DISTINCT ON (response_id) * FROM weather_responses)"""),
    "order_value_quantiles": (
        orders.run_order_value_quantiles, "order_date",
        {"p50": 0.5, "p95": 0.95},
        """SELECT CAST(timezone('UTC', ordered_at) AS DATE) AS g,
                  CAST(printf('%.2f', t * (1.0 - CASE WHEN t > 100 THEN 0.1 ELSE 0.0 END)) AS DOUBLE) AS v
           FROM (SELECT *, price * quantity AS t FROM (SELECT DISTINCT ON (order_id, line_no) * FROM order_lines))
           WHERE t IS NOT NULL"""),
}


def _tables(data_root, dataset):
    path = os.path.join(data_root, dataset)
    if not os.path.isdir(path):
        pytest.skip(f"no {dataset} tables")
    return path


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUANTILE_CASES))
def test_quantiles_within_rank_bound(spark, data_root, name, dataset):
    tables = _tables(data_root, dataset)
    job, key, qs, sql = QUANTILE_CASES[name]
    values = {}
    for g, v in duck(tables).sql(sql).fetchall():
        values.setdefault(g, []).append(v)
    rows = job(spark, tables).collect()
    assert len(rows) == len(values)
    for row in rows:
        vs = sorted(values[row[key]])
        n = len(vs)
        assert row["n"] == n
        for col, q in qs.items():
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == row[col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n, (row[key], col)


def test_approx_distinct_customers_within_five_percent(spark, data_root):
    tables = _tables(data_root, "sf0.01")
    exact = {r["region"]: r["customers"] for r in sales.run_distinct_customers_per_region(spark, tables).collect()}
    approx = {r["region"]: r["approx_customers"]
              for r in sales.run_approx_distinct_customers_per_region(spark, tables).collect()}
    assert approx.keys() == exact.keys()
    for region, n in exact.items():
        assert abs(approx[region] - n) <= max(2, 0.05 * n), region


def test_approx_temperature_quantiles_within_rank_bound(spark, data_root):
    tables = _tables(data_root, "sf0.01")
    obs = {}
    for r in weather.run_observation_dedup(spark, tables).collect():
        obs.setdefault(r["location_id"], []).append(r["temperature_f"])
    for row in weather.run_approx_temperature_quantiles(spark, tables).collect():
        vs = sorted(obs[row["location_id"]])
        n = len(vs)
        assert row["n"] == n
        for col, q in (("p50_f", 0.5), ("p90_f", 0.9)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == row[col]]
            assert min(abs(r - math.ceil(q * n)) for r in ranks) <= 0.01 * n


def test_forecast_repeats_a_steady_weekly_pattern(spark):
    import datetime as dt
    rows = []
    start = dt.date(2026, 1, 5)  # a Monday
    for d in range(56):
        day = start + dt.timedelta(days=d)
        amount = 100.0 + 10 * day.weekday()
        rows.append((f"f{d}", 1, "c", "west", day.isoformat(), f"{amount}", None))
    df = spark.createDataFrame(rows, "file_name string, line_no int, customer_name string, region string, "
                                     "sale_date string, total_amount string, landed_at timestamp")
    got = {r["forecast_date"]: r["forecast_revenue"] for r in sales.region_revenue_forecast(df).collect()}
    assert len(got) == 7
    for day, value in got.items():
        assert abs(value - (100.0 + 10 * day.weekday())) < 1e-6
