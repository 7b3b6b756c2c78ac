"""Exact sums and reports from daily summaries against plain Python.  Values are made up."""

import math
import random
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from stratus.operators.exact import exact_sum
from stratus.plans import summaries
from stratus.plans.sales import unique_dated_sales


def test_exact_sums_equal_fsum_for_any_partitioning(spark):
    rng = random.Random(2)
    groups = {
        "near": [rng.uniform(-100, 100) for _ in range(3000)],
        "wide": [rng.choice([-1, 1]) * rng.random() * 2.0 ** rng.randint(-1070, 1000) for _ in range(500)],
        "lost": [1e300, 1.0, -1e300], "tiny": [5e-324] * 3, "powers": [2.0 ** k for k in range(-1074, 1000, 7)],
        "cents": [0.1] * 10, "zero": [0.0, -0.0, None], "edge": [math.nextafter(2.0 ** k, 0) for k in range(-40, 40)],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    rng.shuffle(rows)
    df = spark.createDataFrame([*rows, ("null", None)], "key string, value double")
    want = {key: math.fsum(v for v in values if v is not None) for key, values in groups.items()}
    for parts in (1, 7):
        assert dict(exact_sum(df.repartition(parts), "key", "value", "total").collect()) == want


def test_period_report_from_summaries(spark, data_root):
    sales = spark.read.parquet(f"{data_root}/sf0.001/sale_records.parquet")
    by_day = defaultdict(list)
    for r in unique_dated_sales(sales).select("region", "sale_date", F.upper("customer_name").alias("name"), "amount").collect():
        by_day[r.region, r.sale_date].append(r)
    got = summaries.run_region_period_report(spark, f"{data_root}/sf0.001").collect()
    assert {(r.region, r.until) for r in got} == set(by_day) and len(got) == len(by_day)
    for r in got:
        lines = [line for back in range(28) for line in by_day.get((r.region, r.until - timedelta(days=back)), [])]
        amounts = sorted(line.amount for line in lines if line.amount is not None)
        assert r.n == len(amounts)
        assert r.revenue == (math.fsum(amounts) if amounts else None)
        customers = len({line.name for line in lines})
        assert r.approx_customers == pytest.approx(customers, rel=0.05, abs=2)
        if amounts:
            ranks = [i + 1 for i, amount in enumerate(amounts) if amount == r.approx_median]
            assert min(abs(rank - math.ceil(r.n / 2)) for rank in ranks) <= max(1, 0.02 * r.n)
        else:
            assert r.approx_median is None
