"""Keyed merges, partition-replacing writes and the shape of the physical plans."""

import datetime as dt

from pyspark.sql import functions as F

from stratus.plans import orders, sales, weather
from stratus.sinks import partitioned_overwrite
from stratus.sinks.keyed import committed_versions, merge_keyed


def test_keyed_merge_is_idempotent_per_version(spark, scratch):
    path = f"{scratch}/t"
    aggs = [F.sum("v").alias("v")]
    b1 = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "k string, v double")
    b2 = spark.createDataFrame([("b", 3.0), ("c", 4.0)], "k string, v double")
    merge_keyed(spark, path, b1, ["k"], aggs, 0)
    merge_keyed(spark, path, b2, ["k"], aggs, 1)
    again = merge_keyed(spark, path, b2, ["k"], aggs, 1)  # the same batch replayed
    assert dict(again.collect()) == {"a": 1.0, "b": 5.0, "c": 4.0}
    assert committed_versions(spark, path) == [0, 1]


def test_partition_overwrite_replaces_only_written_partitions(spark, scratch):
    path = f"{scratch}/p"
    partitioned_overwrite(spark.createDataFrame([(1, "d1"), (2, "d2")], "x int, d string"), path, "d")
    partitioned_overwrite(spark.createDataFrame([(3, "d2")], "x int, d string"), path, "d")
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(1, "d1"), (3, "d2")]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_region_revenue_has_one_shuffle_and_pushes_filters(spark, data_root):
    df = sales.region_revenue(spark.read.parquet(f"{data_root}/sf0.001/sale_records.parquet"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Exchange") <= 1 and "HashAggregate" in plan
    assert "PushedFilters: [IsNotNull(customer_name), IsNotNull(region), IsNotNull(sale_date), IsNotNull(total_amount)]" in plan
    assert "ReadSchema: struct<customer_name:string,region:string,sale_date:string,total_amount:string>" in plan


def test_report_and_snapshot_need_no_shuffle_and_parse_once(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.001/order_lines.parquet")
    assert "Exchange" not in orders.sales_report(lines)._jdf.queryExecution().sparkPlan().toString()
    responses = spark.read.parquet(f"{data_root}/sf0.001/weather_responses.parquet")
    plan = weather.weather_snapshot(responses)._jdf.queryExecution().sparkPlan().toString()
    assert "Exchange" not in plan and plan.count("from_json") == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_catchup_without_catchup_keeps_the_current_slice(spark):
    ts = [dt.datetime(2026, 1, d, tzinfo=dt.timezone.utc) for d in range(1, 13)]
    df = spark.createDataFrame([(t,) for t in ts], "requested_at timestamp")
    start, now = "2026-01-01 00:00:00+00:00", "2026-01-10 12:00:00+00:00"
    every = weather.catchup_slices(df, start, now, 86400, catchup=True)
    assert every.count() == 10
    current = weather.catchup_slices(df, start, now, 86400, catchup=False).collect()
    assert [r["requested_at"].astimezone(dt.timezone.utc).day for r in current] == [10]
