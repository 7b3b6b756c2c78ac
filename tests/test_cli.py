"""The command-line entry point lists jobs and runs one into an output folder."""

import os

from stratus.__main__ import available_jobs, main


def test_jobs_are_listed():
    jobs = available_jobs()
    assert {"region_daily_revenue", "weather_snapshot", "temperature_forecast", "parse_amount"} <= set(jobs)
    assert all(callable(f) for f in jobs.values())


def test_runs_a_job(spark, data_root, scratch):
    out = os.path.join(scratch, "out")
    assert main(["region_daily_revenue", "--tables", os.path.join(data_root, "sf0.001"),
                 "--out", out, "--format", "csv"]) == 0
    written = spark.read.option("header", True).csv(out)
    assert written.columns == ["region", "sale_date", "revenue", "lines"] and written.count() > 0
