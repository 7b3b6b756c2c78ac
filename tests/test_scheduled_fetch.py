"""Scheduled runs, fetches across restarts, and the all-or-none document writer.  Places and answers are made up."""

import datetime as dt
import os
import random
import time

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from stratus.plans import weather_checks
from stratus.sinks.documents import FolderStore, store_documents
from stratus.sources.schedule import scheduled_runs
from stratus.streaming.fetching import fetch_runs_stream, missed_fetches, read_fetches

START = "2026-01-01T00:00:00+00:00"


def test_runs_are_handed_out_once_per_bucket(spark):
    runs = scheduled_runs(spark, START, "2026-01-01T00:14:59+00:00", buckets=2)
    assert sorted((int(r.s) % 3600, r.bucket) for r in runs.select(F.unix_seconds("run_at").alias("s"), "bucket").collect()) == [
        (0, 0), (0, 1), (300, 0), (300, 1), (600, 0), (600, 1)]
    assert scheduled_runs(spark, START, "2025-12-31T00:00:00+00:00").count() == 0


def flaky_transport():
    tries = {}

    def send(request):
        place = request["location_id"]
        tries[place] = tries.get(place, 0) + 1
        if place == 1:
            return None, None
        return (503, "busy") if place % 3 == 0 and tries[place] < 3 else (200, '{"n": %d}' % place)

    return send


def test_every_place_is_fetched_once_per_run_across_restarts(spark, scratch):
    places = spark.createDataFrame([(i, f"P{i},XX", i != 4) for i in range(10)], "location_id long, query string, enabled boolean")

    def run(until, checkpoint="ckpt"):
        fetch_runs_stream(scheduled_runs(spark, START, until, buckets=3, stream=True), 3, places, flaky_transport,
                          f"{scratch}/landed", f"{scratch}/{checkpoint}", available_now=True).awaitTermination()
        return [tuple(r) for r in read_fetches(spark, f"{scratch}/landed").select(
            F.date_format(F.to_utc_timestamp("run_at", "America/New_York"), "HH:mm"), "location_id", "status", "attempts").collect()]

    expected = {i: (None, 3) if i == 1 else (200, 3 if i % 3 == 0 else 1) for i in range(10) if i != 4}
    first = run("2026-01-01T00:05:00+00:00")
    assert sorted(first, key=str) == sorted(((t, i, *e) for t in ("00:00", "00:05") for i, e in expected.items()), key=str)
    again = run("2026-01-01T00:15:00+00:00")
    assert len(again) == 4 * 9 and len({r[:2] for r in again}) == 36
    # A lost checkpoint hands all runs out again, but what has landed is not asked for.
    assert sorted(run("2026-01-01T00:15:00+00:00", "new"), key=str) == sorted(again, key=str)


def test_missed_fetches_are_reported_live(spark, scratch):
    begin = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    places = spark.createDataFrame([(i, f"P{i},XX", i != 4) for i in range(6)], "location_id long, query string, enabled boolean")
    rng = random.Random(3)
    made = [(i, begin + dt.timedelta(minutes=5 * run, seconds=rng.randrange(299))) for run in range(60) for i in range(6) if rng.random() < 0.8]
    late, made = made[10:20], made[:10] + made[20:]  # these arrive with the second slice
    slices = [[m for m in made if m[1] < begin + dt.timedelta(hours=2)], late + [m for m in made if m[1] >= begin + dt.timedelta(hours=2)]]
    schema = "location_id long, requested_at timestamp"
    for part, until in zip(slices, ("02:00", "04:55"), strict=True):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        runs = scheduled_runs(spark, START, f"2026-01-01T{until}:00+00:00", buckets=2, stream=True)
        responses = spark.readStream.schema(schema).parquet(f"{scratch}/landing")
        query = missed_fetches(runs, 2, places, responses, lateness="2 hours").writeStream.format("parquet") \
            .option("checkpointLocation", f"{scratch}/ckpt").start(f"{scratch}/missed")
        query.processAllAvailable()
        while query.status["isTriggerActive"] or query.lastProgress.numInputRows:  # the last batch only moves the watermark on
            time.sleep(0.2)
        query.stop()
    got = [(r.location_id, r.s // 300) for r in spark.read.parquet(f"{scratch}/missed").select("location_id", F.unix_seconds("run_at").alias("s")).collect()]
    first = int(begin.timestamp()) // 300
    responses = spark.createDataFrame(made + late, schema)
    spans = weather_checks.missed_runs(places, responses).select("location_id", "runs", F.unix_seconds("missed_from").alias("s")).collect()
    want = {(r.location_id, r.s // 300 + k) for r in spans for k in range(r.runs)}
    last = max(m[1] for m in made).timestamp() // 300 - 24  # two hours before the latest fetch
    assert len(got) == len(set(got)) and set(got) == {(i, run) for i, run in want if run <= last} and len(got) > 20 and min(r for _, r in got) >= first


def test_documents_are_stored_all_or_none(spark, scratch):
    folder = f"file://{scratch}/docs"
    rows = spark.range(20).repartition(4).withColumn("note", F.lit(None).cast("string"))
    store_documents(rows, lambda: FolderStore(folder))
    read = lambda: spark.read.json(f"{scratch}/docs/*.json")
    assert read().count() == 20 and read().columns == ["id", "note"]

    class Failing(FolderStore):
        def stage(self, part, documents):
            def until_broken():
                for n, document in enumerate(documents):
                    if TaskContext.get().partitionId() == 2 and n == 2:
                        raise OSError("store is gone")
                    yield document
            super().stage(part, until_broken())

    with pytest.raises(Exception, match="store is gone"):
        store_documents(rows, lambda: Failing(folder))
    assert read().count() == 20 and not [f for f in os.listdir(f"{scratch}/docs") if f.startswith("_")]
    store_documents(spark.createDataFrame([('{"id": 99}',)], "body string"), lambda: FolderStore(folder))
    assert read().count() == 21
