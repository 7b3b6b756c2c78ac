"""Fetches on a schedule: every location once per run, across restarts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stratus.sources.http import FETCH_SCHEMA, Transport, http_json_fetch, is_json_answer
from stratus.streaming.common import start

RUN_FETCH_SCHEMA = T.StructType([T.StructField("run_at", T.TimestampType()), *FETCH_SCHEMA.fields])


def _by_bucket(locations: DataFrame, buckets: int) -> DataFrame:
    """Enabled locations with the bucket of work that each belongs to."""
    return locations.filter("enabled").withColumn("bucket", F.pmod(F.xxhash64("location_id"), F.lit(buckets)).cast("int"))


def fetch_runs_stream(runs: DataFrame, buckets: int, locations: DataFrame, transport_factory: Callable[[], Transport],
                      landing_path: str, checkpoint: str, prepare: Callable[[DataFrame], DataFrame] | None = None,
                      request_cols=("location_id", "query"), retries: int = 2, done=is_json_answer,
                      every: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Fetch every enabled location in every run of the stream ``runs`` and append the answers.

    ``runs`` comes from :func:`stratus.sources.schedule.scheduled_runs`; each of its ``buckets``
    stands for a share of the locations.  ``prepare`` may add columns to the requests (``run_at``
    and the locations' columns) that the transport needs, named in ``request_cols``.  A batch
    that is repeated after a failure asks only for what has not landed yet; answers are appended
    by Spark's own commit, all of a batch or none.
    """
    spark = runs.sparkSession
    spark.createDataFrame([], RUN_FETCH_SCHEMA).write.mode("append").parquet(landing_path)
    placed = _by_bucket(locations, buckets)

    def land(batch: DataFrame, batch_id: int) -> None:
        first, last = batch.agg(F.min("run_at"), F.max("run_at")).first()
        landed = read_fetches(spark, landing_path).filter(F.col("run_at").between(first, last)).select("run_at", "location_id")
        due = batch.join(placed, "bucket").join(landed, ["run_at", "location_id"], "left_anti")
        http_json_fetch(due if prepare is None else prepare(due), transport_factory, retries, done=done,
                        request_cols=request_cols, keep_cols=("run_at",)).write.mode("append").parquet(landing_path)

    return start(runs.writeStream.foreachBatch(land), checkpoint, every, available_now)


def read_fetches(spark: SparkSession, landing_path: str) -> DataFrame:
    """All landed answers."""
    return spark.read.schema(RUN_FETCH_SCHEMA).parquet(landing_path)


def missed_fetches(runs: DataFrame, buckets: int, locations: DataFrame, responses: DataFrame, lateness: str = "4 days",
                   period_seconds: int = 300) -> DataFrame:
    """Stream of ``location_id``, ``query`` and ``run_at`` of every scheduled fetch that was never made.

    The stream ``runs`` says what is due and ``responses`` what was fetched, whatever came back.  A
    run is reported once responses requested ``lateness`` after it have arrived, so one that is
    merely late is not.  Only runs and responses younger than that are kept in state.  Reports come
    with the batch after the one that moved the time on, so let the query run on a processing-time trigger.
    """
    due = runs.withWatermark("run_at", "0 seconds").join(_by_bucket(locations, buckets), "bucket").select("location_id", "query", "run_at")
    period = F.timestamp_seconds(F.floor(F.unix_seconds("requested_at") / period_seconds) * period_seconds)
    made = responses.select(F.col("location_id").alias("fetched"), period.alias("fetched_at")).withWatermark("fetched_at", lateness)
    return due.join(made, (F.col("location_id") == F.col("fetched")) & (F.col("run_at") == F.col("fetched_at")), "left_outer") \
        .filter("fetched IS NULL").select("location_id", "query", "run_at")
