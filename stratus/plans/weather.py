"""Weather jobs over fetched responses: snapshots, archives, rejects and observation analytics.

Input is the response table ``response_id, location_id, requested_at, received_at, status,
attempts, body`` (body: the provider's JSON text).  A fetch may be stored more than once (rows
equal in response_id are copies), and the provider often returns the same observation to
successive fetches, so analytics work on *observations*: distinct (location_id, dt) among usable
responses, each taking its values from the response with the greatest response_id.
"""

from __future__ import annotations

import json
import json.scanner
import sys
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus import schemas
from stratus.functions import (
    format_offset_time,
    local_date,
    run_stamp,
    to_fahrenheit,
)
from stratus.functions.temporal import ingest_time
from stratus.operators.aggregate import approx_quantiles
from stratus.operators.cleaning import dedup_by_key
from stratus.operators.observations import (
    REASON_COL,
    classify,
    distinct_observations,
    first_condition,
    flatten_observation,
    observation_columns,
    payload,
    split_invalid,
    valid_responses,
)
from stratus.operators.sequences import running_count, with_previous
from stratus.session import new_run_dir, reliable_checkpoint, session_setting
from stratus.sinks import partitioned_overwrite, raw_document_append, snapshot_csv
from stratus.sinks.documents import FolderStore, store_documents
from stratus.sinks.files import cluster_by, flat_document_append, folder_per_value
from stratus.sinks.keyed import version_path
from stratus.sources import read_csv, read_table

TABLE = "weather_responses"
LOCATIONS = "locations"


def load_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The response table."""
    return read_table(spark, tables_dir, TABLE)


def _obs_time(c: str = "dt") -> Column:
    """Epoch seconds as a UTC instant."""
    return F.timestamp_seconds(F.col(c))


def temperature_f() -> Column:
    return to_fahrenheit(payload("main.temp"))


# --- snapshot, archive, rejects ---------------------------------------------------------------

OBSERVATION_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("run_stamp", T.StringType()),
    T.StructField("city", T.StringType()), T.StructField("country", T.StringType()),
    T.StructField("weather", T.StringType()), T.StructField("description", T.StringType()),
    T.StructField("temperature_f", T.DoubleType()), T.StructField("feels_like_f", T.DoubleType()),
    T.StructField("min_temp_f", T.DoubleType()), T.StructField("max_temp_f", T.DoubleType()),
    T.StructField("pressure", T.LongType()), T.StructField("humidity", T.LongType()),
    T.StructField("wind_speed", T.DoubleType()), T.StructField("cloudiness", T.LongType()),
    T.StructField("visibility", T.LongType()), T.StructField("recorded_at", T.StringType()),
    T.StructField("sunrise", T.StringType()), T.StructField("sunset", T.StringType()),
])


def weather_snapshot(responses: DataFrame) -> DataFrame:
    """Flat observation rows (18 columns) for every usable response, copies included."""
    return flatten_observation(valid_responses(responses))


def weather_rejects(responses: DataFrame, keep_body: bool = False) -> DataFrame:
    """Every response that yields no observation, with the first reason that applies."""
    cols = ["response_id", "location_id", "requested_at", "status", REASON_COL]
    if keep_body:
        cols.append("body")
    return split_invalid(responses)[1].select(*cols)


def snapshot_job(responses: DataFrame, snapshot_path: str, quarantine_path: str) -> None:
    """Write CSV snapshots (header, one folder per run stamp) and the rejected responses.

    Both outputs come from one classification of the input; the classified rows are cached for
    the two writes so the bodies are parsed once.  Earlier run folders stay; a run written again
    replaces its own folder.
    """
    tagged = classify(responses).persist()
    try:
        valid = tagged.filter(F.col(REASON_COL).isNull())
        snapshot_csv(flatten_observation(valid), snapshot_path)
        rejected = tagged.filter(F.col(REASON_COL).isNotNull()).drop("payload")
        rejected = rejected.withColumn("run_stamp", run_stamp("requested_at"))
        folder_per_value(cluster_by(rejected, "run_stamp"), quarantine_path, "run_stamp")
    finally:
        tagged.unpersist()


def read_snapshots(spark: SparkSession, snapshot_path: str, *more: T.StructField) -> DataFrame:
    """Read the snapshot folders back as one frame (run_stamp from the folder name), with ``more`` columns after the usual ones."""
    schema = T.StructType([f for f in OBSERVATION_SCHEMA.fields if f.name != "run_stamp"]
                          + [*more, T.StructField("run_stamp", T.StringType())])
    # By default up to 10,000 tasks list the folders, which takes longer than the listing itself.
    with session_setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", str(4 * spark.sparkContext.defaultParallelism)):
        return read_csv(spark, snapshot_path, schema).select(*schemas.OBSERVATION_COLUMNS, *[f.name for f in more])


def run_weather_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "weather_snapshot")
    responses = load_responses(spark, tables_dir)
    snapshot_job(responses, f"{run}/snapshots", f"{run}/quarantine")
    return read_snapshots(spark, f"{run}/snapshots")


def run_weather_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write rejected responses (raw body kept) to a quarantine table and return them."""
    out = new_run_dir(spark, "weather_rejects")
    rejected = weather_rejects(load_responses(spark, tables_dir), keep_body=True)
    rejected.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).drop("body")


def weather_archive(responses: DataFrame, run_ts) -> DataFrame:
    """The snapshot rows plus ``created_at``, the run time given to the job."""
    return weather_snapshot(responses).withColumn("created_at", ingest_time(run_ts))


def weather_archive_job(responses: DataFrame, snapshot_path: str, archive_path: str, run_ts,
                        run_key: str) -> None:
    """Snapshot first, then the raw archive; a replay of the same run replaces both.

    The CSV snapshot (with ``created_at``) goes to ``snapshot_path/run_stamp=<stamp>/`` folders,
    replacing only the stamps this run writes; every usable raw body, unchanged and one document
    per row, goes to ``archive_path/run=<run_key>/``.  The parsed responses are cached so both
    writers share one parse.
    """
    valid = valid_responses(responses).persist()
    try:
        flat = flatten_observation(valid).withColumn("created_at", ingest_time(run_ts))
        snapshot_csv(flat, snapshot_path)
        docs = valid.select("response_id", "location_id", "received_at", "body",
                            ingest_time(run_ts).alias("archived_at"), F.lit(run_key).alias("run"))
        raw_document_append(docs, archive_path, run_col="run")
    finally:
        valid.unpersist()


def run_weather_archive(spark: SparkSession, tables_dir: str, run_ts: str = "2026-04-01 00:00:00+00:00") -> DataFrame:
    run = new_run_dir(spark, "weather_archive")
    key = datetime.fromisoformat(run_ts).astimezone(timezone.utc).strftime("%Y%m%d_%H%M%S")
    responses = load_responses(spark, tables_dir)
    weather_archive_job(responses, f"{run}/snapshots", f"{run}/archive", run_ts, key)
    return read_snapshots(spark, f"{run}/snapshots", T.StructField("created_at", T.TimestampType()))


def run_flat_observation_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the flat observation records as JSON documents (null fields written out)."""
    out = new_run_dir(spark, "flat_observation_archive")
    flat_document_append(weather_snapshot(load_responses(spark, tables_dir)), out)
    return spark.read.schema(OBSERVATION_SCHEMA).json(out)


def run_document_store_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the flat observation records to a document store, all or none; the store here is a folder."""
    out = new_run_dir(spark, "document_store")
    store_documents(weather_snapshot(load_responses(spark, tables_dir)), lambda: FolderStore(out))
    return spark.read.schema(OBSERVATION_SCHEMA).json(out)


# --- observations ---------------------------------------------------------------------------

def _observations(responses: DataFrame, values: dict[str, Column],
                  extra_aggs: list[Column] | None = None, day_bucket: str | None = None) -> DataFrame:
    return distinct_observations(valid_responses(responses), values, extra_aggs, day_bucket)


DAY = "_day"
FETCH_BUCKET_SECONDS = 60


def observation_dedup(responses: DataFrame) -> DataFrame:
    """One row per observation with how often and when it was fetched."""
    obs = _observations(responses, {"temperature_f": temperature_f()}, [
        F.countDistinct("response_id").alias("responses"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at")])
    return obs.select("location_id", _obs_time().alias("observed_at"), "responses",
                      "first_requested_at", "last_requested_at", "temperature_f")


def run_observation_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return observation_dedup(load_responses(spark, tables_dir))


def daily_city_temperature(responses: DataFrame) -> DataFrame:
    """Min, max and mean temperature per location and local calendar day."""
    obs = _observations(responses, {"temperature_f": temperature_f(), "tz": payload("timezone")})
    return obs.groupBy("location_id", local_date("dt", "tz").alias("local_date")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.min("temperature_f").alias("min_temp_f"),
        F.max("temperature_f").alias("max_temp_f"),
        F.avg("temperature_f").alias("avg_temp_f"))


def run_daily_city_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_city_temperature(load_responses(spark, tables_dir))


def hourly_city_temperature(responses: DataFrame) -> DataFrame:
    """Mean temperature and humidity and peak wind per location and UTC hour."""
    obs = _observations(responses, {"temperature_f": temperature_f(),
                                    "humidity": payload("main.humidity"),
                                    "wind_speed": payload("wind.speed")})
    hour = F.timestamp_seconds(F.col("dt") - F.pmod(F.col("dt"), F.lit(3600)))
    return obs.groupBy("location_id", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg("temperature_f").alias("avg_temp_f"),
        F.avg("humidity").alias("avg_humidity"),
        F.max("wind_speed").alias("max_wind_speed"))


def run_hourly_city_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_city_temperature(load_responses(spark, tables_dir))


def day_length(responses: DataFrame) -> DataFrame:
    """Sunrise, sunset and daylight seconds per location and local day (latest observation)."""
    obs = _observations(responses, {"tz": payload("timezone"), "sunrise": payload("sys.sunrise"),
                                    "sunset": payload("sys.sunset")})
    day = obs.groupBy("location_id", local_date("dt", "tz").alias("local_date")).agg(
        F.max_by(F.struct("tz", "sunrise", "sunset"), "dt").alias("o"))
    return day.select("location_id", "local_date",
                      format_offset_time("o.sunrise", "o.tz").alias("sunrise_local"),
                      format_offset_time("o.sunset", "o.tz").alias("sunset_local"),
                      (F.col("o.sunset") - F.col("o.sunrise")).alias("day_length_s"))


def run_day_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return day_length(load_responses(spark, tables_dir))


def condition_frequency(responses: DataFrame) -> DataFrame:
    """Observations per (location, first condition) and their share of the location's total."""
    obs = _observations(responses, {"condition": first_condition("main")})
    counts = obs.groupBy("location_id", "condition").agg(F.count(F.lit(1)).alias("observations"))
    # The window runs over per-condition counts: a handful of rows per location.
    total = F.sum("observations").over(Window.partitionBy("location_id"))
    return counts.withColumn("share", F.col("observations") / total)


def run_condition_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return condition_frequency(load_responses(spark, tables_dir))


def temperature_change(responses: DataFrame) -> DataFrame:
    """Each observation's temperature change against the location's previous observation."""
    obs = _observations(responses, {"temperature_f": temperature_f()}, day_bucket=DAY)
    prev = with_previous(obs, "location_id", "dt", ["temperature_f"], bucket_col=DAY)
    return prev.select("location_id", _obs_time().alias("observed_at"), "temperature_f",
                       F.timestamp_seconds("prev_dt").alias("prev_observed_at"),
                       (F.col("temperature_f") - F.col("prev_temperature_f")).alias("delta_f"))


def run_temperature_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temperature_change(load_responses(spark, tables_dir))


def observation_gaps(responses: DataFrame, max_gap: int = 1800) -> DataFrame:
    """Consecutive observations of a location more than ``max_gap`` seconds apart."""
    obs = _observations(responses, {}, day_bucket=DAY)
    prev = with_previous(obs, "location_id", "dt", [], bucket_col=DAY)
    return prev.filter(F.col("dt") - F.col("prev_dt") > max_gap).select(
        "location_id", F.timestamp_seconds("prev_dt").alias("gap_start"),
        _obs_time().alias("gap_end"), (F.col("dt") - F.col("prev_dt")).alias("gap_s"))


def run_observation_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return observation_gaps(load_responses(spark, tables_dir))


def weather_episodes(responses: DataFrame, max_gap: int = 1800) -> DataFrame:
    """Maximal runs of one condition with no more than ``max_gap`` seconds between observations.

    Gaps-and-islands: a row starts an episode when its condition differs from the previous
    observation's or the gap is too long; a running count of starts numbers the episodes.
    """
    obs = _observations(responses, {"condition": first_condition("main")}, day_bucket=DAY)
    prev = with_previous(obs, "location_id", "dt", ["condition"], bucket_col=DAY)
    starts = prev.withColumn("_start", F.col("prev_dt").isNull()
                             | (F.col("condition") != F.col("prev_condition"))
                             | (F.col("dt") - F.col("prev_dt") > max_gap))
    # ``starts`` is windows over the observations with_previous already checkpointed: cheaper
    # to evaluate twice than to write out again.
    numbered = running_count(starts, "location_id", ["dt"], "_start", "_episode", "dt", bucket_col=DAY,
                             checkpoint_input=False)
    return numbered.groupBy("location_id", "_episode").agg(
        F.first("condition").alias("condition"),
        F.min("dt").alias("_first"), F.max("dt").alias("_last"),
        F.count(F.lit(1)).alias("observations")).select(
        "location_id", "condition", F.timestamp_seconds("_first").alias("episode_start"),
        F.timestamp_seconds("_last").alias("episode_end"), "observations")


def run_weather_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather_episodes(load_responses(spark, tables_dir))


def country_daily_summary(responses: DataFrame) -> DataFrame:
    """Per reported country and UTC day: observations, reporting locations, mean temperature."""
    obs = _observations(responses, {"country": payload("sys.country"), "temperature_f": temperature_f()})
    utc_day = F.date_from_unix_date(F.floor(F.col("dt") / F.lit(86400)).cast("int"))
    return obs.groupBy("country", utc_day.alias("utc_date")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.countDistinct("location_id").alias("locations"),
        F.avg("temperature_f").alias("avg_temp_f"))


def run_country_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_daily_summary(load_responses(spark, tables_dir))


def temperature_anomalies(responses: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Observations more than ``sigmas`` population standard deviations from the location mean.

    The per-location statistics are an aggregate (one row per location) joined back, which AQE
    broadcasts when it is small, instead of a window that sorts each location in one task.
    """
    # Read twice (statistics, then the comparison): materialized once instead of parsed twice.
    obs = reliable_checkpoint(_observations(responses, {"temperature_f": temperature_f()}))
    stats = obs.groupBy("location_id").agg(F.avg("temperature_f").alias("mean_f"),
                                           F.stddev_pop("temperature_f").alias("stddev_f"))
    return obs.join(stats, "location_id").filter(
        (F.col("stddev_f") > 0)
        & (F.abs(F.col("temperature_f") - F.col("mean_f")) > sigmas * F.col("stddev_f"))).select(
        "location_id", _obs_time().alias("observed_at"), "temperature_f", "mean_f", "stddev_f",
        ((F.col("temperature_f") - F.col("mean_f")) / F.col("stddev_f")).alias("z"))


def run_temperature_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temperature_anomalies(load_responses(spark, tables_dir))


def approx_temperature_quantiles(responses: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile temperature per location over observations."""
    obs = _observations(responses, {"temperature_f": temperature_f()})
    return approx_quantiles(obs, "location_id", "temperature_f", {"p50_f": 0.5, "p90_f": 0.9})


def run_approx_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_temperature_quantiles(load_responses(spark, tables_dir))


def timezone_changes(responses: DataFrame) -> DataFrame:
    """Observations whose reported UTC offset differs from the location's previous observation."""
    obs = _observations(responses, {"tz": payload("timezone")}, day_bucket=DAY)
    prev = with_previous(obs, "location_id", "dt", ["tz"], bucket_col=DAY)
    return prev.filter(F.col("prev_tz").isNotNull() & (F.col("tz") != F.col("prev_tz"))).select(
        "location_id", _obs_time().alias("changed_at"),
        F.col("prev_tz").alias("old_offset_s"), F.col("tz").alias("new_offset_s"))


def run_timezone_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timezone_changes(load_responses(spark, tables_dir))


HISTORY_VALUES = ["city", "country", "weather", "description", "temperature_f", "feels_like_f",
                  "pressure", "humidity", "wind_speed", "cloudiness", "visibility"]


def observation_history(responses: DataFrame) -> DataFrame:
    """Deduplicated observations with their flat values, local date and offset."""
    cols = observation_columns()
    values = {n: cols[n] for n in HISTORY_VALUES}
    values["offset_s"] = payload("timezone")
    obs = _observations(responses, values)
    return obs.select("location_id", _obs_time().alias("observed_at"),
                      local_date("dt", "offset_s").alias("local_date"), "offset_s", *HISTORY_VALUES)


def run_observation_history_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history partitioned by local date (re-runs replace only their dates)."""
    out = new_run_dir(spark, "observation_history")
    partitioned_overwrite(observation_history(load_responses(spark, tables_dir)), out, "local_date")
    df = spark.read.parquet(out)
    return df.select("location_id", "observed_at", F.col("local_date").cast("date"), "offset_s",
                     *HISTORY_VALUES)


# --- fetch health -----------------------------------------------------------------------------

def _fetches(responses: DataFrame) -> DataFrame:
    return dedup_by_key(responses.drop("body"), ["response_id"])


def fetch_status_summary(responses: DataFrame) -> DataFrame:
    """Per location: fetches, successes, client and server errors, timeouts and retries."""
    s = F.col("status")
    return _fetches(responses).groupBy("location_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(s == 200).alias("ok"),
        F.count_if(s.between(400, 499)).alias("client_errors"),
        F.count_if(s.between(500, 599)).alias("server_errors"),
        F.count_if(s.isNull()).alias("timeouts"),
        F.count_if(F.col("attempts") > 1).alias("retried"),
        F.avg("attempts").alias("avg_attempts"))


def run_fetch_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fetch_status_summary(load_responses(spark, tables_dir))


def late_arrivals(responses: DataFrame, max_delay: int = 3600) -> DataFrame:
    """Responses that landed more than ``max_delay`` seconds after they were requested."""
    delay = F.unix_micros("received_at") - F.unix_micros("requested_at")
    late = responses.drop("body", "attempts").filter(delay > max_delay * 1_000_000) \
        .withColumn("delay_s", F.floor(delay / F.lit(1_000_000)).cast("long"))
    return dedup_by_key(late, ["response_id"]).select(
        "response_id", "location_id", "status", "requested_at", "received_at", "delay_s")


def run_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_arrivals(load_responses(spark, tables_dir))


def fetch_latency_quantiles(responses: DataFrame) -> DataFrame:
    """Approximate median, p90 and p99 fetch latency (ms) per HTTP status (null its own group)."""
    lat = _fetches(responses).withColumn(
        "latency_ms", F.floor((F.unix_micros("received_at") - F.unix_micros("requested_at"))
                              / F.lit(1000)).cast("long"))
    return approx_quantiles(lat, "status", "latency_ms",
                            {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99})


def run_fetch_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fetch_latency_quantiles(load_responses(spark, tables_dir))


def stale_observations(responses: DataFrame, max_age: int = 1800) -> DataFrame:
    """Usable fetches whose observation was more than ``max_age`` seconds old when requested."""
    age = F.floor(F.unix_micros("requested_at") / F.lit(1_000_000)) - payload("dt")
    stale = valid_responses(responses).withColumn("age_s", age.cast("long")) \
        .filter(F.col("age_s") > max_age) \
        .select("response_id", "location_id", "requested_at",
                F.timestamp_seconds(payload("dt")).alias("observed_at"), "age_s")
    return dedup_by_key(stale, ["response_id"])


def run_stale_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stale_observations(load_responses(spark, tables_dir))


def error_streaks(responses: DataFrame, min_fetches: int = 3) -> DataFrame:
    """Runs of at least ``min_fetches`` consecutive failed fetches per location.

    A failed fetch belongs to the streak numbered by how many successful fetches of the same
    location precede it, so a running count of successes (bucketed by minute, see
    :mod:`stratus.operators.sequences`) identifies every streak without a per-location sort.
    """
    fetches = _fetches(responses).withColumn(
        "_ok", F.col("status").isNotNull() & (F.col("status") == 200))
    # Minute buckets: fetches (unlike observations) are not bounded per second, so a busy
    # location is cut finely; the per-location window then runs over one summary per minute.
    numbered = running_count(fetches, "location_id", ["requested_at", "response_id"], "_ok",
                             "_streak", "requested_at", bucket_seconds=FETCH_BUCKET_SECONDS,
                             is_timestamp=True)
    failed = numbered.filter(~F.col("_ok"))
    order = F.struct("requested_at", "response_id")
    return failed.groupBy("location_id", "_streak").agg(
        F.min("requested_at").alias("streak_start"),
        F.max("requested_at").alias("streak_end"),
        F.count(F.lit(1)).alias("fetches"),
        F.max_by("status", order).alias("last_status")) \
        .filter(F.col("fetches") >= min_fetches).drop("_streak")


def run_error_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return error_streaks(load_responses(spark, tables_dir))


# --- selection by schedule period -------------------------------------------------------------

def catchup_slices(responses: DataFrame, start, now, period_seconds: int = 300,
                   catchup: bool = False, ts_col: str = "requested_at") -> DataFrame:
    """Label rows with their schedule slice [start + k*period, start + (k+1)*period).

    With ``catchup`` every row with ``ts_col`` in [start, now] is kept (a backfill is one scan);
    without it only rows in the slice that contains ``now`` and not after ``now``.  The time
    range is a plain predicate on the column, so a Parquet scan can skip row groups.
    """
    start_c, now_c = F.lit(start).cast("timestamp"), F.lit(now).cast("timestamp")
    period_us = F.lit(period_seconds * 1_000_000)
    k = F.floor((F.unix_micros(ts_col) - F.unix_micros(start_c)) / period_us)
    slice_start = F.timestamp_micros(F.unix_micros(start_c) + k * period_us)
    rows = responses.filter((F.col(ts_col) >= start_c) & (F.col(ts_col) <= now_c))
    if not catchup:
        k_now = F.floor((F.unix_micros(now_c) - F.unix_micros(start_c)) / period_us)
        current = F.timestamp_micros(F.unix_micros(start_c) + k_now * period_us)
        rows = rows.filter(F.col(ts_col) >= current)
    return rows.withColumn("slice_start", slice_start) \
        .withColumn("slice_end", F.timestamp_micros(F.unix_micros("slice_start") + period_us))


def run_catchup_slices(spark: SparkSession, tables_dir: str,
                       start: str = "2026-01-01 00:00:00+00:00", now: str | None = None,
                       catchup: bool = False) -> DataFrame:
    """Responses of the slice that holds ``now`` (default: the latest request time), or of all since ``start``."""
    responses = load_responses(spark, tables_dir).select("response_id", "location_id", "requested_at")
    if now is None:
        now_col = responses.agg(F.max("requested_at")).first()[0]
        now = now_col
    return catchup_slices(responses, start, now, 300, catchup).select(
        "response_id", "location_id", "requested_at", "slice_start", "slice_end")


def snapshot_backfill(responses: DataFrame, start, now, period_seconds: int = 300) -> DataFrame:
    """Snapshot rows for every slot since ``start``, each stamped with its slot's start (UTC)."""
    sliced = catchup_slices(responses, start, now, period_seconds, catchup=True)
    valid = valid_responses(sliced)
    return flatten_observation(valid, stamp=run_stamp("slice_start"))


def run_snapshot_backfill(spark: SparkSession, tables_dir: str,
                          start: str = "2026-01-01 00:00:00+00:00", now: str | None = None) -> DataFrame:
    """Backfill all slots into one CSV folder per slot (re-running a slot replaces only it)."""
    responses = load_responses(spark, tables_dir)
    if now is None:
        now = responses.agg(F.max("requested_at")).first()[0]
    out = new_run_dir(spark, "snapshot_backfill")
    rows = snapshot_backfill(responses, start, now).persist()  # counted, then written
    try:
        snapshot_csv(rows, out)
    finally:
        rows.unpersist()
    return read_snapshots(spark, out)


# --- archive compaction -----------------------------------------------------------------------

COMPACT_SCHEMA = T.StructType([
    T.StructField("body", T.StringType()), T.StructField("location_id", T.LongType()),
    T.StructField("copies", T.LongType()), T.StructField("first_received_at", T.TimestampType()),
])


def compact_documents(documents: DataFrame) -> DataFrame:
    """One row per distinct document text with its copy count, first arrival and least location.

    Documents that were compacted before bring their count along, so compacting again changes nothing.
    """
    compacted = "copies" in documents.columns
    return documents.withColumnsRenamed({"first_received_at": "received_at"} if compacted else {}).groupBy("body").agg(
        F.min("location_id").alias("location_id"),
        (F.sum("copies") if compacted else F.count(F.lit(1))).alias("copies"),
        F.min("received_at").alias("first_received_at"))


def compact_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Rewrite the current archive version as its compacted set, as the next version.

    The archive is a versioned folder (see :mod:`stratus.sinks.keyed`): readers always see one
    complete version, and the compacted set replaces the raw documents atomically on commit.
    """
    from stratus.sinks.keyed import committed_versions
    versions = committed_versions(spark, archive_path)
    current = spark.read.parquet(version_path(archive_path, versions[-1]))
    nxt = versions[-1] + 1
    compact_documents(current).write.mode("overwrite").parquet(version_path(archive_path, nxt))
    return spark.read.schema(COMPACT_SCHEMA).parquet(version_path(archive_path, nxt))


def run_archive_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every usable raw body (version 1), then compact it (version 2)."""
    archive = new_run_dir(spark, "raw_archive")
    docs = valid_responses(load_responses(spark, tables_dir)).select(
        "response_id", "location_id", "received_at", "body")
    docs.write.mode("overwrite").parquet(version_path(archive, 1))
    return compact_archive(spark, archive)


# --- payload schema drift ---------------------------------------------------------------------

def _decode_deep(text: str, decoder: json.JSONDecoder) -> object:
    """Decode JSON nested deeper than the built-in scanner goes, with Python's own frames instead of the C stack."""
    before = sys.getrecursionlimit()
    sys.setrecursionlimit(before + 4 * (text.count("{") + text.count("[")))
    try:
        decoder.scan_once = json.scanner.py_make_scanner(decoder)
        return decoder.decode(text)
    finally:
        sys.setrecursionlimit(before)


def json_field_paths(text: str | None) -> list[str]:
    """Distinct member paths (``a.b``, ``arr[].c``) of a JSON object at any depth; none for other text.

    A key given twice in an object counts like any other.
    """
    def refuse(constant: str):
        raise ValueError(constant)

    # Objects come as tuples of pairs, which tells them from arrays and keeps repeated keys.
    decoder = json.JSONDecoder(object_pairs_hook=tuple, parse_constant=refuse)
    try:
        try:
            document = decoder.decode(text or "")
        except RecursionError:
            document = _decode_deep(text, decoder)
    except ValueError:
        return []
    found: set[str] = set()
    nodes = [("", document)] if isinstance(document, tuple) else []
    while nodes:
        path, node = nodes.pop()
        if isinstance(node, tuple):
            for key, child in node:
                member = f"{path}.{key}" if path else key
                found.add(member)
                nodes.append((member, child))
        elif isinstance(node, list):
            nodes.extend((path + "[]", child) for child in node)
    return sorted(found)


def unknown_fields_inventory(responses: DataFrame) -> DataFrame:
    """Field paths outside the known observation schema and how many bodies carry each.

    Each body is walked once.  Copies of a response carry the same body, so only the small
    (response_id, path) pairs are de-duplicated, never the bodies.
    """
    @F.pandas_udf("array<string>")
    def paths(bodies: pd.Series) -> pd.Series:
        return bodies.map(json_field_paths)

    return responses.filter(F.col("status") == 200) \
        .select("response_id", F.explode(paths("body")).alias("field_path")) \
        .filter(~F.col("field_path").isin(schemas.KNOWN_PAYLOAD_PATHS)).distinct() \
        .groupBy("field_path").agg(F.count(F.lit(1)).alias("bodies"))


def run_unknown_fields_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unknown_fields_inventory(load_responses(spark, tables_dir))


# --- locations --------------------------------------------------------------------------------

def duplicate_location_configs(locations: DataFrame) -> DataFrame:
    """Request texts (trimmed, lower-cased) configured under two or more location ids."""
    from stratus.functions import trim_ws
    key = F.lower(trim_ws("query"))
    return locations.groupBy(key.alias("query_key")).agg(
        F.array_sort(F.collect_list("location_id")).alias("location_ids"),
        F.count(F.lit(1)).alias("configs"),
        F.count_if(F.col("enabled")).alias("enabled_configs")).filter(F.col("configs") >= 2)


def run_duplicate_location_configs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_location_configs(read_table(spark, tables_dir, LOCATIONS))


def location_coverage(locations: DataFrame, responses: DataFrame) -> DataFrame:
    """Per configured location: fetches, observations, first/last observation, missing visibility."""
    fetches = _fetches(responses).groupBy("location_id").agg(F.count(F.lit(1)).alias("fetches"))
    valid = dedup_by_key(valid_responses(responses).select(
        "response_id", "location_id", payload("dt").alias("dt"),
        payload("visibility").isNull().alias("_novis")), ["response_id"])
    obs = valid.groupBy("location_id").agg(
        F.countDistinct("dt").alias("observations"),
        F.min("dt").alias("_first"), F.max("dt").alias("_last"),
        F.avg(F.col("_novis").cast("double")).alias("missing_visibility_share"))
    return locations.select("location_id", "enabled") \
        .join(fetches, "location_id", "left").join(obs, "location_id", "left").select(
        "location_id", "enabled",
        F.coalesce("fetches", F.lit(0)).alias("fetches"),
        F.coalesce("observations", F.lit(0)).alias("observations"),
        F.timestamp_seconds("_first").alias("first_observed_at"),
        F.timestamp_seconds("_last").alias("last_observed_at"),
        "missing_visibility_share")


def run_location_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return location_coverage(read_table(spark, tables_dir, LOCATIONS), load_responses(spark, tables_dir))


def silent_locations(locations: DataFrame, responses: DataFrame) -> DataFrame:
    """Enabled locations with no usable observation, with fetch count and latest status."""
    with_obs = valid_responses(responses).select("location_id").distinct()
    fetches = _fetches(responses).groupBy("location_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.max_by("status", F.struct("requested_at", "response_id")).alias("last_status"))
    return locations.filter(F.col("enabled")).select("location_id", "query") \
        .join(with_obs, "location_id", "left_anti") \
        .join(fetches, "location_id", "left") \
        .select("location_id", "query", F.coalesce("fetches", F.lit(0)).alias("fetches"),
                "last_status")


def run_silent_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silent_locations(read_table(spark, tables_dir, LOCATIONS), load_responses(spark, tables_dir))


# --- current conditions -----------------------------------------------------------------------

LATEST_VALUES = ["response_id", "city", "country", "weather", "description", "temperature_f",
                 "feels_like_f", "humidity", "pressure", "wind_speed", "visibility", "recorded_at"]


def latest_candidates(responses: DataFrame) -> DataFrame:
    """Usable responses as current-condition rows, with the ordering used to pick the newest."""
    cols = observation_columns()
    valid = valid_responses(responses)
    return valid.select(
        "location_id", F.timestamp_seconds(payload("dt")).alias("observed_at"), "received_at",
        "response_id", *[cols[c].alias(c) for c in LATEST_VALUES if c != "response_id"])


def pick_latest():
    """Aggregates that keep, per location, the row with the newest (observed_at, received_at,
    response_id); max_by is order-insensitive, so merging batches in any grouping agrees."""
    order = F.struct("observed_at", "received_at", "response_id")
    row = F.max_by(F.struct("observed_at", "received_at", *LATEST_VALUES), order)
    return [row.alias("_r")]


def latest_observations(responses: DataFrame) -> DataFrame:
    """One row per location: its newest usable observation.

    The newest response is picked on raw payload fields first (``max_by`` with a map-side
    partial step), and only the winners are converted and formatted.
    """
    valid = valid_responses(responses)
    order = F.struct(payload("dt").alias("dt"), F.col("received_at"), F.col("response_id"))
    picked = valid.groupBy("location_id").agg(
        F.max_by(F.struct("received_at", "response_id", F.col("payload")), order).alias("_r"))
    winner = picked.select("location_id", F.col("_r.received_at").alias("received_at"),
                           F.col("_r.response_id").alias("response_id"), F.col("_r.payload").alias("payload"))
    cols = observation_columns()
    return winner.select("location_id", F.timestamp_seconds(payload("dt")).alias("observed_at"),
                         "received_at", "response_id",
                         *[cols[c].alias(c) for c in LATEST_VALUES if c != "response_id"])
