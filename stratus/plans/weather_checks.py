"""Weather jobs that watch the fetching itself and the plausibility of its readings."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.functions import run_stamp
from stratus.operators.cleaning import dedup_by_key
from stratus.operators.observations import REASON_COL, classify, observation_columns, valid_responses
from stratus.plans.weather import LOCATIONS, hourly_city_temperature, load_responses, read_snapshots
from stratus.session import new_run_dir, reliable_checkpoint, session_setting
from stratus.sinks import parquet_overwrite, raw_document_append, snapshot_csv
from stratus.sources import read_table

START = "2026-01-01 00:00:00+00:00"
EARTH_KM = 6371.0


def fetch_retry_summary(responses: DataFrame, last_try: int = 3) -> DataFrame:
    """Per HTTP status (null: timeout): requests, those retried, and those that failed on their last try."""
    failed = F.col("status").isNull() | (F.col("status") != 200)
    return dedup_by_key(responses.select("response_id", "status", "attempts"), ["response_id"]).groupBy("status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("attempts") > 1).alias("retried"),
        F.count_if((F.col("attempts") >= last_try) & failed).alias("failed_after_last_retry"))


def run_fetch_retry_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fetch_retry_summary(load_responses(spark, tables_dir))


def _period(start: str, seconds: int) -> Column:
    """Number of the schedule period that holds ``requested_at``; negative before ``start``."""
    return F.floor((F.unix_micros("requested_at") - F.unix_micros(F.lit(start).cast("timestamp"))) / (seconds * 1_000_000))


def _period_start(number: Column, start: str, seconds: int) -> Column:
    return F.timestamp_seconds(F.unix_seconds(F.lit(start).cast("timestamp")) + number * seconds)


def missed_runs(locations: DataFrame, responses: DataFrame, start: str = START, period_seconds: int = 300) -> DataFrame:
    """Longest stretches of schedule periods in which an enabled location was never fetched.

    Fetches collapse to (location, period) before the shuffle, so a window holds at most one row
    per period of the schedule, however often a location was fetched.
    """
    enabled = locations.filter("enabled").select("location_id", "query")
    fetched = responses.select("location_id", _period(start, period_seconds).alias("period")).distinct()
    end = max(0, fetched.agg((F.max("period") + 1).alias("end")).first().end or 0)
    edges = enabled.select("location_id", F.explode(F.array(F.lit(-1).cast("long"), F.lit(end).cast("long"))).alias("period"))
    marks = fetched.filter("period >= 0").join(enabled.select("location_id"), "location_id", "left_semi").unionByName(edges)
    following = F.lead("period").over(Window.partitionBy("location_id").orderBy("period"))
    return marks.select("location_id", (F.col("period") + 1).alias("first"), following.alias("next")).filter("next > first") \
        .join(enabled, "location_id").select(
            "location_id", "query", _period_start(F.col("first"), start, period_seconds).alias("missed_from"),
            _period_start(F.col("next"), start, period_seconds).alias("missed_until"), (F.col("next") - F.col("first")).alias("runs"))


def run_missed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missed_runs(read_table(spark, tables_dir, LOCATIONS), load_responses(spark, tables_dir))


def strict_snapshot_job(responses: DataFrame, snapshot_path: str, failures_path: str, start: str = START,
                        period_seconds: int = 300) -> None:
    """Write the snapshots of all runs without a bad payload, and report the bad responses of the others.

    A run is a schedule period.  One successful fetch with an unusable body fails its whole run:
    none of its rows is written, and ``failures_path`` lists the responses to blame.
    """
    run = run_stamp(_period_start(_period(start, period_seconds), start, period_seconds))
    valid = F.col(REASON_COL).isNull()
    flat = observation_columns()
    # Both outputs come from one parse.  Kept are the flat values, a fraction of the bodies' size, and only the bodies to report.
    tagged = classify(responses).select(
        run.alias("run"), "response_id", "location_id", "requested_at", "status", REASON_COL, F.when(~valid, F.col("body")).alias("body"),
        *[F.when(valid, value).alias(name) for name, value in flat.items()]).persist()
    try:
        bad = tagged.filter((F.col("status") == 200) & ~valid)
        parquet_overwrite(bad.select("run", "response_id", "location_id", "requested_at", REASON_COL, "body"), failures_path)
        failed = responses.sparkSession.read.parquet(failures_path).select("run").distinct()
        good = tagged.filter(valid).join(failed, "run", "left_anti")
        snapshot_csv(good.select("response_id", F.col("run").alias("run_stamp"), *flat), snapshot_path)
    finally:
        tagged.unpersist()


def run_strict_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows of every run that had no bad payload, as written."""
    out = new_run_dir(spark, "strict_snapshot")
    strict_snapshot_job(load_responses(spark, tables_dir), f"{out}/snapshots", f"{out}/failures")
    return read_snapshots(spark, f"{out}/snapshots")


def _number(document: str, path: str) -> Column:
    """A number inside a parsed document; null where the member is missing or of another JSON type."""
    value = F.try_variant_get(F.col(document), path, "variant")
    return F.when(F.schema_of_variant(value).rlike("^(BIGINT|DOUBLE|DECIMAL)"), F.try_variant_get(F.col(document), path, "double"))


def document_archive(responses: DataFrame, target: str | None, fmt: str = "parquet", **options) -> None:
    """Append every usable body, unchanged, with its parsed ``document`` beside it.

    ``fmt`` and ``options`` name the document store's connector; the parsed form keeps every member
    and, of one given twice in an object, the last.
    """
    with session_setting(responses.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"):
        documents = valid_responses(responses).select("response_id", "body", F.try_parse_json("body").alias("document"))
        raw_document_append(documents, target, fmt=fmt, **options)


def run_document_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all usable bodies, then query members that the snapshot leaves out."""
    out = new_run_dir(spark, "document_archive")
    document_archive(load_responses(spark, tables_dir), out)
    return spark.read.parquet(out).select(
        "response_id", "body", _number("document", "$.wind.gust").alias("wind_gust"),
        _number("document", "$.rain['1h']").alias("rain_1h"), _number("document", "$.snow['1h']").alias("snow_1h"))


def neighbours(locations: DataFrame, radius_km: float) -> DataFrame:
    """Ordered pairs ``location_id``, ``near`` of places at most ``radius_km`` apart on the sphere.

    Places meet only within their own and the adjoining bands of latitude, each as wide as the
    radius, and there within their own and the adjoining cells of longitude.  A band has as many
    cells, at least one, as leave each wide enough for the radius; they close around the globe.
    """
    reach = radius_km / EARTH_KM
    outermost = F.greatest(F.abs(F.col("band") * reach), F.abs((F.col("band") + 1) * reach))
    widest = F.asin(F.lit(math.sin(min(reach, math.pi / 2))) / F.cos(outermost))
    cells = F.when(outermost + reach < math.pi / 2, F.greatest(F.floor(2 * math.pi / widest), F.lit(1))).otherwise(F.lit(1))
    cell = lambda lon: F.pmod(F.floor((F.col(lon) + math.pi) / (2 * math.pi) * F.col("cells")), F.col("cells"))
    placed = locations.filter("lat is not null and lon is not null").select(
        "location_id", F.radians("lat").alias("lat"), F.radians("lon").alias("lon")) \
        .withColumn("band", F.floor(F.col("lat") * EARTH_KM / radius_km)).withColumn("cells", cells)
    other = placed.drop("cells").toDF("near", "near_lat", "near_lon", "band") \
        .withColumn("band", F.explode(F.array(*[F.col("band") + i for i in (-1, 0, 1)]))).withColumn("cells", cells) \
        .withColumn("cell", F.explode(F.array_distinct(F.array(*[F.pmod(cell("near_lon") + i, F.col("cells")) for i in (-1, 0, 1)])))) \
        .drop("cells")
    half = lambda a, b: F.pow(F.sin((F.col(a) - F.col(b)) / 2), 2)
    chord = half("lat", "near_lat") + F.cos("lat") * F.cos("near_lat") * half("lon", "near_lon")
    return placed.withColumn("cell", cell("lon")).join(other, ["band", "cell"]).filter(F.col("location_id") != F.col("near")) \
        .filter(2 * EARTH_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0)))) <= radius_km).select("location_id", "near").distinct()


def neighbour_temperature_check(locations: DataFrame, responses: DataFrame, radius_km: float = 500.0) -> DataFrame:
    """Each hourly temperature beside the mean of the places around it in the same hour."""
    hourly = reliable_checkpoint(hourly_city_temperature(responses).select("location_id", "hour_start", "avg_temp_f"))
    around = hourly.withColumnRenamed("location_id", "near").join(neighbours(locations, radius_km), "near") \
        .groupBy("location_id", "hour_start").agg(F.count(F.lit(1)).alias("neighbours"), F.avg("avg_temp_f").alias("neighbour_avg_f"))
    return hourly.join(around, ["location_id", "hour_start"]) \
        .withColumn("difference_f", F.col("avg_temp_f") - F.col("neighbour_avg_f"))


def run_neighbour_temperature_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return neighbour_temperature_check(read_table(spark, tables_dir, LOCATIONS), load_responses(spark, tables_dir))
