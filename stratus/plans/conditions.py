"""What was known about the weather when each scheduled run ended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.operators.observations import first_condition, payload, valid_responses
from stratus.plans.weather import load_responses, temperature_f
from stratus.session import reliable_checkpoint

BUCKET_S = 86_400


def as_of(moments: DataFrame, events: DataFrame, key: str, value: str, bucket_s: int = BUCKET_S) -> DataFrame:
    """Add to every moment the greatest ``value`` among the key's events before it (null if none).

    ``moments`` has ``key`` and the second ``at``; ``events`` the same and ``value``, of any
    ordered type.  A key's time is cut into buckets.  Within one, a running maximum suffices; from
    the earlier ones a moment needs only their maxima, one per bucket.  So no task sorts the whole
    history of a key, however long it is.
    """
    bucket = F.floor(F.col("at") / bucket_s).alias("bucket")
    events = events.groupBy(key, "at").agg(F.max(value).alias(value))
    best = events.groupBy(key, bucket).agg(F.max(value).alias("_best"))
    kept = [c for c in moments.columns if c != key]
    asked = moments.select(key, bucket, F.col("at").alias("_at"), F.struct(*kept).alias("_moment"))
    happened = events.select(key, bucket, F.col("at").alias("_at"), F.lit(None).cast(asked.schema["_moment"].dataType).alias("_moment"),
                             F.col(value).alias("_value"))
    rows = asked.unionByName(happened, allowMissingColumns=True)
    # An event at the very second of a moment comes after it.
    inside = Window.partitionBy(key, "bucket").orderBy("_at", F.col("_moment").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    near = rows.withColumn("_near", F.max("_value").over(inside)).filter("_moment IS NOT NULL")
    buckets = near.select(key, "bucket").distinct().join(best, [key, "bucket"], "full")
    earlier = Window.partitionBy(key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = buckets.select(key, "bucket", F.max("_best").over(earlier).alias("_before"))
    newest = F.when(F.col("_before").isNull() | (F.col("_near") >= F.col("_before")), F.col("_near")).otherwise(F.col("_before"))
    return near.join(before, [key, "bucket"]).select(key, "_moment.*", newest.alias(value))


def run_conditions(responses: DataFrame, period_s: int = 300) -> DataFrame:
    """Per location and run in which it was fetched, the newest observation that had arrived when the run ended.

    An observation counts from the moment its response landed; of several, the latest observed
    one does, then the latest received.  Without any, the conditions are null.
    """
    end = (F.floor(F.unix_seconds("requested_at") / period_s) + 1) * period_s
    runs = responses.select("location_id", end.alias("at")).distinct()
    seen = reliable_checkpoint(valid_responses(responses).select("location_id", F.unix_seconds("received_at").alias("at"), F.struct(
        payload("dt").alias("dt"), "received_at", "response_id", first_condition("main").alias("weather"),
        temperature_f().alias("temperature_f")).alias("known")))
    return as_of(runs, seen, "location_id", "known").select(
        "location_id", F.timestamp_seconds(F.col("at") - period_s).alias("run_start"), "known.response_id",
        F.timestamp_seconds("known.dt").alias("observed_at"), "known.weather", "known.temperature_f",
        (F.col("at") - F.col("known.dt")).alias("age_s"))


def run_run_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_conditions(load_responses(spark, tables_dir))
