"""Streaming weather jobs: landing, flat observations, hourly windows and current conditions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stratus import schemas
from stratus.operators.observations import REASON_COL, classify, flatten_observation, payload
from stratus.plans.weather import LATEST_VALUES, latest_candidates, temperature_f
from stratus.session import reliable_checkpoint
from stratus.sinks import partitioned_overwrite
from stratus.sinks.keyed import merge_keyed, read_version
from stratus.streaming.common import start


def response_landing_stream(responses: DataFrame, out_path: str, checkpoint: str,
                            every: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Land each fetched response once into a Parquet table keyed by response_id, however late it comes.

    Copies of a response share its ``received_at``.  Each micro-batch is compared with what earlier
    batches landed for the days it touches, so only those partitions are read, and no response is
    dropped for being late.  Rows are written under ``received_day`` and ``batch``; a replayed
    batch replaces its own rows.
    """
    spark = responses.sparkSession
    day = F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000)).cast("int")
    placed = T.StructType([*responses.schema.fields, T.StructField("received_day", T.IntegerType()),
                           T.StructField("batch", T.LongType())])
    # An empty append makes the table exist, so the first batch can read it like any other.
    spark.createDataFrame([], placed).write.mode("append").partitionBy("received_day", "batch").parquet(out_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["response_id"]).withColumn("received_day", day) \
            .withColumn("batch", F.lit(batch_id).cast("long"))
        first, last = fresh.agg(F.min("received_day"), F.max("received_day")).first()
        landed = batch.sparkSession.read.schema(placed).parquet(out_path).filter(
            F.col("received_day").between(first, last) & (F.col("batch") < batch_id)).select("response_id")
        partitioned_overwrite(fresh.join(landed, "response_id", "left_anti"), out_path, ["received_day", "batch"])

    return start(responses.writeStream.foreachBatch(write), checkpoint, every, available_now)


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """The landed responses, with their own columns only."""
    return spark.read.parquet(path).select(schemas.WEATHER_RESPONSES.names)


def observation_stream(responses: DataFrame, out_path: str, rejects_path: str, checkpoint: str,
                       every: str = "5 minutes", available_now: bool = False) -> StreamingQuery:
    """Append a flat observation row per usable response; rejected responses go to a side output.

    Stateless.  Each micro-batch is parsed once (cached for its two writes) and written under
    ``batch=<id>`` in both outputs with dynamic partition overwrite, so a replayed batch replaces
    its own rows instead of duplicating them.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = classify(batch).persist()
        try:
            bid = F.lit(batch_id).cast("long")
            flat = flatten_observation(tagged.filter(F.col(REASON_COL).isNull())).withColumn("batch", bid)
            partitioned_overwrite(flat, out_path, "batch")
            rejected = tagged.filter(F.col(REASON_COL).isNotNull()).drop("payload").withColumn("batch", bid)
            partitioned_overwrite(rejected, rejects_path, "batch")
        finally:
            tagged.unpersist()

    return start(responses.writeStream.foreachBatch(write), checkpoint, every, available_now)


def weather_archive_stream(responses: DataFrame, snapshot_path: str, archive_path: str,
                           checkpoint: str, every: str = "5 minutes",
                           available_now: bool = False) -> StreamingQuery:
    """Snapshot plus raw-document archive for every micro-batch of landing responses.

    Each batch runs the batch archive job (snapshot first, archive second, one shared parse)
    with the batch's trigger time as ``created_at`` and ``batch-<id>`` as its run key, so a
    replayed batch replaces its own snapshot and archive folders instead of adding copies.  The
    snapshots of a batch stand under ``batch=<id>``, so a later batch with responses of the same
    second adds to them and erases nothing.
    """
    from stratus.plans.weather import weather_archive_job

    def write(batch: DataFrame, batch_id: int) -> None:
        run_ts = batch.sparkSession.sql("SELECT current_timestamp()").first()[0]
        weather_archive_job(batch, f"{snapshot_path}/batch={batch_id}", archive_path, run_ts, f"batch-{batch_id:012d}")

    return start(responses.writeStream.foreachBatch(write), checkpoint, every, available_now)


HOURLY_SCHEMA = T.StructType([
    T.StructField("location_id", T.LongType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()), T.StructField("observations", T.LongType()),
    T.StructField("temp_sum", T.DoubleType()),
])


def city_hourly_stream(responses: DataFrame, target: str, checkpoint: str,
                       lateness: str = "4 days", every: str | None = None,
                       available_now: bool = False) -> StreamingQuery:
    """Hourly per-location temperature windows by observation time, taking in late arrivals.

    Event time is the body's ``dt``, but for the watermark no later than the response arrived, so
    an observation dated in the future can't make the following ones late.  Repeated fetches of one observation are dropped within the
    watermark (``lateness`` behind the newest observation, longer than the longest delivery
    delay), then each micro-batch's new observations are counted and summed per (location, UTC
    hour) and merged into the keyed target as version ``batch_id``.  A batch's sums are first written to
    the session's checkpoint folder; ``spark.cleaner.referenceTracking.cleanCheckpoints`` removes them.
    """
    valid = classify(responses).filter(F.col(REASON_COL).isNull())
    obs = valid.select("location_id", payload("dt").alias("dt"),
                       F.least(F.timestamp_seconds(payload("dt")), "received_at").alias("event_time"),
                       temperature_f().alias("temperature_f"))
    unique = obs.withWatermark("event_time", lateness) \
        .dropDuplicatesWithinWatermark(["location_id", "dt"])
    spark = responses.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        w = F.window(F.timestamp_seconds("dt"), "1 hour")
        updates = batch.groupBy("location_id", w.alias("w")).agg(
            F.count(F.lit(1)).alias("observations"), F.sum("temperature_f").alias("temp_sum")) \
            .select("location_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "observations", "temp_sum")
        # The merge reads its updates several times, and each would run the stateful step above again.
        merge_keyed(spark, target, reliable_checkpoint(updates), ["location_id", "window_start"],
                    [F.first("window_end").alias("window_end"),
                     F.sum("observations").alias("observations"),
                     F.sum("temp_sum").alias("temp_sum")], batch_id)

    writer = unique.writeStream.outputMode("append").foreachBatch(merge)
    return start(writer, checkpoint, every, available_now)


def read_city_hourly(spark: SparkSession, target: str) -> DataFrame:
    """Current hourly windows with the mean temperature."""
    return read_version(spark, target, HOURLY_SCHEMA).select(
        "location_id", "window_start", "window_end", "observations",
        (F.col("temp_sum") / F.col("observations")).alias("avg_temp_f"))


LATEST_SCHEMA = T.StructType([
    T.StructField("location_id", T.LongType()), T.StructField("observed_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()), T.StructField("response_id", T.LongType()),
    T.StructField("city", T.StringType()), T.StructField("country", T.StringType()),
    T.StructField("weather", T.StringType()), T.StructField("description", T.StringType()),
    T.StructField("temperature_f", T.DoubleType()), T.StructField("feels_like_f", T.DoubleType()),
    T.StructField("humidity", T.LongType()), T.StructField("pressure", T.LongType()),
    T.StructField("wind_speed", T.DoubleType()), T.StructField("visibility", T.LongType()),
    T.StructField("recorded_at", T.StringType()),
])


def merge_latest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, target: str) -> DataFrame:
    """Upsert one batch of responses into the current-conditions table (one row per location).

    Candidates and the stored row compete by (observed_at, received_at, response_id); the
    newest wins, so an older observation never replaces a newer one, and merging the same batch
    again gives the same table.
    """
    cols = [f.name for f in LATEST_SCHEMA.fields]
    values = [c for c in cols if c != "location_id"]
    order = F.struct("observed_at", "received_at", "response_id")
    picked = latest_candidates(batch).groupBy("location_id") \
        .agg(F.max_by(F.struct(*values), order).alias("_r")) \
        .select("location_id", *[F.col(f"_r.{c}").alias(c) for c in values]).persist()  # the merge reads it several times
    # Every column is taken from the same winning row: max_by over one shared ordering.
    aggs = [F.max_by(F.col(c), order).alias(c) for c in values]
    try:
        return merge_keyed(spark, target, picked, ["location_id"], aggs, batch_id)
    finally:
        picked.unpersist()


def latest_observation_stream(responses: DataFrame, target: str, checkpoint: str,
                              every: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Keep the current-conditions table up to date from landing responses."""
    spark = responses.sparkSession
    writer = responses.writeStream.foreachBatch(
        lambda batch, batch_id: merge_latest_batch(spark, batch, batch_id, target))
    return start(writer, checkpoint, every, available_now)


def read_latest(spark: SparkSession, target: str) -> DataFrame:
    return read_version(spark, target, LATEST_SCHEMA).select(
        "location_id", "observed_at", *LATEST_VALUES)
