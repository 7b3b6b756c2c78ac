"""Streaming order-line jobs: the appended priced report and daily order value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stratus.operators.pricing import price_lines
from stratus.plans.orders import LINE_KEY, REPORT_COLUMNS
from stratus.sinks.keyed import merge_keyed, read_version
from stratus.streaming.common import start


def sales_report_stream(lines: DataFrame, out_path: str, checkpoint: str,
                        every: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Price order lines as they arrive and append them (with their source key) to Parquet.

    Stateless; Spark's file sink commits each micro-batch once, so a restart from the checkpoint
    neither drops nor repeats committed rows.
    """
    priced = price_lines(lines).select("order_id", "line_no", *REPORT_COLUMNS)
    writer = priced.writeStream.format("parquet").option("path", out_path).outputMode("append")
    return start(writer, checkpoint, every, available_now)


DAILY_VALUE_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("lines", T.LongType()), T.StructField("gross", T.DoubleType()),
    T.StructField("net", T.DoubleType()),
])


def daily_order_value_stream(lines: DataFrame, target: str, checkpoint: str,
                             lateness: str = "3 days", every: str | None = None,
                             available_now: bool = False) -> StreamingQuery:
    """Daily gross and net order value by event-time day window, kept current from the stream.

    Repeated lines are dropped by ``dropDuplicatesWithinWatermark`` on (order_id, line_no), whose
    state is evicted once the watermark (``lateness`` behind the newest order time) passes.
    Each micro-batch's new lines are summed per UTC day window and merged into the keyed target
    table as version ``batch_id``, so windows keep updating as late lines arrive and a replayed
    batch rewrites the same version.
    """
    # An order dated in the future must not make those that follow late.
    unique = lines.withColumn("event_time", F.least("ordered_at", F.current_timestamp())) \
        .withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(list(LINE_KEY))
    spark = lines.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        w = F.window("ordered_at", "1 day")
        updates = price_lines(batch).groupBy(w.alias("w")).agg(
            F.count(F.lit(1)).alias("lines"), F.sum("total").alias("gross"),
            F.sum("final_price").alias("net")).select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
            "lines", "gross", "net")
        merge_keyed(spark, target, updates, ["window_start", "window_end"],
                    [F.sum("lines").alias("lines"), F.sum("gross").alias("gross"),
                     F.sum("net").alias("net")], batch_id)

    writer = unique.writeStream.outputMode("append").foreachBatch(merge)
    return start(writer, checkpoint, every, available_now)


def read_daily_order_value(spark: SparkSession, target: str) -> DataFrame:
    return read_version(spark, target, DAILY_VALUE_SCHEMA)
