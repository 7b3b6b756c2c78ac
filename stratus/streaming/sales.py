"""Streaming sales jobs: the continuously replaced regional revenue and the keyed daily merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stratus.functions import parse_amount, parse_strict_date
from stratus.operators.cleaning import complete_sales
from stratus.plans.sales import SALES_KEY, region_revenue
from stratus.sinks import csv_overwrite
from stratus.sinks.keyed import merge_keyed, path_exists, read_version
from stratus.streaming.common import start


def region_revenue_stream(lines: DataFrame, out_path: str, checkpoint: str,
                          every: str = "2 minutes", available_now: bool = False) -> StreamingQuery:
    """Keep revenue per region current while sales lines land.

    A streaming aggregation in complete mode: the state is one running sum per region, restored
    from the checkpoint on restart, so no line is lost or counted twice.  After each trigger the
    complete current totals replace the CSV output (no header).
    """
    totals = region_revenue(lines)

    def replace_output(batch: DataFrame, batch_id: int) -> None:
        csv_overwrite(batch, out_path)

    writer = totals.writeStream.outputMode("complete").foreachBatch(replace_output)
    return start(writer, checkpoint, every, available_now)


DAILY_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()), T.StructField("sale_date", T.DateType()),
    T.StructField("revenue", T.DoubleType()), T.StructField("lines", T.LongType()),
])


def merge_sales_batch(spark: SparkSession, batch: DataFrame, batch_id: int, target: str,
                      merged_keys: str) -> None:
    """Merge one batch of landed lines into the (region, sale_date) revenue table.

    Lines already merged by an earlier batch (same file and line) are skipped; the keys of the
    new lines are recorded under ``merged_keys/batch=<id>`` before the target's version ``id``
    is written, and a replay of batch ``id`` only consults batches before it, so re-running a
    batch reproduces exactly the same version.  Only keys between the batch's first and last file
    name are looked up, which skips most of the record when names carry their date.
    """
    key_schema = T.StructType([T.StructField("file_name", T.StringType()),
                               T.StructField("line_no", T.IntegerType())])
    if path_exists(spark, merged_keys):
        seen = spark.read.schema(T.StructType(key_schema.fields + [T.StructField("batch", T.LongType())])) \
            .parquet(merged_keys).filter(F.col("batch") < batch_id).drop("batch")
    else:
        seen = spark.createDataFrame([], key_schema)
    first, last = batch.agg(F.min("file_name"), F.max("file_name")).first()
    seen = seen.filter(F.col("file_name").between(first, last))
    fresh = batch.dropDuplicates(list(SALES_KEY)).join(seen, list(SALES_KEY), "left_anti").persist()
    try:
        fresh.select(*SALES_KEY).withColumn("batch", F.lit(batch_id).cast("long")) \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("batch").parquet(merged_keys)
        contrib = complete_sales(fresh).select(
            "region", parse_strict_date("sale_date").alias("sale_date"),
            parse_amount("total_amount").alias("amount")).filter(F.col("sale_date").isNotNull())
        updates = contrib.groupBy("region", "sale_date").agg(
            F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("lines"))
        merge_keyed(spark, target, updates, ["region", "sale_date"],
                    [F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines")], batch_id)
    finally:
        fresh.unpersist()


def region_revenue_incremental_stream(lines: DataFrame, target: str, merged_keys: str,
                                      checkpoint: str, every: str | None = None,
                                      available_now: bool = False) -> StreamingQuery:
    """Merge landed sales lines into the keyed daily revenue table, batch by batch."""
    spark = lines.sparkSession
    writer = lines.writeStream.foreachBatch(
        lambda batch, batch_id: merge_sales_batch(spark, batch, batch_id, target, merged_keys))
    return start(writer, checkpoint, every, available_now)


def read_daily_revenue(spark: SparkSession, target: str) -> DataFrame:
    """The current version of the keyed daily revenue table."""
    return read_version(spark, target, DAILY_SCHEMA)
