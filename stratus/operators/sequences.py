"""Ordered per-key sequences (previous row, runs, gaps) that do not funnel a key into one task.

A window ``PARTITION BY key ORDER BY t`` sorts all rows of a key in a single task; when one key
holds a third of the data that task is the whole job.  Inputs should already be pre-aggregated
(one row per key and time, as the observation de-duplication produces) so a bucket is bounded.  These helpers split each key's sequence
into time buckets: the in-bucket work is a window over (key, bucket), and only one summary row
per (key, bucket) crosses bucket boundaries, so the per-key window runs over summaries whose
count is the number of buckets (days), not the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.session import reliable_checkpoint

DAY_SECONDS = 86_400


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a reliable checkpoint (under ``spark.checkpoint.dir``) and read it back.

    The bucketed operators read their input twice - once for the in-bucket windows, once for the
    per-bucket summaries they join back - and Spark would otherwise evaluate the whole upstream
    plan (JSON parsing, de-duplication) for each branch.  The checkpoint also bounds lineage, so a
    lost executor downstream is recovered from these files rather than from the raw input.
    """
    return reliable_checkpoint(df)


def _bucket(order_col: str, bucket_seconds: int, is_timestamp: bool):
    t = F.unix_seconds(F.col(order_col)) if is_timestamp else F.col(order_col)
    return F.floor(t / F.lit(bucket_seconds))


def with_previous(df: DataFrame, key: str, order_col: str, carry: list[str],
                  prefix: str = "prev_", bucket_seconds: int = DAY_SECONDS,
                  is_timestamp: bool = False, bucket_col: str | None = None) -> DataFrame:
    """Add ``prev_<c>`` for ``order_col`` and each ``carry`` column: the row just before in the key.

    ``df`` must hold at most one row per (key, order_col).  The first row of a key gets nulls.
    ``bucket_col`` names an existing bucket column (monotone in ``order_col``).  All windows,
    aggregates and joins here are keyed by (key, bucket), so they share one shuffle of ``df``.
    """
    cols = [order_col, *carry]
    b = bucket_col or "_bucket"
    df = materialize(df)
    staged = df if bucket_col else df.withColumn(b, _bucket(order_col, bucket_seconds, is_timestamp))
    w_in = Window.partitionBy(key, b).orderBy(order_col)
    staged = staged.withColumns({prefix + c: F.lag(c).over(w_in) for c in cols})
    # Last row of every (key, bucket), then the last row of the previous non-empty bucket.
    lasts = staged.groupBy(key, b).agg(
        F.max_by(F.struct(*cols), F.col(order_col)).alias("_last"))
    w_b = Window.partitionBy(key).orderBy(b)
    carry_in = lasts.select(key, b, F.lag("_last").over(w_b).alias("_from_prev"))
    joined = staged.join(carry_in, [key, b], "left") \
        .withColumn("_first_in_bucket", F.col(prefix + order_col).isNull())
    joined = joined.withColumns({
        prefix + c: F.when(F.col("_first_in_bucket"), F.col(f"_from_prev.{c}")).otherwise(F.col(prefix + c))
        for c in cols})
    drop = ["_from_prev", "_first_in_bucket"] + ([] if bucket_col else [b])
    return joined.drop(*drop)


def running_count(df: DataFrame, key: str, order_cols: list[str], flag_col: str,
                  out_col: str, bucket_col_source: str, bucket_seconds: int = DAY_SECONDS,
                  is_timestamp: bool = False, bucket_col: str | None = None,
                  checkpoint_input: bool = True) -> DataFrame:
    """Add ``out_col``: number of rows with ``flag_col`` true up to and including this row.

    Rows of a key are ordered by ``order_cols`` (the bucket, from ``bucket_col_source`` or the
    existing ``bucket_col``, must be monotone with that order).  Computed as an in-bucket
    running sum plus the total of all earlier buckets of the key.  ``checkpoint_input=False``
    skips materializing ``df`` when it is cheap to evaluate twice (windows over data that is
    itself already checkpointed).
    """
    b = bucket_col or "_bucket"
    if checkpoint_input:
        df = materialize(df)
    staged = df if bucket_col else df.withColumn(b, _bucket(bucket_col_source, bucket_seconds, is_timestamp))
    staged = staged.withColumn("_flag", F.col(flag_col).cast("long"))
    w_in = Window.partitionBy(key, b).orderBy(*order_cols) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = staged.withColumn("_local", F.sum("_flag").over(w_in))
    totals = staged.groupBy(key, b).agg(F.sum("_flag").alias("_bucket_total"))
    w_b = Window.partitionBy(key).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, b, F.coalesce(F.sum("_bucket_total").over(w_b), F.lit(0)).alias("_offset"))
    out = staged.join(offsets, [key, b], "left") \
        .withColumn(out_col, F.col("_offset") + F.col("_local"))
    drop = ["_flag", "_local", "_offset"] + ([] if bucket_col else [b])
    return out.drop(*drop)
