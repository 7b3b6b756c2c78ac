"""Top-k per group without gathering a whole group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of hash buckets a group is split into for the first, local top-k pass.
TOPK_SALT_BUCKETS = 64


def top_k_per_group(df: DataFrame, group_cols, order: list[Column], k: int,
                    rank_col: str = "rank", salt_col: str | None = None,
                    salt_buckets: int = TOPK_SALT_BUCKETS) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k (ties never share a rank).

    First pass: each group is split by a hash of ``salt_col`` into buckets and each bucket keeps
    its own top k.  Second pass ranks at most ``k x salt_buckets`` survivors per group.  The
    result is exact, because any global top-k row is within the top k of its own bucket, and a
    hot group is sorted by many tasks instead of one.
    """
    group_cols = [group_cols] if isinstance(group_cols, str) else list(group_cols)
    if salt_col is None:
        staged = df
    else:
        bucket = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salt_buckets))
        local = Window.partitionBy(*group_cols, bucket).orderBy(*order)
        staged = df.withColumn("_local_rank", F.row_number().over(local)) \
            .filter(F.col("_local_rank") <= k).drop("_local_rank")
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return staged.withColumn(rank_col, F.row_number().over(final)).filter(F.col(rank_col) <= k)
