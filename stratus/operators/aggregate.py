"""Aggregations: grouped sums and approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative rank error of percentile_approx is at most 1/accuracy: 1,000 keeps every reported
# quantile within 0.1% of n in rank, ten times inside a 1% requirement, while keeping each
# group's sketch (the aggregation buffer, merged map-side) ten times smaller than at 10,000.
PERCENTILE_ACCURACY = 1_000


def grouped_sum(df: DataFrame, keys="region", value="total_amount",
                alias="region_revenue") -> DataFrame:
    """Sum ``value`` per key and name the result ``alias``.

    Nulls are skipped and an all-null group sums to null.  Spark plans a partial aggregate before
    the shuffle, so a hot key (one region with a third of the rows) is pre-summed on every mapper.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.sum(value).alias(alias))


def approx_quantiles(df: DataFrame, keys, value, quantiles: dict[str, float],
                     count_alias: str = "n", accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per-group count and approximate quantiles of ``value`` (rows with a null value left out).

    Uses Spark's mergeable quantile sketch, so groups of any size are summarised map-side
    and no group is ever gathered into one task.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    probs = list(quantiles.values())
    agg = df.filter(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_alias),
        F.percentile_approx(value, probs, accuracy).alias("_q"),
    )
    return agg.select(*keys, count_alias,
                      *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)])


def with_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate (a total, a median) to every row of ``df``.

    ``scalars`` must be a global aggregate, so it holds exactly one row whatever the input size;
    it is broadcast and joined on a constant key, which keeps the plan a plain broadcast
    equi-join instead of a nested-loop product.
    """
    return df.withColumn("_one", F.lit(1)).join(
        F.broadcast(scalars.withColumn("_one", F.lit(1))), "_one").drop("_one")
