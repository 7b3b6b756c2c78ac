"""Sums of doubles that do not depend on the order of the rows.

Adding doubles rounds at every step, so the last digits change with the partitioning.  A double is
a whole number times a power of two.  The whole numbers of each power are added exactly; only
the total of all powers is rounded, once, to the nearest double.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Entries of a partial sum: ``total`` times two to the power ``power``.
PARTS = "array<struct<power:int,total:decimal(38,0)>>"


def _scaled(value: Column, power: Column) -> Column:
    """``value`` divided by two to the power ``power``, exactly, in two steps to stay within the range of doubles."""
    half = F.floor(power / 2)
    return value * F.pow(F.lit(2.0), -half) * F.pow(F.lit(2.0), half - power)


def sum_parts(df: DataFrame, keys: list[str], value: str, alias: str = "parts") -> DataFrame:
    """Per key the exact sum of a double column in parts, one per binary order of magnitude; nulls are skipped.

    The parts of several groups, put one after another, are the parts of their common sum.
    Infinite and undefined values are left out.
    """
    number = F.col(value)
    magnitude = F.when(number == 0, F.lit(0)).otherwise(F.greatest(F.floor(F.log2(F.abs(number))), F.lit(-1020)))
    powers = df.filter(F.abs(number) < float("inf")).withColumn("_power", (magnitude - 54).cast("int"))
    return powers.groupBy(*keys, "_power").agg(F.sum(_scaled(number, F.col("_power")).cast("decimal(20,0)")).cast("decimal(38,0)").alias("_total")) \
        .groupBy(*keys).agg(F.collect_list(F.struct(F.col("_power").alias("power"), F.col("_total").alias("total"))).alias(alias))


def nearest_double(parts: list) -> float | None:
    """The double nearest to the sum of all parts; None without any."""
    if parts is None or not len(parts):
        return None
    lowest = min(p["power"] for p in parts)
    total = sum(int(p["total"]) << (p["power"] - lowest) for p in parts)
    try:
        return total / (1 << -lowest) if lowest < 0 else float(total << lowest)  # dividing whole numbers rounds once
    except OverflowError:
        return float("inf") if total > 0 else float("-inf")


@F.pandas_udf(T.DoubleType())
def rounded_sum(parts: pd.Series) -> pd.Series:
    """:func:`nearest_double` of a column of parts."""
    return parts.map(nearest_double).astype("float64").astype(object).where(parts.map(lambda p: p is not None and len(p) > 0), None)


def exact_sum(df: DataFrame, keys: str | list[str], value: str, alias: str) -> DataFrame:
    """Sum of a double column per key, rounded once; the same digits for any partitioning.

    Keys without a finite value have no row.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return sum_parts(df, keys, value).select(*keys, rounded_sum("parts").alias(alias))
