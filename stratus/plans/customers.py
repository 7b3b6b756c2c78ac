"""Customers that were registered more than once under slightly different names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions import trim_ws
from stratus.sources import read_table


def letter_groups(name: Column, size: int = 3) -> Column:
    """Distinct runs of ``size`` characters of a name with a space on either side."""
    padded = F.concat(F.lit(" "), name, F.lit(" "))
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(padded) - size + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda start: F.substring(padded, start, size)))


def similar_sets(sets: DataFrame, key: str, items: str, threshold: float) -> DataFrame:
    """All pairs ``a`` < ``b`` of keys whose sets have at least ``threshold`` of their common items in common.

    Of two sets that similar, the rarest items of one must meet the rarest of the other: with n
    items each, ordered by how many sets hold them, the first n - ceil(threshold * n) + 1 suffice.
    Only sets that share one of those are compared, so frequent items bring no pairs together.
    """
    single = sets.select(key, F.explode(items).alias("item"))
    ranked = single.join(single.groupBy("item").count(), "item") \
        .groupBy(key).agg(F.sort_array(F.collect_list(F.struct("count", "item"))).alias("ranked"))
    size = F.size("ranked")
    needed = F.ceil(size * threshold - 1e-9)
    rare = ranked.select(F.col(key), size.alias("n"), F.transform("ranked", lambda r: r["item"]).alias("all"),
                         F.explode(F.slice("ranked", 1, (size - needed + 1).cast("int"))).alias("r")) \
        .select(F.col(key).alias("key"), "n", "all", F.col("r.item").alias("item"))
    a, b = rare.alias("a"), rare.alias("b")
    shared = F.size(F.array_intersect("a.all", "b.all"))
    alike = shared / (F.col("a.n") + F.col("b.n") - shared)
    return a.join(b, F.expr("a.item = b.item AND a.key < b.key")) \
        .filter((F.col("a.n") >= F.col("b.n") * threshold - 1e-9) & (F.col("b.n") >= F.col("a.n") * threshold - 1e-9)) \
        .select(F.col("a.key").alias("a"), F.col("b.key").alias("b"), alike.alias("similarity")) \
        .filter(F.col("similarity") >= threshold).distinct()


def duplicate_customers(register: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Pairs of names, trimmed and in upper case, that are so similar that one may be a slip of the other."""
    names = register.select("customer_id", F.upper(trim_ws("customer_name")).alias("name")).filter("name <> ''") \
        .groupBy("name").agg(F.count("customer_id").alias("customers"))
    pairs = similar_sets(names.withColumn("groups", letter_groups(F.col("name"))), "name", "groups", threshold)
    side = lambda s: names.select(F.col("name").alias(s), F.col("customers").alias(f"customers_{s}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select(
        F.col("a").alias("name_a"), F.col("b").alias("name_b"), "similarity", "customers_a", "customers_b")


def run_duplicate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_customers(read_table(spark, tables_dir, "customer_register"))
