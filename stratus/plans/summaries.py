"""Reports over any period from stored daily summaries.

One pass over the sales leaves a summary per region and sale day: counts, the exact sum in parts,
a sketch of the customers and one of the amounts.  All of these can be merged, so a report over
four weeks reads at most 28 small rows per region and never the sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions import upper_name
from stratus.operators.exact import rounded_sum, sum_parts
from stratus.plans.sales import unique_dated_sales
from stratus.session import new_run_dir
from stratus.sinks import parquet_overwrite
from stratus.sources import read_table

#: Sizes of the sketches: distinct counts within about 0.8%, ranks within about 0.4% (standard errors).
CUSTOMER_SKETCH = 14
AMOUNT_SKETCH = 800


def daily_summaries(sales: DataFrame) -> DataFrame:
    """One mergeable summary per region and sale day of the complete, dated lines, each counted once."""
    lines = unique_dated_sales(sales).withColumn("customer", upper_name("customer_name"))
    days = lines.groupBy("region", "sale_date").agg(
        F.count("amount").alias("n"), F.hll_sketch_agg("customer", F.lit(CUSTOMER_SKETCH)).alias("customers"),
        F.kll_sketch_agg_double("amount", F.lit(AMOUNT_SKETCH)).alias("amounts"))
    return days.join(sum_parts(lines, ["region", "sale_date"], "amount", "revenue"), ["region", "sale_date"], "left")


def region_period_report(summaries: DataFrame, days: int = 28) -> DataFrame:
    """Customers, median sale and revenue per region over the ``days`` days up to every day with sales."""
    ends = summaries.select("region", F.col("sale_date").alias("until"))
    covering = summaries.withColumn("until", F.explode(F.sequence("sale_date", F.date_add("sale_date", days - 1)))) \
        .join(ends, ["region", "until"], "left_semi")
    filled = F.when(F.col("n") > 0, F.col("amounts"))
    merged = covering.groupBy("region", "until").agg(
        F.sum("n").alias("n"), F.flatten(F.collect_list("revenue")).alias("revenue"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"), F.kll_merge_agg_double(filled).alias("amounts"))
    return merged.select("region", "until", "n", rounded_sum("revenue").alias("revenue"), "approx_customers",
                         F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("amounts", F.lit(0.5))).alias("approx_median"))


def run_region_period_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the daily summaries, then answer all four-week periods from them."""
    store = new_run_dir(spark, "daily_summaries")
    parquet_overwrite(daily_summaries(read_table(spark, tables_dir, "sale_records")), store)
    return region_period_report(spark.read.parquet(store))
