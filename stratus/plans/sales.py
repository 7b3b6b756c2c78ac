"""Sales-line jobs: cleaning, regional revenue and the reports built on it.

Input is the landed sales table: one row per CSV line as landed, every field still text
(``file_name, line_no, customer_name, region, sale_date, total_amount, landed_at``).  Copies of a
line (a file landed twice) count each time unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions import (
    is_amount_text,
    is_strict_date_text,
    parse_amount,
    parse_strict_date,
    trim_ws,
    upper_name,
    utc_date,
)
from stratus.operators.aggregate import approx_quantiles, grouped_sum, with_scalars
from stratus.operators.cleaning import (
    SALES_TEXT_FIELDS,
    all_present,
    clean_sales,
    complete_sales,
    dedup_by_key,
)
from stratus.operators.ranking import top_k_per_group
from stratus.session import new_run_dir
from stratus.sinks import csv_overwrite, parquet_overwrite
from stratus.sources import csv_scan, read_csv, read_table

TABLE = "sale_records"


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TABLE)


# --- flagship: revenue per region ------------------------------------------------------------

def region_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per exact region text over complete lines.

    Incomplete lines (any of the four text fields null) are dropped before any conversion; an
    amount that is not a plain number becomes null and the line still counts toward its region.
    One shuffle: partial sums per region on every mapper, then a final sum.
    """
    cleaned = complete_sales(sales).select("region", parse_amount("total_amount").alias("amount"))
    return grouped_sum(cleaned, "region", "amount", "region_revenue")


REGION_REVENUE_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("region_revenue", T.DoubleType()),
])


def region_revenue_csv_job(spark: SparkSession, landing_path: str, out_path: str) -> DataFrame:
    """Landed sales CSV (header, all text) -> clean -> sum per region -> CSV without header.

    Replaces whatever ``out_path`` held and returns the written result read back.
    """
    result = region_revenue(csv_scan(spark, landing_path))
    csv_overwrite(result, out_path)
    return read_csv(spark, out_path, REGION_REVENUE_SCHEMA, header=False)


def run_region_revenue_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The regional revenue written as a Parquet table, replacing earlier output."""
    out = new_run_dir(spark, "region_revenue_parquet")
    parquet_overwrite(region_revenue(_sales(spark, tables_dir)), out)
    return spark.read.parquet(out)


def run_clean_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, cleaned sales lines (see :func:`stratus.operators.cleaning.clean_sales`)."""
    return clean_sales(_sales(spark, tables_dir))


# --- daily and monthly revenue -------------------------------------------------------------

def _dated_amounts(sales: DataFrame) -> DataFrame:
    """Complete lines with a strict calendar date, as (region, sale_date, amount)."""
    return complete_sales(sales) \
        .select("region", parse_strict_date("sale_date").alias("sale_date"),
                parse_amount("total_amount").alias("amount")) \
        .filter(F.col("sale_date").isNotNull())


def region_daily_revenue(sales: DataFrame) -> DataFrame:
    """Revenue and line count per (region, sale day); lines with a bad date are left out."""
    return _dated_amounts(sales).groupBy("region", "sale_date").agg(
        F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("lines"))


def run_region_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return region_daily_revenue(_sales(spark, tables_dir))


def region_monthly_rollup(sales: DataFrame) -> DataFrame:
    """Revenue per (region, month) with a subtotal per region and a grand total (ROLLUP)."""
    dated = _dated_amounts(sales).withColumn("month", F.trunc("sale_date", "month"))
    rolled = dated.rollup("region", "month").agg(
        F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("lines"),
        F.grouping_id("region", "month").alias("_gid"))
    level = F.when(F.col("_gid") == 0, "month").when(F.col("_gid") == 1, "region").otherwise("all")
    return rolled.select(level.alias("level"), "region", "month", "revenue", "lines")


def run_region_monthly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return region_monthly_rollup(_sales(spark, tables_dir))


def region_running_revenue(sales: DataFrame) -> DataFrame:
    """Daily revenue per region with the cumulative sum up to each day.

    The running sum is a window over the daily aggregate (one row per region and day), so the
    window input is tiny whatever the number of lines.
    """
    daily = _dated_amounts(sales).groupBy("region", "sale_date").agg(
        F.sum("amount").alias("daily_revenue"))
    w = Window.partitionBy("region").orderBy("sale_date") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_revenue", F.sum("daily_revenue").over(w))


def run_region_running_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return region_running_revenue(_sales(spark, tables_dir))


def region_revenue_share(sales: DataFrame) -> DataFrame:
    """Each region's revenue and its share of the total of all non-null region revenues."""
    per_region = region_revenue(sales).withColumnRenamed("region_revenue", "revenue")
    total = per_region.agg(F.sum("revenue").alias("_total"))
    return with_scalars(per_region, total).select(
        "region", "revenue",
        F.when((F.col("_total") != 0) & F.col("revenue").isNotNull(),
               F.col("revenue") / F.col("_total")).alias("share"))


def run_region_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return region_revenue_share(_sales(spark, tables_dir))


# --- customers ------------------------------------------------------------------------------

def customer_revenue(sales: DataFrame) -> DataFrame:
    """Per upper-cased customer: revenue, lines, distinct regions, first and last strict date."""
    rows = complete_sales(sales).select(
        upper_name("customer_name").alias("customer"), "region",
        parse_amount("total_amount").alias("amount"),
        parse_strict_date("sale_date").alias("sale_date"))
    return rows.groupBy("customer").agg(
        F.sum("amount").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("region").alias("regions"),
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"))


def run_customer_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_revenue(_sales(spark, tables_dir))


def top_customers_per_region(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest revenue per region (ties: customer ascending)."""
    per_pair = complete_sales(sales).select(
        "region", upper_name("customer_name").alias("customer"),
        parse_amount("total_amount").alias("amount")) \
        .groupBy("region", "customer").agg(F.sum("amount").alias("revenue")) \
        .filter(F.col("revenue").isNotNull())
    ranked = top_k_per_group(per_pair, "region", [F.col("revenue").desc(), F.col("customer").asc()],
                             k, salt_col="customer")
    return ranked.select("region", F.col("rank").cast("int").alias("rank"), "customer", "revenue")


def run_top_customers_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_customers_per_region(_sales(spark, tables_dir))


def distinct_customers_per_region(sales: DataFrame) -> DataFrame:
    """Exact distinct upper-cased customers and line count per exact region text."""
    return complete_sales(sales).groupBy("region").agg(
        F.countDistinct(upper_name("customer_name")).alias("customers"),
        F.count(F.lit(1)).alias("lines"))


def run_distinct_customers_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_customers_per_region(_sales(spark, tables_dir))


def approx_distinct_customers_per_region(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per region; fixed-size state per region."""
    return complete_sales(sales).groupBy("region").agg(
        F.approx_count_distinct(upper_name("customer_name"), rsd).cast("long").alias("approx_customers"))


def run_approx_distinct_customers_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_customers_per_region(_sales(spark, tables_dir))


def sale_amount_quantiles(sales: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of numeric amounts per region."""
    amounts = complete_sales(sales).select("region", parse_amount("total_amount").alias("amount"))
    return approx_quantiles(amounts, "region", "amount", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def run_sale_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_amount_quantiles(_sales(spark, tables_dir))


# --- spelling variants ----------------------------------------------------------------------

def _variants(counted: DataFrame, key_col: str) -> DataFrame:
    """Keep (key, spelling) rows whose key has at least two distinct spellings.

    ``counted`` already holds one row per spelling, so the window sees few rows per key.
    """
    w = Window.partitionBy(key_col)
    return counted.withColumn("_n", F.count(F.lit(1)).over(w)).filter(F.col("_n") >= 2).drop("_n")


def customer_name_variants(sales: DataFrame) -> DataFrame:
    """Raw name spellings that collapse to one customer once case and edge spaces are ignored."""
    counted = sales.filter(F.col("customer_name").isNotNull()) \
        .groupBy(F.col("customer_name").alias("spelling")).agg(F.count(F.lit(1)).alias("lines")) \
        .withColumn("name_key", upper_name(trim_ws("spelling"))) \
        .filter(F.col("name_key") != "")
    return _variants(counted, "name_key").select("name_key", "spelling", "lines")


def run_customer_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_name_variants(_sales(spark, tables_dir))


@F.pandas_udf(T.StringType())
def _nfkc(text):
    import unicodedata
    return text.map(lambda s: None if s is None else unicodedata.normalize("NFKC", s))


def region_name_variants(sales: DataFrame) -> DataFrame:
    """Raw region spellings that name the same region once width, case and edge spaces are ignored.

    NFKC normalisation has no built-in Spark expression, so it runs as an Arrow-batched pandas
    UDF - but only on the distinct spellings, after the lines have been counted per spelling.
    """
    counted = sales.filter(F.col("region").isNotNull()) \
        .groupBy(F.col("region").alias("spelling")).agg(F.count(F.lit(1)).alias("lines")) \
        .withColumn("region_key", F.lower(trim_ws(_nfkc("spelling"))))
    return _variants(counted, "region_key").select("region_key", "spelling", "lines")


def run_region_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return region_name_variants(_sales(spark, tables_dir))


# --- delivery quality -----------------------------------------------------------------------

SALES_KEY = ("file_name", "line_no")


def run_sales_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each (file, line) of the landed sales once as a Parquet table; return it."""
    out = new_run_dir(spark, "sales_dedup")
    parquet_overwrite(dedup_by_key(_sales(spark, tables_dir), SALES_KEY), out)
    return spark.read.parquet(out)


def sales_quality_report(sales: DataFrame) -> DataFrame:
    """Per landed file: lines, incomplete lines, bad dates, bad amounts and re-delivered lines."""
    complete = all_present(SALES_TEXT_FIELDS)
    return sales.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~complete).alias("incomplete_lines"),
        F.count_if(complete & ~is_strict_date_text("sale_date")).alias("bad_date_lines"),
        F.count_if(complete & ~is_amount_text("total_amount")).alias("bad_amount_lines"),
        (F.count(F.lit(1)) - F.countDistinct("line_no")).alias("duplicate_lines"),
    )


def run_sales_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_quality_report(_sales(spark, tables_dir))


def late_sales(sales: DataFrame, max_lag_days: int = 7) -> DataFrame:
    """Lines landed more than ``max_lag_days`` UTC days after their (strict) sale date.

    The row filter runs before de-duplication, so only late lines are shuffled.
    """
    dated = sales.withColumn("sale_date", parse_strict_date("sale_date")) \
        .filter(F.col("sale_date").isNotNull()) \
        .withColumn("lag_days", F.datediff(utc_date("landed_at"), F.col("sale_date"))) \
        .filter(F.col("lag_days") > max_lag_days)
    return dedup_by_key(dated, SALES_KEY).select(
        "file_name", "line_no", "region", "total_amount", "sale_date", "landed_at",
        F.col("lag_days").cast("int"))


def run_late_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_sales(_sales(spark, tables_dir))


def unique_dated_sales(sales: DataFrame) -> DataFrame:
    """Complete lines with a strict date, once per (file, line) however often the file landed."""
    return dedup_by_key(complete_sales(sales), SALES_KEY) \
        .withColumns({"sale_date": parse_strict_date("sale_date"), "amount": parse_amount("total_amount")}) \
        .filter(F.col("sale_date").isNotNull())


def revenue_restatements(sales: DataFrame) -> DataFrame:
    """How each region's revenue of a sale day grew as further files landed."""
    landed = unique_dated_sales(sales).groupBy("region", "sale_date", utc_date("landed_at").alias("landed_date")) \
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("revenue_change"))
    so_far = Window.partitionBy("region", "sale_date").orderBy("landed_date")
    return landed.withColumn("revenue", F.sum("revenue_change").over(so_far))


def run_revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_restatements(_sales(spark, tables_dir))


# --- forecast -------------------------------------------------------------------------------

def region_revenue_forecast(sales: DataFrame, horizon_days: int = 7, history_weeks: int = 4) -> DataFrame:
    """Next ``horizon_days`` of daily revenue per region, by seasonal (weekday) averaging.

    All regions are forecast for the same days, those after the last sale day of the whole table.
    The forecast is the mean daily revenue of the same weekday over the last ``history_weeks``
    weeks (fewer where a region is younger), plus half the region's week-over-week trend.  All
    steps are aggregates over the daily totals, so the work scales with regions x days.
    """
    daily = region_daily_revenue(sales).filter(F.col("revenue").isNotNull())
    daily = with_scalars(daily, daily.agg(F.max("sale_date").alias("_last")))
    regions = daily.groupBy("region", "_last").agg(F.min("sale_date").alias("_first")).withColumn(
        "_weeks", F.least(F.lit(history_weeks), F.floor(F.datediff("_last", "_first") / 7) + 1))
    recent = daily.withColumn("_week", F.floor(F.datediff("_last", "sale_date") / 7)).filter(F.col("_week") < history_weeks)
    weekly = recent.groupBy("region", "_week").agg(F.sum("revenue").alias("_wrev"))
    trend = weekly.groupBy("region").agg(
        (F.coalesce(F.regr_slope(F.col("_wrev"), -F.col("_week").cast("double")), F.lit(0.0)) / 7)
        .alias("_daily_trend"))
    profile = recent.groupBy("region", F.dayofweek("sale_date").alias("_dow")).agg(F.sum("revenue").alias("_total"))
    future = regions.withColumn("_h", F.explode(F.sequence(F.lit(1), F.lit(horizon_days)))) \
        .withColumn("forecast_date", F.date_add("_last", F.col("_h"))) \
        .withColumn("_dow", F.dayofweek("forecast_date"))
    return future.join(profile, ["region", "_dow"], "left").join(trend, "region", "left") \
        .select("region", "forecast_date",
                F.greatest(F.lit(0.0), F.coalesce(F.col("_total") / F.col("_weeks"), F.lit(0.0))
                           + F.col("_h") * F.coalesce("_daily_trend", F.lit(0.0)) * 0.5)
                .alias("forecast_revenue"),
                F.col("_last").alias("history_end"))


def run_region_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return region_revenue_forecast(_sales(spark, tables_dir))
