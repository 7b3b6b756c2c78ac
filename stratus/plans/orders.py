"""Order-line jobs: the priced sales report and the order, customer and product views over it.

Input is the order-line table ``order_id, line_no, customer, product, price, quantity,
ordered_at``.  A record can be delivered more than once; rows equal in (order_id, line_no) are
copies, so views that count lines keep one row per (order_id, line_no).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import types as T
from pyspark.sql import functions as F

from stratus import schemas
from stratus.functions import trim_ws, upper_name, utc_date
from stratus.operators.aggregate import approx_quantiles, with_scalars
from stratus.operators.cleaning import dedup_by_key
from stratus.operators.pricing import price_lines
from stratus.plans.sales import unique_dated_sales
from stratus.session import new_run_dir, reliable_checkpoint
from stratus.sinks import csv_report, parquet_overwrite
from stratus.sources import read_csv, read_table

TABLE = "order_lines"
LINE_KEY = ("order_id", "line_no")
REPORT_COLUMNS = ["customer", "product", "quantity", "total", "discount", "final_price"]


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TABLE)


def priced_unique_lines(lines: DataFrame) -> DataFrame:
    """One priced row per (order_id, line_no)."""
    return price_lines(dedup_by_key(lines, LINE_KEY))


# --- the report -----------------------------------------------------------------------------

def sales_report(lines: DataFrame) -> DataFrame:
    """One priced row per input row (copies included); price itself is projected away."""
    return price_lines(lines).select(*REPORT_COLUMNS)


def sales_report_job(lines: DataFrame, report_path: str, single_file: bool = False) -> None:
    """Write the priced report as CSV (header, CRLF), replacing the previous report."""
    csv_report(sales_report(lines), report_path, single_file=single_file)


def run_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "sales_report")
    sales_report_job(_lines(spark, tables_dir), out)
    schema = T.StructType([schemas.ORDER_LINES["customer"], schemas.ORDER_LINES["product"],
                           schemas.ORDER_LINES["quantity"],
                           T.StructField("total", T.DoubleType()),
                           T.StructField("discount", T.DoubleType()),
                           T.StructField("final_price", T.DoubleType())])
    return read_csv(spark, out, schema, lineSep="\r\n")


# --- per order, customer, product and day ---------------------------------------------------

def order_totals(lines: DataFrame) -> DataFrame:
    """Per order: customer of its first line, first order time, lines, discounted lines, gross, net."""
    priced = priced_unique_lines(lines)
    return priced.groupBy("order_id").agg(
        F.min_by("customer", "line_no").alias("customer"),
        F.min("ordered_at").alias("ordered_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("discount") > 0).alias("discounted_lines"),
        F.sum("total").alias("gross"),
        F.sum("final_price").alias("net"))


def run_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_totals(_lines(spark, tables_dir))


def customer_order_summary(lines: DataFrame) -> DataFrame:
    """Per trimmed, upper-cased customer: orders, lines, gross, net and discount received."""
    priced = priced_unique_lines(lines).withColumn("customer", upper_name(trim_ws("customer")))
    return priced.groupBy("customer").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("total").alias("gross"),
        F.sum("final_price").alias("net")) \
        .withColumn("discount_given", F.col("gross") - F.col("net"))


def run_customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_order_summary(_lines(spark, tables_dir))


def product_discount_impact(lines: DataFrame) -> DataFrame:
    """Per exact product text: lines, units, discounted lines, gross, net and share given away."""
    priced = priced_unique_lines(lines)
    agg = priced.groupBy("product").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.count_if(F.col("discount") > 0).alias("discounted_lines"),
        F.sum("total").alias("gross"),
        F.sum("final_price").alias("net"))
    return agg.withColumn("discount_share", F.when(
        F.col("gross").isNotNull() & (F.col("gross") != 0),
        (F.col("gross") - F.col("net")) / F.col("gross")))


def run_product_discount_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_discount_impact(_lines(spark, tables_dir))


def top_products(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with the highest net revenue (ties: product ascending).

    The ordered limit runs as a per-partition top-k followed by a merge of k rows per partition.
    """
    per_product = priced_unique_lines(lines).filter(F.col("product").isNotNull()) \
        .groupBy("product").agg(F.sum("final_price").alias("net"), F.count(F.lit(1)).alias("lines")) \
        .filter(F.col("net").isNotNull())
    top = per_product.orderBy(F.col("net").desc(), F.col("product").asc()).limit(k)
    # At most k rows remain, so numbering them in one window partition is cheap.
    w = Window.orderBy(F.col("net").desc(), F.col("product").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product", "net", "lines")


def run_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_products(_lines(spark, tables_dir))


def daily_order_value(lines: DataFrame) -> DataFrame:
    """Per UTC order day: distinct orders, lines, gross and net."""
    priced = priced_unique_lines(lines).withColumn("order_date", utc_date("ordered_at"))
    return priced.groupBy("order_date").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("total").alias("gross"),
        F.sum("final_price").alias("net"))


def run_daily_order_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_order_value(_lines(spark, tables_dir))


def order_value_quantiles(lines: DataFrame) -> DataFrame:
    """Approximate median and 95th percentile of final line price per UTC day."""
    priced = priced_unique_lines(lines).withColumn("order_date", utc_date("ordered_at"))
    return approx_quantiles(priced, "order_date", "final_price", {"p50": 0.5, "p95": 0.95})


def run_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_value_quantiles(_lines(spark, tables_dir))


def run_order_lines_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (order_id, line_no), all columns unchanged."""
    return dedup_by_key(_lines(spark, tables_dir), LINE_KEY)


def product_pairs(lines: DataFrame) -> DataFrame:
    """Products bought together: orders holding both, orders holding each, and lift over chance."""
    baskets = reliable_checkpoint(lines.filter(F.col("product").isNotNull()).select("order_id", "product").distinct())
    orders = baskets.groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    pairs = baskets.withColumnRenamed("product", "product_a").join(baskets.withColumnRenamed("product", "product_b"), "order_id") \
        .filter("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    counted = pairs.join(orders.toDF("product_a", "orders_a"), "product_a").join(orders.toDF("product_b", "orders_b"), "product_b")
    return with_scalars(counted, baskets.agg(F.countDistinct("order_id").alias("_n"))).select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together").cast("double") * F.col("_n") / (F.col("orders_a") * F.col("orders_b"))).alias("lift"))


def run_product_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_pairs(_lines(spark, tables_dir))


def sales_order_reconciliation(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Per customer and month: what landed sales and the order system each recorded, and the difference."""
    sold = unique_dated_sales(sales).select(
        F.col("customer_name").alias("customer"), F.trunc("sale_date", "month").alias("month"),
        F.lit(1).alias("sold"), "amount", F.lit(None).cast("double").alias("final_price"))
    ordered = priced_unique_lines(lines).select(
        "customer", F.trunc(utc_date("ordered_at"), "month").alias("month"),
        F.lit(0).alias("sold"), F.lit(None).cast("double").alias("amount"), "final_price")
    both = sold.unionByName(ordered).withColumn("customer", upper_name(trim_ws("customer"))).filter("customer <> ''")
    return both.groupBy("customer", "month").agg(
        F.sum("sold").alias("sales_lines"), F.sum(1 - F.col("sold")).alias("ordered_lines"),
        F.sum("amount").alias("sales_revenue"), F.sum("final_price").alias("ordered_net")) \
        .withColumn("difference", F.coalesce("sales_revenue", F.lit(0.0)) - F.coalesce("ordered_net", F.lit(0.0)))


def run_sales_order_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_order_reconciliation(read_table(spark, tables_dir, "sale_records"), _lines(spark, tables_dir))


# --- quarantine -----------------------------------------------------------------------------

def _blank(c: str):
    return F.col(c).isNull() | (trim_ws(c) == "")


def quarantine_reason():
    """The first failing check of an order line, or null when it passes every check."""
    return F.when(F.col("price").isNull(), "missing_price") \
        .when(F.col("quantity").isNull(), "missing_quantity") \
        .when(_blank("customer"), "missing_customer") \
        .when(_blank("product"), "missing_product") \
        .when(F.col("quantity") <= 0, "non_positive_quantity") \
        .when(F.col("price") < 0, "negative_price")


def split_order_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing lines, quarantined lines with ``reason``); copies kept on both sides."""
    tagged = lines.withColumn("reason", quarantine_reason())
    passing = tagged.filter(F.col("reason").isNull()).drop("reason")
    rejected = tagged.filter(F.col("reason").isNotNull()) \
        .select("order_id", "line_no", "price", "quantity", "reason")
    return passing, rejected


def run_order_lines_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write passing and quarantined lines to separate tables; return the quarantined ones.

    The input is tagged once and cached by the write of the first output, so both outputs come
    from one scan of the source.
    """
    out = new_run_dir(spark, "order_lines_quarantine")
    passing, rejected = split_order_lines(_lines(spark, tables_dir))
    parquet_overwrite(passing, f"{out}/passing")
    parquet_overwrite(rejected, f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


# --- segmentation ---------------------------------------------------------------------------

SEGMENTS = ["dormant", "occasional", "regular", "loyal", "champion"]


def customer_segments(lines: DataFrame, as_of=None) -> DataFrame:
    """RFM segmentation of customers from their priced order history.

    Recency (days since the last order), frequency (distinct orders) and monetary value (net)
    are each scored 1-5 by quintile over all customers, using approximate quantile cut points
    computed by one aggregate, so no customer-wide sort or single-partition window is needed.
    The segment follows the total score.
    """
    summary = customer_order_summary(lines)
    last = priced_unique_lines(lines).withColumn("customer", upper_name(trim_ws("customer"))) \
        .groupBy("customer").agg(F.max("ordered_at").alias("last_ordered_at"))
    # Null-safe: lines without a customer form one group like any other.
    cust = summary.join(last.withColumnRenamed("customer", "_customer"),
                        F.col("customer").eqNullSafe(F.col("_customer")), "left").drop("_customer") \
        .withColumn("monetary", F.coalesce("net", F.lit(0.0)))
    if as_of is None:
        # One-row aggregate joined back as a broadcast: the latest order time of all customers.
        cust = with_scalars(cust, cust.agg(F.max("last_ordered_at").alias("_ref")))
    else:
        cust = cust.withColumn("_ref", F.lit(as_of).cast("timestamp"))
    cust = cust.withColumn("recency_days",
                           F.floor((F.unix_seconds("_ref") - F.unix_seconds("last_ordered_at")) / 86400))
    probs = [0.2, 0.4, 0.6, 0.8]
    cuts = cust.agg(
        F.percentile_approx("recency_days", probs, 1000).alias("_r"),
        F.percentile_approx("orders", probs, 1000).alias("_f"),
        F.percentile_approx("monetary", probs, 1000).alias("_m"))
    cust = with_scalars(cust, cuts)

    def score(col, cuts_col, higher_is_better=True):
        s = F.lit(1)
        for i in range(4):
            s = s + F.when(F.col(col) > F.col(cuts_col)[i], 1).otherwise(0)
        return s if higher_is_better else F.lit(6) - s

    cust = cust.withColumn("r_score", score("recency_days", "_r", higher_is_better=False)) \
        .withColumn("f_score", score("orders", "_f")) \
        .withColumn("m_score", score("monetary", "_m"))
    total = F.col("r_score") + F.col("f_score") + F.col("m_score")
    segment = F.when(total >= 13, SEGMENTS[4]).when(total >= 10, SEGMENTS[3]) \
        .when(total >= 7, SEGMENTS[2]).when(total >= 5, SEGMENTS[1]).otherwise(SEGMENTS[0])
    return cust.select("customer", "orders", "lines", "monetary", "recency_days",
                       "r_score", "f_score", "m_score", segment.alias("segment"))


def run_customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_segments(_lines(spark, tables_dir))
