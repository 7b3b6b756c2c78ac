"""Each building block run on its own over the input tables.

These jobs apply a single operator - a scalar function, a filter, a parser or a sink - to a
whole table and return what it produces, so that one step of a pipeline can be inspected,
profiled or tested in isolation on real data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import stratus.functions as S
from stratus.operators.aggregate import grouped_sum
from stratus.operators.cleaning import SALES_TEXT_FIELDS, clean_sales, drop_incomplete
from stratus.operators.observations import (
    classify,
    first_condition,
    flatten_observation,
    parse_payload,
    payload,
    valid_responses,
)
from stratus.plans.weather import load_responses
from stratus.session import new_run_dir
from stratus.sinks import (
    csv_overwrite,
    csv_report,
    flat_document_append,
    parquet_overwrite,
    raw_document_append,
    snapshot_csv,
)
from stratus.sources import read_csv, read_table


def _sales(spark, tables_dir):
    return read_table(spark, tables_dir, "sale_records")


def _lines(spark, tables_dir):
    return read_table(spark, tables_dir, "order_lines")


# --- filters, cleaning, aggregation ----------------------------------------------------------

def run_drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_incomplete(_sales(spark, tables_dir), SALES_TEXT_FIELDS)


def run_grouped_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grouped_sum(clean_sales(_sales(spark, tables_dir)), "region", "total_amount", "region_revenue")


# --- scalar functions over the sales and order tables ----------------------------------------

def run_upper_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _sales(spark, tables_dir)
    return df.select("file_name", "line_no", "customer_name", S.upper_name("customer_name").alias("upper_name"))


def run_parse_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _sales(spark, tables_dir)
    return df.select("file_name", "line_no", "sale_date", S.parse_date("sale_date").alias("parsed"),
                     S.parse_strict_date("sale_date").alias("strict"))


def run_parse_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _sales(spark, tables_dir)
    return df.select("file_name", "line_no", "total_amount", S.parse_amount("total_amount").alias("amount"))


def run_line_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _lines(spark, tables_dir)
    return df.select("order_id", "line_no", "price", "quantity", S.line_total("price", "quantity").alias("total"))


def run_threshold_discount(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _lines(spark, tables_dir).withColumn("total", S.line_total("price", "quantity"))
    return df.select("order_id", "line_no", "total", S.threshold_discount("total").alias("discount"))


def run_net_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _lines(spark, tables_dir).withColumn("total", S.line_total("price", "quantity")) \
        .withColumn("discount", S.threshold_discount("total"))
    return df.select("order_id", "line_no", "total", "discount", S.net_price("total", "discount").alias("final_price"))


def run_round_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _lines(spark, tables_dir).withColumn("x", S.line_total("price", "quantity") * F.lit(0.9))
    return df.select("order_id", "line_no", "x", S.round_exact("x").alias("rounded"))


# --- payload functions over the response table -----------------------------------------------

def _parsed(spark, tables_dir):
    return parse_payload(load_responses(spark, tables_dir))


def run_parse_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).select("response_id", "status", "payload")


def run_to_fahrenheit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).select(
        "response_id", payload("main.temp").alias("kelvin"), S.to_fahrenheit(payload("main.temp")).alias("fahrenheit"))


def run_first_condition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).select(
        "response_id", first_condition("main").alias("weather"), first_condition("description").alias("description"))


def run_optional_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).select("response_id", S.optional_field(payload(), "visibility").alias("visibility"))


def run_epoch_to_local(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).select(
        "response_id", payload("dt").alias("dt"), payload("timezone").alias("offset_s"),
        S.epoch_to_local(payload("dt"), payload("timezone")).alias("local_time"))


def run_format_offset_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).select(
        "response_id", S.format_offset_time(payload("dt"), payload("timezone")).alias("recorded_at"))


def run_ingest_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_responses(spark, tables_dir).select(
        "response_id", S.ingest_time("2026-04-01 00:00:00+00:00").alias("created_at"))


def run_run_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_responses(spark, tables_dir).select("response_id", "requested_at",
                                                    S.run_stamp("requested_at").alias("run_stamp"))


def run_flatten_observation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten_observation(valid_responses(load_responses(spark, tables_dir)))


def run_split_invalid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every response, labelled: usable ones get a null reason."""
    return classify(load_responses(spark, tables_dir)).select("response_id", "location_id", "status", "reject_reason")


# --- sinks: write, then read back what was written -------------------------------------------

def run_csv_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "csv_overwrite")
    df = grouped_sum(clean_sales(_sales(spark, tables_dir)), "region", "total_amount", "region_revenue")
    csv_overwrite(df, out)
    return read_csv(spark, out, df.schema, header=False)


def run_parquet_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "parquet_overwrite")
    parquet_overwrite(clean_sales(_sales(spark, tables_dir)), out)
    return spark.read.parquet(out)


def run_csv_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from stratus.plans.orders import sales_report
    out = new_run_dir(spark, "csv_report")
    report = sales_report(_lines(spark, tables_dir))
    csv_report(report, out)
    return read_csv(spark, out, report.schema, lineSep="\r\n")


def run_snapshot_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots keyed by the UTC request day (one folder per day of runs)."""
    out = new_run_dir(spark, "snapshot_csv")
    flat = flatten_observation(valid_responses(load_responses(spark, tables_dir)))
    day_stamp = F.concat(F.substring("run_stamp", 1, 8), F.lit("_000000"))
    rows = flat.withColumn("run_stamp", day_stamp).persist()  # counted, then written
    try:
        snapshot_csv(rows, out)
    finally:
        rows.unpersist()
    return read_csv(spark, out)


def run_raw_document_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "raw_documents")
    docs = valid_responses(load_responses(spark, tables_dir)).select("response_id", "location_id", "body")
    raw_document_append(docs, out)
    return spark.read.parquet(out)


def run_flat_document_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "flat_documents")
    flat_document_append(flatten_observation(valid_responses(load_responses(spark, tables_dir))), out)
    return spark.read.json(out)
