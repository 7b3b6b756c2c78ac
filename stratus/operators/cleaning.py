"""Row filters, type conversion and de-duplication of raw records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions import parse_amount, parse_strict_date, upper_name

SALES_TEXT_FIELDS = ("customer_name", "region", "sale_date", "total_amount")


def all_present(columns) -> Column:
    """Conjunction of IS NOT NULL over ``columns``.

    Written as plain predicates (not ``na.drop``) so Parquet scans receive them as pushed filters.
    """
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def drop_incomplete(df: DataFrame, columns=None) -> DataFrame:
    """Drop a row if any of ``columns`` (default: every column) is null."""
    return df.filter(all_present(columns or df.columns))


def complete_sales(df: DataFrame) -> DataFrame:
    """Sales lines with all four text fields present; copies are kept."""
    return drop_incomplete(df, SALES_TEXT_FIELDS)


def clean_sales(df: DataFrame) -> DataFrame:
    """Drop incomplete sales lines, then type them in place.

    customer_name is upper-cased (untrimmed), sale_date becomes a date when the text is a strict
    yyyy-MM-dd calendar date and total_amount becomes the double its text denotes.  Lines whose
    date or amount does not parse are kept with a null; column order is unchanged.
    """
    return complete_sales(df).withColumns({
        "customer_name": upper_name("customer_name"),
        "sale_date": parse_strict_date("sale_date"),
        "total_amount": parse_amount("total_amount"),
    })


def dedup_by_key(df: DataFrame, keys) -> DataFrame:
    """One row per key.  For tables whose rows equal in ``keys`` are full copies, this is exact."""
    return df.dropDuplicates(list(keys))
