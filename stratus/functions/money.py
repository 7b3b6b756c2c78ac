"""Pricing arithmetic for order lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratus.functions._util import as_col

DISCOUNT_THRESHOLD = 100.0
DISCOUNT_RATE = 0.10


def round_half_even(c, places: int = 2) -> Column:
    """Round a double to ``places`` decimals from its exact binary value, halves to even.

    This is what Python's ``round`` does: 2.675 is stored just below 2.675 and rounds to 2.67.
    Spark's ``round``/``bround`` first turn the double into its shortest decimal form and would give
    2.68.  ``format_number`` with a plain pattern formats the exact binary value half-even, and
    the text is read back as a double.  NaN and infinities pass through unchanged.
    """
    c = as_col(c)
    pattern = "0." + "0" * places if places > 0 else "0"
    text = F.call_function("format_number", c, F.lit(pattern))
    special = F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
    return F.when(special, c).otherwise(text.try_cast("double"))


def line_total(price, quantity) -> Column:
    """price x quantity as a double; null if either is null.  Not rounded."""
    return as_col(price).cast("double") * as_col(quantity).cast("double")


def threshold_discount(total, threshold: float = DISCOUNT_THRESHOLD,
                       rate: float = DISCOUNT_RATE) -> Column:
    """``rate`` when the line total is strictly above ``threshold``, else 0.0; null for null."""
    total = as_col(total)
    return F.when(total.isNull(), F.lit(None).cast("double")) \
        .when(total > F.lit(float(threshold)), F.lit(float(rate))) \
        .otherwise(F.lit(0.0))


def net_price(total, discount, places: int = 2) -> Column:
    """total x (1 - discount) in double precision, rounded half-even from the exact binary value."""
    return round_half_even(as_col(total) * (F.lit(1.0) - as_col(discount)), places)


# Python's round(x, places) on a double, under the name the pricing rules use.
round_exact = round_half_even
