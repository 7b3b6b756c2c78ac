"""Unit conversion for weather readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratus.functions._util import as_col
from stratus.functions.money import round_half_even

KELVIN_OFFSET = 273.15


def to_fahrenheit(kelvin, places: int = 2) -> Column:
    """Kelvin to Fahrenheit, (K - 273.15) x 9 / 5 + 32 left to right, rounded half-even."""
    k = as_col(kelvin).cast("double")
    return round_half_even((k - F.lit(KELVIN_OFFSET)) * F.lit(9.0) / F.lit(5.0) + F.lit(32.0), places)


def optional_field(struct, name: str) -> Column:
    """A field of a struct that may be absent from the source document: null when missing."""
    return as_col(struct).getField(name)
