"""Text cleaning and parsing of raw, typed-by-hand fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratus.functions._util import as_col

# Leading or trailing Unicode white space.
_EDGE_WS = r"(?U)^\s+|\s+$"

# An amount as typed: optional sign, digits with an optional fraction, an optional exponent and an
# optional single type suffix (d, D, f or F).
AMOUNT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?$"

# A calendar date written strictly as yyyy-MM-dd.
STRICT_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def trim_ws(c) -> Column:
    """Remove leading and trailing white space (any Unicode white space, not just ' ')."""
    return F.regexp_replace(as_col(c), _EDGE_WS, "")


def upper_name(c) -> Column:
    """Upper-case by full Unicode case mapping (``ß`` becomes ``SS``), without trimming."""
    return F.upper(as_col(c))


def is_amount_text(c) -> Column:
    """True when the text, after trimming white space, is a plain decimal number."""
    return trim_ws(c).rlike(AMOUNT_PATTERN)


def parse_amount(c) -> Column:
    """The double an amount text denotes, or null when the text is not a plain number.

    Thousands separators, words and lone signs give null; the job keeps such rows.
    """
    t = trim_ws(c)
    return F.when(t.rlike(AMOUNT_PATTERN), F.regexp_replace(t, "[dDfF]$", "").try_cast("double"))


def parse_date(c, fmt: str = "yyyy-MM-dd") -> Column:
    """Lenient date parse with a pattern; unparseable text gives null instead of failing."""
    return F.try_to_date(as_col(c), fmt)


def is_strict_date_text(c) -> Column:
    """True when the text is yyyy-MM-dd with four, two and two digits and names a real date."""
    c = as_col(c)
    return c.rlike(STRICT_DATE_PATTERN) & F.try_to_date(c, "yyyy-MM-dd").isNotNull()


def parse_strict_date(c) -> Column:
    """The date of a strict yyyy-MM-dd text, else null (so 2026-1-5 and 2026-02-30 give null)."""
    c = as_col(c)
    return F.when(c.rlike(STRICT_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
