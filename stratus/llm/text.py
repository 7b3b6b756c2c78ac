"""Text conventions shared by the operators: what a word is and which rows are held out."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word is a run of characters other than ASCII white space.  ``bytes.split()`` applies the same
#: rule to UTF-8 text, so Python code and SQL expressions agree on every word.
WORD = r"[^\x20\x09-\x0D]+"

_LOWER_ASCII = bytes(range(256)).lower()


def lower_ascii(text: bytes) -> bytes:
    """Lower-case A-Z only; every other byte stays."""
    return text.translate(_LOWER_ASCII)


def utf8(text: Column) -> Column:
    """The UTF-8 bytes of a text; null counts as the empty text."""
    return F.coalesce(text.cast("binary"), F.lit(b""))


def word_count(text: Column) -> Column:
    """Number of words (long); null counts as no words."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def row_key(doc_id: Column, text: Column) -> Column:
    """A number that finds a document again even if its id is missing or used twice; only equal rows share it."""
    return F.xxhash64(doc_id, text)


def fold(doc_id: Column, folds: int = 5) -> Column:
    """Stable fold number of a row: CRC-32 of the id written as text, modulo ``folds``."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds
