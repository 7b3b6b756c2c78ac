"""Time helpers that do not depend on the session time zone.

Payload times are epoch seconds with a per-row fixed UTC offset, which no Spark timestamp type
carries.  Wall-clock values are built from integer arithmetic on epoch seconds: the day number
becomes a DATE (``date_from_unix_date``) and the seconds of the day become hours, minutes and
seconds.  Nothing passes through the session time zone, so results are identical whatever
``spark.sql.session.timeZone`` is - including across daylight-saving changes of that zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratus.functions._util import as_col


def _shifted_seconds(epoch_s, offset_s=None) -> Column:
    seconds = as_col(epoch_s).cast("long")
    if offset_s is not None:
        seconds = seconds + as_col(offset_s).cast("long")
    return seconds


def _two(c: Column) -> Column:
    """Zero-padded two-digit text of a small non-negative integer (cheaper than format_string)."""
    return F.lpad(c.cast("string"), 2, "0")


def _split(seconds: Column):
    """(date, hour, minute, second) of a count of seconds since 1970-01-01 00:00:00."""
    days = F.floor(seconds / F.lit(86400))
    sod = seconds - days * F.lit(86400)
    return (F.date_from_unix_date(days.cast("int")), F.floor(sod / F.lit(3600)).cast("int"),
            F.floor(F.pmod(sod, F.lit(3600)) / F.lit(60)).cast("int"), F.pmod(sod, F.lit(60)).cast("int"))


def epoch_to_local(epoch_s, offset_s=None) -> Column:
    """Wall-clock time (TIMESTAMP_NTZ) of epoch seconds at a fixed UTC offset in seconds."""
    d, h, m, s = _split(_shifted_seconds(epoch_s, offset_s))
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), h, m, s)


def local_wall_text(epoch_s, offset_s=None) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of epoch seconds at a fixed UTC offset."""
    d, h, m, s = _split(_shifted_seconds(epoch_s, offset_s))
    return F.concat(d.cast("string"), F.lit(" "), _two(h), F.lit(":"), _two(m), F.lit(":"), _two(s))


def utc_seconds(ts) -> Column:
    """Whole epoch seconds of a timestamp instant, rounded down."""
    return F.floor(F.unix_micros(as_col(ts)) / F.lit(1_000_000))


def utc_wall_clock(ts) -> Column:
    """The UTC wall clock (TIMESTAMP_NTZ, whole seconds) of a timestamp instant."""
    return epoch_to_local(utc_seconds(ts))


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(as_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def local_date(epoch_s, offset_s) -> Column:
    """Calendar date of epoch seconds shifted by a UTC offset."""
    days = F.floor(_shifted_seconds(epoch_s, offset_s) / F.lit(86400))
    return F.date_from_unix_date(days.cast("int"))


def format_offset(offset_s) -> Column:
    """A UTC offset in seconds as ``+HH:MM`` (``+HH:MM:SS`` when not a whole minute)."""
    o = as_col(offset_s).cast("long")
    a = F.abs(o)
    sign = F.when(o < 0, F.lit("-")).otherwise(F.lit("+"))
    hhmm = F.concat(sign, _two(F.floor(a / 3600)), F.lit(":"), _two(F.floor(F.pmod(a, F.lit(3600)) / 60)))
    secs = F.pmod(a, F.lit(60))
    return F.when(o.isNull(), F.lit(None).cast("string")) \
        .when(secs == 0, hhmm) \
        .otherwise(F.concat(hhmm, F.lit(":"), _two(secs)))


def format_offset_time(epoch_s, offset_s) -> Column:
    """Epoch seconds shown at a fixed offset: ``2026-07-08 19:37:44-05:00``."""
    return F.concat(local_wall_text(epoch_s, offset_s), format_offset(offset_s))


def run_stamp(ts) -> Column:
    """A run time as ``yyyyMMdd_HHmmss`` in UTC, the key of a snapshot folder."""
    d, h, m, s = _split(utc_seconds(ts))
    return F.concat(F.date_format(d, "yyyyMMdd"), F.lit("_"), _two(h), _two(m), _two(s))


def ingest_time(run_ts=None) -> Column:
    """The ingest time: the given run time as a literal, else the query's current timestamp."""
    if run_ts is None:
        return F.current_timestamp()
    return F.lit(run_ts).cast("timestamp")
