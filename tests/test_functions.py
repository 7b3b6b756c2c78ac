"""Scalar functions against Python's own semantics (round, datetime, str.upper)."""

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import stratus.functions as S


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=50, max_size=300))
def test_round_half_even_matches_python_round(spark, values):
    # Thousandths and Kelvin conversions are where decimal-first rounding goes wrong.
    values = values + [2.675, 0.125, 0.375, -2.675, 100.35 * 0.9, 1234567.125, -0.001, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(S.round_half_even("x")).collect()]
    assert got == [round(v, 2) for v in values]


def test_round_half_even_passes_special_values(spark):
    df = spark.createDataFrame([(float("inf"),), (float("-inf"),), (float("nan"),), (None,)], "x double")
    got = [r[0] for r in df.select(S.round_half_even("x")).collect()]
    assert got[0] == float("inf") and got[1] == float("-inf") and math.isnan(got[2]) and got[3] is None


def test_fahrenheit_of_sample_readings(spark):
    kelvin = [299.80, 299.65, 299.63, 304.20, 311.20, 298.79, 301.05, 303.74, 304.93]
    df = spark.createDataFrame([(k,) for k in kelvin], "k double")
    got = [r[0] for r in df.select(S.to_fahrenheit("k")).collect()]
    assert got == [79.97, 79.7, 79.66, 87.89, 100.49, 78.15, 82.22, 87.06, 89.2]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(min_value=-2_000_000_000, max_value=4_000_000_000),
                          st.integers(min_value=-50400, max_value=50400)), min_size=20, max_size=200))
def test_offset_times_match_datetime(spark, pairs):
    pairs = pairs + [(1783557464, -18000), (1783557464, 0), (1783557464, 20700), (1783557464, -12600),
                     (1783557464, 3601), (1772954108, 0)]
    df = spark.createDataFrame(pairs, "e long, o int")
    got = df.select(S.format_offset_time("e", "o").alias("t"), S.local_date("e", "o").alias("d")).collect()
    for (e, o), row in zip(pairs, got):
        want = dt.datetime.fromtimestamp(e, dt.timezone(dt.timedelta(seconds=o)))
        assert row["t"] == want.isoformat(sep=" ")
        assert row["d"] == want.date()


def test_run_stamp_is_utc_whatever_the_session_zone(spark):
    # The session fixture runs in America/New_York; 2026-03-08 is a daylight-saving change there.
    df = spark.createDataFrame([("2026-03-08T07:15:08.9Z",), ("2026-07-09T00:45:35Z",)], "s string")
    got = [r[0] for r in df.select(S.run_stamp(F.to_timestamp("s"))).collect()]
    assert got == ["20260308_071508", "20260709_004535"]


def test_amount_parsing(spark):
    cases = {" 12.5 ": 12.5, "1,234.50": None, "9d": 9.0, "1.5e+3": 1500.0, "-": None, "n/a": None,
             "-7": -7.0, "abc": None, "42F": 42.0, "+.5": 0.5, "1.2.3": None, "": None, "3dd": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["a"] for r in df.select("s", S.parse_amount("s").alias("a")).collect()}
    assert got == cases


def test_strict_dates(spark):
    cases = {"2026-01-05": dt.date(2026, 1, 5), "2026-1-5": None, "05/01/2026": None,
             "2026-02-30": None, "not-a-date": None, "2024-02-29": dt.date(2024, 2, 29), " 2026-01-05": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["d"] for r in df.select("s", S.parse_strict_date("s").alias("d")).collect()}
    assert got == cases


def test_upper_and_trim_follow_unicode(spark):
    names = ["straße", " ann ", "ǆemal", "ﬁne", "　wide　"]
    df = spark.createDataFrame([(n,) for n in names], "s string")
    got = df.select(S.upper_name("s").alias("u"), S.trim_ws("s").alias("t")).collect()
    assert [r["u"] for r in got] == [n.upper() for n in names]
    assert [r["t"] for r in got] == [n.strip() for n in names]
