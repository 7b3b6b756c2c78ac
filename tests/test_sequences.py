"""Bucketed sequence operators against a brute-force pandas version, across day boundaries."""

import random

import pandas as pd
from pyspark.sql import functions as F

from stratus.operators.ranking import top_k_per_group
from stratus.operators.sequences import running_count, with_previous


def _rows(seed=3, n=400):
    rnd = random.Random(seed)
    rows, seen = [], set()
    while len(rows) < n:
        key = rnd.choice([1, 1, 1, 1, 2, 3])  # key 1 is hot
        t = rnd.randrange(0, 20 * 86400)
        if (key, t) in seen:
            continue
        seen.add((key, t))
        rows.append((key, t, rnd.choice(["a", "b", None]), rnd.random() < 0.4))
    return rows


def test_with_previous_matches_lag(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k long, t long, v string, f boolean")
    got = {(r["k"], r["t"]): (r["prev_t"], r["prev_v"]) for r in
           with_previous(df, "k", "t", ["v"]).collect()}
    pdf = pd.DataFrame(rows, columns=["k", "t", "v", "f"]).sort_values(["k", "t"])
    pdf["pt"] = pdf.groupby("k")["t"].shift(1)
    pdf["pv"] = pdf.groupby("k")["v"].shift(1)
    for k, t, pt, pv in pdf[["k", "t", "pt", "pv"]].itertuples(index=False):
        want = (None if pd.isna(pt) else int(pt), None if pv is None or (isinstance(pv, float) and pd.isna(pv)) else pv)
        assert got[(k, t)] == want


def test_running_count_matches_cumsum(spark):
    rows = _rows(seed=5)
    df = spark.createDataFrame(rows, "k long, t long, v string, f boolean")
    got = {(r["k"], r["t"]): r["n"] for r in running_count(df, "k", ["t"], "f", "n", "t").collect()}
    pdf = pd.DataFrame(rows, columns=["k", "t", "v", "f"]).sort_values(["k", "t"])
    pdf["n"] = pdf.groupby("k")["f"].cumsum()
    for k, t, n in pdf[["k", "t", "n"]].itertuples(index=False):
        assert got[(k, t)] == n


def test_top_k_with_salting_is_exact(spark):
    rnd = random.Random(9)
    rows = [(rnd.choice(["x", "y"]), f"c{i}", float(rnd.randrange(0, 30))) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, c string, v double")
    got = top_k_per_group(df, "g", [F.col("v").desc(), F.col("c").asc()], 7, salt_col="c", salt_buckets=5)
    got = sorted((r["g"], r["rank"], r["c"]) for r in got.collect())
    pdf = pd.DataFrame(rows, columns=["g", "c", "v"]).sort_values(["g", "v", "c"], ascending=[True, False, True])
    pdf["rank"] = pdf.groupby("g").cumcount() + 1
    want = sorted((g, r, c) for g, c, r in pdf[pdf["rank"] <= 7][["g", "c", "rank"]].itertuples(index=False))
    assert got == want
