"""Brute-force checks for jobs that SQL cannot state: NFKC spelling variants and RFM segments."""

import os
import unicodedata
from collections import Counter, defaultdict

import pandas as pd
import pytest

from stratus.plans import orders, sales


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_region_name_variants_match_python(spark, data_root, dataset):
    tables = os.path.join(data_root, dataset)
    regions = pd.read_parquet(f"{tables}/sale_records.parquet", columns=["region"])["region"]
    counts = Counter(r for r in regions if r is not None)
    by_key = defaultdict(dict)
    for spelling, n in counts.items():
        by_key[unicodedata.normalize("NFKC", spelling).strip().lower()][spelling] = n
    want = sorted((k, s, n) for k, spellings in by_key.items() if len(spellings) >= 2
                  for s, n in spellings.items())
    got = sorted(tuple(r) for r in sales.run_region_name_variants(spark, tables).collect())
    assert got == want


def test_customer_segments_are_consistent(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    seg = orders.run_customer_segments(spark, tables).toPandas()
    summary = orders.run_customer_order_summary(spark, tables).toPandas()
    assert sorted(seg["customer"].fillna("<null>")) == sorted(summary["customer"].fillna("<null>"))
    for col in ("r_score", "f_score", "m_score"):
        assert seg[col].between(1, 5).all()
    total = seg["r_score"] + seg["f_score"] + seg["m_score"]
    expected = pd.cut(total, [0, 4, 6, 9, 12, 15], labels=orders.SEGMENTS).astype(str)
    assert (seg["segment"] == expected).all()
    # Higher spend never gets a lower monetary score.
    ordered = seg.sort_values("monetary")
    assert ordered["m_score"].is_monotonic_increasing
