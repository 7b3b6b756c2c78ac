"""Pricing of hand-built order lines and the CSV report dialect."""

import os

from stratus.plans import orders

# Made-up order lines: customer, product, price, quantity -> total, discount, final_price.
ROWS = [
    ("Alice", "Laptop", 1200.0, 1, 1200.0, 0.1, 1080.0),
    ("Bob", "Mouse", 25.0, 3, 75.0, 0.0, 75.0),
    ("Charlie", "Keyboard", 80.0, 2, 160.0, 0.1, 144.0),
    ("c1", "p1", 50.0, 2, 100.0, 0.0, 100.0),
    ("c2", "p2", 101.0, 1, 101.0, 0.1, 90.9),
    ("c3", "p3", 100.35, 1, 100.35, 0.1, 90.31),
    ("c4", "p4", 60.0, -2, -120.0, 0.0, -120.0),
    ("c5", "p5", None, 2, None, None, None),
    ("c6, \"quoted\"", " padded ", 10.0, None, None, None, None),
]


def _lines(spark):
    data = [(i, 1, c, p, pr, q, None) for i, (c, p, pr, q, *_) in enumerate(ROWS)]
    return spark.createDataFrame(data, "order_id long, line_no int, customer string, product string, "
                                       "price double, quantity long, ordered_at timestamp")


def test_pricing(spark):
    got = {r["customer"]: (r["total"], r["discount"], r["final_price"])
           for r in orders.sales_report(_lines(spark)).collect()}
    assert got == {c: (t, d, f) for c, _, _, _, t, d, f in ROWS}


def test_report_dialect(spark, scratch):
    out = f"{scratch}/report"
    orders.sales_report_job(_lines(spark), out, single_file=True)
    part = [f for f in os.listdir(out) if f.endswith(".csv")][0]
    raw = open(os.path.join(out, part), "rb").read()
    assert raw.startswith(b"customer,product,quantity,total,discount,final_price\r\n")
    assert b'"c6, ""quoted""", padded ,' in raw
    assert raw.count(b"\r\n") == len(ROWS) + 1
    orders.sales_report_job(_lines(spark).limit(2), out, single_file=True)
    parts = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(parts) == 1 and open(os.path.join(out, parts[0]), "rb").read().count(b"\r\n") == 3


def test_quarantine_reasons(spark):
    data = [(1, 1, "a", "p", None, 1), (2, 1, "a", "p", 1.0, None), (3, 1, "  ", "p", 1.0, 1),
            (4, 1, "a", None, 1.0, 1), (5, 1, "a", "p", 1.0, 0), (6, 1, "a", "p", -1.0, 1),
            (7, 1, "a", "p", 1.0, 1), (7, 1, "a", "p", 1.0, 1)]
    df = spark.createDataFrame([(*d, None) for d in data], "order_id long, line_no int, customer string, "
                               "product string, price double, quantity long, ordered_at timestamp")
    passing, rejected = orders.split_order_lines(df)
    reasons = {r["order_id"]: r["reason"] for r in rejected.collect()}
    assert reasons == {1: "missing_price", 2: "missing_quantity", 3: "missing_customer",
                       4: "missing_product", 5: "non_positive_quantity", 6: "negative_price"}
    assert passing.count() == 2
