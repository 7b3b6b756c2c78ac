"""The revenue job on hand-built CSV landings, including dirty lines."""

import os

from stratus.plans import sales


def _land(path, text):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "sales.csv"), "w", encoding="utf-8") as f:
        f.write(text)


def test_sample_sales_give_two_regions_without_header(spark, scratch):
    _land(f"{scratch}/in", "customer_name,region,sale_date,total_amount\n"
          "john doe,west,2025-01-01,100\njane smith,east,2025-01-02,200\n"
          "mark brown,west,2025-01-03,150\n")
    result = sales.region_revenue_csv_job(spark, f"{scratch}/in", f"{scratch}/out")
    assert sorted(map(tuple, result.collect())) == [("east", 200.0), ("west", 250.0)]
    text = "".join(open(os.path.join(f"{scratch}/out", f)).read()
                   for f in os.listdir(f"{scratch}/out") if f.endswith(".csv"))
    assert "region" not in text and sorted(text.split()) == ["east,200.0", "west,250.0"]


def test_dirty_lines(spark, scratch):
    # Made-up lines covering missing fields, short and long lines, bad dates and amounts.
    _land(f"{scratch}/in", "customer_name,region,sale_date,total_amount\n"
          "ann,west,2025-01-01,100\n,west,2025-01-02,50\nbo,,2025-01-02,50\ncy,east,,50\n"
          "di,east,2025-01-03,\n\"\",east,2025-01-03,7\nivy,east\ned,east,not-a-date,30\n"
          "flo,north,2025-01-04,abc\ngus,West,2025-01-05,5\nhal,west,2025-01-06,-20.5\n"
          " ,west,2025-01-07,1\njo,east,2025-01-08,2,extra\n")
    result = dict(sales.region_revenue_csv_job(spark, f"{scratch}/in", f"{scratch}/out").collect())
    assert result == {"west": 80.5, "east": 32.0, "West": 5.0, "north": None}


def test_rerun_replaces_output(spark, scratch):
    _land(f"{scratch}/in", "customer_name,region,sale_date,total_amount\na,west,2025-01-01,1\n")
    sales.region_revenue_csv_job(spark, f"{scratch}/in", f"{scratch}/out")
    again = sales.region_revenue_csv_job(spark, f"{scratch}/in", f"{scratch}/out")
    assert again.collect() == [("west", 1.0)]


def test_clean_sales_keeps_order_and_types(spark):
    rows = [("f", 2, "straße", "west", "2026-01-05", " 12.50 ", None),
            ("f", 3, "bo", "east", "2026-1-5", "abc", None),
            ("f", 4, None, "east", "2026-01-05", "1", None)]
    df = spark.createDataFrame(rows, "file_name string, line_no int, customer_name string, region string, "
                                     "sale_date string, total_amount string, landed_at timestamp")
    from stratus.operators.cleaning import clean_sales
    out = clean_sales(df)
    assert out.columns == df.columns
    got = [tuple(r) for r in out.select("customer_name", "sale_date", "total_amount").collect()]
    import datetime as dt
    assert sorted(got, key=str) == sorted([("STRASSE", dt.date(2026, 1, 5), 12.5), ("BO", None, None)], key=str)
