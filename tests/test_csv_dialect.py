"""Text survives the CSV files of the sales jobs exactly.  The texts are made up for the test."""

import random
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stratus.plans import orders, sales
from stratus.session import session_setting
from stratus.sinks import csv_overwrite, snapshot_csv
from stratus.sources import csv_scan, read_csv

REGIONS = ['say "hi"', 'a,"b"', "two\nlines", " padded ", "back\\slash", "plain"]


def test_region_revenue_keeps_region_text(spark, scratch):
    rows = [("Ann", region, "2026-01-02", "2.5") for region in REGIONS]
    lines = spark.createDataFrame(rows, "customer_name string, region string, sale_date string, total_amount string")
    lines.write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{scratch}/landed")
    got = sales.region_revenue_csv_job(spark, f"{scratch}/landed", f"{scratch}/out")
    assert sorted(map(tuple, got.collect())) == sorted((region, 2.5) for region in REGIONS)


def test_report_tells_empty_text_from_null(spark, scratch):
    df = spark.createDataFrame([("", None, 1), (None, "", 2)], "customer string, product string, quantity long")
    csv_overwrite(df, f"{scratch}/t")
    assert sorted(map(tuple, read_csv(spark, f"{scratch}/t", df.schema, header=False).collect()), key=lambda r: r[2]) == [("", None, 1), (None, "", 2)]
    lines = df.withColumns({"price": F.lit(2.0)})
    orders.sales_report_job(lines, f"{scratch}/report")
    assert read_csv(spark, f"{scratch}/report", orders.sales_report(lines).schema, lineSep="\r\n").filter("customer = ''").count() == 1


def test_large_snapshot_is_written_by_several_tasks(spark, scratch):
    rows = spark.range(1000).withColumn("run_stamp", F.lit("20260101_000000"))
    snapshot_csv(rows, f"{scratch}/s", rows_per_file=250)
    written = read_csv(spark, f"{scratch}/s")
    assert written.count() == 1000 and len(written.inputFiles()) > 1


def messy_csv(seed, records):
    """Made-up CSV text with line breaks, delimiters and stray quotes in its fields."""
    rng = random.Random(seed)
    lines = ["a,b,c"]
    for _ in range(records):
        fields = []
        for _ in range(3):
            text = "".join(rng.choice('ab ,\n"é') for _ in range(rng.choice([0, 1, 3, 9, 30])))
            bare = text.replace(",", "").replace("\n", "").lstrip('"')
            fields.append(bare if rng.random() < 0.2 else '"' + text.replace('"', '""') + '"')
        lines.append(",".join(fields))
    return "\n".join(lines)


@pytest.mark.parametrize("cut", [5, 64, 1000])
def test_files_cut_anywhere_give_the_same_records(spark, scratch, cut):
    for name in range(3):
        Path(f"{scratch}/{name}.csv").write_text(messy_csv(name, 60) + "\n" * name, encoding="utf-8")
    whole = csv_scan(spark, scratch)
    want = sorted(map(str, whole.collect()))
    settings = {"spark.sql.files.maxPartitionBytes": str(cut), "spark.sql.files.openCostInBytes": "0", "spark.sql.files.minPartitionNum": "1"}
    with ExitStack() as changed:
        for name, value in settings.items():
            changed.enter_context(session_setting(spark, name, value))
        split = csv_scan(spark, scratch, split_bytes=10)
        assert split.columns == whole.columns and len(want) > 150
        assert sorted(map(str, split.collect())) == want
        assert split.rdd.getNumPartitions() > 3


def test_split_files_may_have_carriage_returns_and_given_columns(spark, scratch):
    Path(f"{scratch}/x.csv").write_bytes(b'n,t\r\n1,"x\r\ny"\r\n\r\n2,\r\n')
    got = csv_scan(spark, scratch, schema="n int, t string", split_bytes=1).collect()
    assert sorted(map(tuple, got)) == [(1, "x\r\ny"), (2, None)]
