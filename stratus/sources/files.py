"""File-based sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus import schemas
from stratus.sources.records import quoted_records


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_csv(spark: SparkSession, path: str, schema=None, header: bool = True, multi_line: bool = True,
             null_value: str = "\0", **options) -> DataFrame:
    """Read CSV in the dialect of :mod:`stratus.sinks`: text comes back exactly as it was written.

    Quotes are escaped by doubling, fields may hold line breaks, a quoted empty field is an empty
    text and an unquoted one null (``null_value=""``: both null).  Files that may hold line breaks can't be split over tasks;
    for huge files known to have none, pass ``multi_line=False``.
    """
    reader = spark.read.options(header=header, multiLine=multi_line, escape='"', nullValue=null_value, **options)
    return (reader if schema is None else reader.schema(schema)).csv(path)


def csv_scan(spark: SparkSession, path: str, schema=None, multi_line: bool = True, split_bytes: int = 128 << 20) -> DataFrame:
    """Read CSV files with a header row, every field as text; empty fields, quoted or not, become null.

    No schema inference (which would need an extra pass over the data): columns come from the
    header, all strings, unless an explicit ``schema`` is given.  Short lines yield nulls in
    their missing trailing fields and extra fields are ignored.

    Where fields may hold line breaks (``multi_line``), files of up to ``split_bytes`` are read by
    one task each.  If one is larger, all are read in byte ranges (:mod:`stratus.sources.records`),
    with the same result; records then have to end with a line feed.
    """
    options = {} if schema is None else {"enforceSchema": False}
    whole = read_csv(spark, path, schema, multi_line=multi_line, null_value="", **options)
    if not multi_line or (largest_file(spark, path) or 0) <= split_bytes:
        return whole
    fields = T.StructType([T.StructField(f"c{i}", field.dataType) for i, field in enumerate(whole.schema)])
    parsed = F.from_csv("record", F.lit(fields.toDDL()), {"multiLine": "true", "escape": '"', "nullValue": ""})
    return quoted_records(spark, path).filter("NOT header").select(F.inline(F.array(parsed))).toDF(*whole.columns)


def largest_file(spark: SparkSession, path: str) -> int | None:
    """Size in bytes of the largest file at a path; the files are listed, not read."""
    return spark.read.format("binaryFile").load(path).agg(F.max("length")).first()[0]


def order_lines_scan(spark: SparkSession, source, schema=schemas.ORDER_LINES) -> DataFrame:
    """Order-line records from JSON-lines files at a path, or from an in-memory list of rows."""
    if isinstance(source, str):
        return spark.read.schema(schema).json(source)
    return spark.createDataFrame(list(source), schema)
