"""File sinks.  Every writer takes its target path as an argument; nothing is written elsewhere."""

from __future__ import annotations

import os
import re
from itertools import groupby, islice

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# CSV dialect of a spreadsheet-style report: values written as they are (no trimming), quotes
# escaped by doubling, an empty string written as "" and a null as nothing.
_PLAIN_CSV = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

def csv_overwrite(df: DataFrame, path: str) -> None:
    """Replace the folder at ``path`` with CSV parts, without a header row."""
    df.write.mode("overwrite").options(**_PLAIN_CSV).option("header", False).csv(path)


def parquet_overwrite(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path``."""
    df.write.mode("overwrite").parquet(path)


def csv_report(df: DataFrame, path: str, single_file: bool = False, line_sep: str = "\r\n") -> None:
    """Replace the report at ``path``: header, columns in frame order, CRLF line ends.

    The report is a folder of parts written in parallel.  ``single_file=True`` funnels every row
    through one task and is meant only for small reports that a person opens by hand.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**_PLAIN_CSV).option("header", True) \
        .option("lineSep", line_sep).csv(path)


def partitioned_overwrite(df: DataFrame, path: str, partition_cols, fmt: str = "parquet",
                          **options) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds.

    Dynamic partition overwrite: partitions already in the table but absent from ``df`` stay,
    so re-running one run or one day replaces exactly that run or day.
    """
    cols = [partition_cols] if isinstance(partition_cols, str) else list(partition_cols)
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .options(**options).partitionBy(*cols).format(fmt).save(path)


def folder_per_value(df: DataFrame, path: str, col: str, fmt: str = "parquet") -> None:
    """:func:`partitioned_overwrite` by one column with very many values, such as the second of a run.

    ``df`` should be clustered by ``col``; ``fmt`` is ``parquet`` or ``csv`` (with a header).  On a
    local or mounted disk Spark's writer starts several processes for each folder, to set
    permissions.  So where ``path`` starts with ``file:`` and holds nothing yet, the tasks make the
    folders themselves.  Each file appears under its name when it is complete, and a repeated task
    replaces its own files.
    """
    base = "/" + path.removeprefix("file:").lstrip("/")
    if not path.startswith("file:") or (os.path.isdir(base) and os.listdir(base)):
        partitioned_overwrite(df, path, col, fmt=fmt, **({"header": True, **_PLAIN_CSV} if fmt == "csv" else {}))
        return
    os.makedirs(base, exist_ok=True)
    names = [c for c in df.columns if c != col]
    rows = df.select(F.col(col).cast("string"), *names)
    if fmt == "csv":
        line = lambda values: F.to_csv(F.struct(*values), {k: str(v).lower() for k, v in _PLAIN_CSV.items()})
        header = df.sparkSession.range(1).select(line([F.lit(n).alias(n) for n in names])).first()[0]
        rows, save = rows.select(col, line(names)), lambda file, group: _save_lines(file, header, group)
    else:
        schema = df.select(*names).limit(0).toArrow().schema
        save = lambda file, group: _save_parquet(file, schema, group)

    def write(part) -> None:
        name = f"part-{TaskContext.get().partitionId():05d}.{fmt}"
        for value, group in groupby(part, key=lambda row: row[0]):
            folder = f"{base}/{col}={_folder_name(value)}"
            os.makedirs(folder, exist_ok=True)
            unfinished = f"{folder}/.{name}.{TaskContext.get().taskAttemptId()}"
            save(unfinished, group)
            os.replace(unfinished, f"{folder}/{name}")

    rows.sortWithinPartitions(col).foreachPartition(write)


def _folder_name(value: str | None) -> str:
    """A value as Spark writes it in the name of a partition's folder."""
    return re.sub(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda c: f"%{ord(c[0]):02X}", value) if value else "__HIVE_DEFAULT_PARTITION__"


def _save_lines(file: str, header: str, rows) -> None:
    with open(file, "w", encoding="utf-8", newline="") as out:
        out.write(header + "\n")
        out.writelines(row[1] + "\n" for row in rows)


def _save_parquet(file: str, schema: pa.Schema, rows, chunk: int = 10_000) -> None:
    with pq.ParquetWriter(file, schema) as out:
        while part := list(islice(rows, chunk)):
            columns = list(zip(*part))[1:]
            out.write_table(pa.table([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema))


def snapshot_csv(df: DataFrame, base_path: str, stamp_col: str = "run_stamp", rows_per_file: int = 1_000_000) -> None:
    """Add time-stamped CSV snapshots under ``base_path/<stamp_col>=<stamp>/``, with a header.

    Earlier runs stay; writing a stamp again replaces only that stamp's folder.  Rows are
    clustered by stamp first, so a folder gets one file instead of a small one per task.  The rows
    are counted before: a stamp with more than ``rows_per_file`` is dealt to as many tasks as it
    takes.  Both steps read ``df``, so persist it if it is costly to compute.
    """
    pieces = F.ceil(F.col("count") / rows_per_file)
    large = {r[0]: r.pieces for r in df.groupBy(stamp_col).count().filter((F.col("count") > rows_per_file) & F.col(stamp_col).isNotNull())
             .select(stamp_col, pieces.alias("pieces")).collect()}  # at most one for every rows_per_file rows
    folder_per_value(cluster_by(df, stamp_col, pieces=_lookup(large, stamp_col)), base_path, stamp_col, fmt="csv")


def _lookup(values: dict, col: str) -> Column | None:
    """The value of each row's ``col``, 1 where there is none; no column without values."""
    if not values:
        return None
    known = F.create_map(*[F.lit(x) for item in values.items() for x in item])
    return F.coalesce(F.try_element_at(known, F.col(col)), F.lit(1))


def cluster_by(df: DataFrame, *cols: str, pieces: Column | None = None) -> DataFrame:
    """Hash-cluster rows by ``cols`` over the session's shuffle partition count.

    Used before partitioned writes: every output folder is written by at most ``pieces`` tasks (one by default), and
    the explicit partition count keeps the writers parallel (an unnumbered repartition of a small
    input may be coalesced by AQE into one task that then creates every folder in turn).
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    piece = [] if pieces is None else [F.pmod(F.xxhash64(*df.columns), pieces)]
    return df.repartition(n, *cols, *piece)


def raw_document_append(df: DataFrame, target: str | None, body_col: str = "body",
                        run_col: str | None = None, fmt: str = "parquet", **options) -> None:
    """Archive each row's raw document text unchanged, one document per row, repeats kept.

    With ``run_col`` the archive is partitioned by run and a replay of the same run replaces its
    own documents; without it every call appends.  Other columns travel as document metadata.
    ``fmt`` and ``options`` may name a document store's connector.
    """
    if run_col is None:
        df.write.mode("append").format(fmt).options(**options).save(target)
    else:
        partitioned_overwrite(df, target, run_col, fmt=fmt, **options)


def flat_document_append(df: DataFrame, target: str | None, fmt: str = "json", **options) -> None:
    """Append flat records as documents, one per row; JSON files have null fields written out.

    ``fmt`` and ``options`` may name a document store's connector, as for raw documents.
    """
    defaults = {"ignoreNullFields": False} if fmt == "json" else {}
    df.write.mode("append").format(fmt).options(**{**defaults, **options}).save(target)
