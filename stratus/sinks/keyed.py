"""Keyed upserts into a table kept as numbered full versions.

A table at ``path`` holds folders ``v=<version>``, each a complete Parquet copy of the table;
the highest version with a ``_SUCCESS`` marker is current.  A merge reads the version before
its own number and writes its own, so running the same batch number again rewrites the same
version from the same input and leaves the result unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Version numbers at ``path`` whose write finished."""
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    versions = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith(_PREFIX) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            versions.append(int(name[len(_PREFIX):]))
    return sorted(versions)


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/{_PREFIX}{version:012d}"


def read_version(spark: SparkSession, path: str, schema, before: int | None = None) -> DataFrame:
    """The latest committed version (below ``before`` if given), or an empty frame."""
    versions = [v for v in committed_versions(spark, path) if before is None or v < before]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(path, versions[-1]))


def merge_keyed(spark: SparkSession, path: str, updates: DataFrame, keys, merged: list[Column],
                version: int) -> DataFrame:
    """Upsert ``updates`` into the keyed table at ``path`` as version ``version``.

    Rows of the previous version whose key is absent from ``updates`` are carried over as they
    are; for keys present, the previous row and the update rows are combined by the aggregate
    expressions ``merged`` (for example a sum, or the row with the newest observation).  Only
    changed keys go through the aggregation.  Returns the new version as a DataFrame.
    """
    keys = list(keys)
    previous = read_version(spark, path, updates.schema, before=version)
    touched = updates.select(*keys).distinct()
    untouched = previous.join(touched, keys, "left_anti")
    combined = previous.join(touched, keys, "left_semi").unionByName(updates) \
        .groupBy(*keys).agg(*merged)
    combined = combined.select(*updates.columns)
    untouched.unionByName(combined).write.mode("overwrite").parquet(version_path(path, version))
    return spark.read.schema(updates.schema).parquet(version_path(path, version))
