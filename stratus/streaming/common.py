"""Shared streaming plumbing: landing-folder sources and trigger handling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def read_landing(spark: SparkSession, path: str, schema, fmt: str = "parquet",
                 files_per_trigger: int | None = None, **options) -> DataFrame:
    """A streaming DataFrame over files landing in ``path``; each file is read once.

    Files are taken oldest first; ``files_per_trigger`` bounds the size of one micro-batch.
    """
    reader = spark.readStream.schema(schema).format(fmt).options(**options)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(path)


def start(writer: DataStreamWriter, checkpoint: str, every: str | None = None,
          available_now: bool = False) -> StreamingQuery:
    """Start ``writer`` with its checkpoint and trigger.

    ``available_now=True`` processes everything that has landed (in as many micro-batches as the
    source limits allow) and stops - the mode for scheduled catch-up runs and tests.  Otherwise
    the query runs continuously, one micro-batch every ``every``.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif every:
        writer = writer.trigger(processingTime=every)
    return writer.start()


def await_idle(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait until an ``availableNow`` query finishes; re-raise its failure if it failed."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
