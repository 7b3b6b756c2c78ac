"""Scheduled runs as a data source, for batch and stream reads.

``run_schedule`` yields a row per run that is due and per bucket of work.  Its stream offset is the
number of runs handed out, kept in the query's checkpoint, so a restarted stream goes on with the
first run not yet processed, however long it was down.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


class Runs(InputPartition):
    """The runs numbered from ``first`` up to ``end`` (excluded), for one bucket."""

    def __init__(self, bucket: int, first: int, end: int):
        self.bucket, self.first, self.end = bucket, first, end


class _Schedule:
    def __init__(self, options: dict):
        self.start = datetime.fromisoformat(options["start"]).timestamp()
        self.until = datetime.fromisoformat(options["until"]).timestamp() if "until" in options else None
        self.seconds = int(options.get("everySeconds", 300))
        self.buckets = int(options.get("buckets", 1))

    def due(self) -> int:
        """Number of runs from the start up to now, or up to the end of the schedule if that is past."""
        now = time.time() if self.until is None else min(time.time(), self.until)
        return max(0, int((now - self.start) // self.seconds) + 1)

    def planned(self, first: int, end: int) -> list[Runs]:
        return [Runs(bucket, first, end) for bucket in range(self.buckets if first < end else 0)]

    def read(self, partition: Runs) -> Iterator[tuple]:
        for number in range(partition.first, partition.end):
            yield _EPOCH + timedelta(seconds=self.start + number * self.seconds), partition.bucket


class _BatchRuns(_Schedule, DataSourceReader):
    def partitions(self) -> list[Runs]:
        return self.planned(0, self.due()) or [Runs(0, 0, 0)]


class _StreamRuns(_Schedule, DataSourceStreamReader):
    def initialOffset(self) -> dict:
        return {"runs": 0}

    def latestOffset(self) -> dict:
        return {"runs": self.due()}

    def partitions(self, start: dict, end: dict) -> list[Runs]:
        return self.planned(start["runs"], end["runs"])


class RunSchedule(DataSource):
    """Options: ``start`` and ``until`` (ISO times with offset; until defaults to now), ``everySeconds``, ``buckets``."""

    @classmethod
    def name(cls) -> str:
        return "run_schedule"

    def schema(self) -> str:
        return "run_at timestamp, bucket int"

    def reader(self, schema) -> DataSourceReader:
        return _BatchRuns(self.options)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _StreamRuns(self.options)


def scheduled_runs(spark: SparkSession, start: str, until: str | None = None, every_seconds: int = 300,
                   buckets: int = 1, stream: bool = False) -> DataFrame:
    """Every run due since ``start`` as ``run_at``, once per ``bucket``; as a stream, each run once over all restarts."""
    spark.dataSource.register(RunSchedule)
    reader = (spark.readStream if stream else spark.read).format("run_schedule") \
        .options(start=start, everySeconds=every_seconds, buckets=buckets)
    return (reader if until is None else reader.option("until", until)).load()
