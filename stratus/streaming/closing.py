"""Daily revenue that is published once, when its day closes.

Sales land for days that are over, most of them soon.  A day closes when files of more than a
given number of days later have landed; what comes in after that is a correction.  The stream
keeps the sum of every open region and day in its own state, with a timer at the closing time, so
each result is written once and nothing written is read or changed again.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from stratus.functions import parse_amount, parse_strict_date, utc_date
from stratus.session import session_setting
from stratus.sinks import partitioned_overwrite
from stratus.streaming.common import start

CLOSED = "region string, sale_date date, lines long, revenue double"
CORRECTIONS = "region string, sale_date date, file_name string, line_no int, landed_at timestamp, amount double"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class DayClosing(StatefulProcessor):
    """Sums the lines of one region and sale day until the day closes; passes later ones on as corrections.

    The state is one small record per open day, read and written once per batch.
    """

    def __init__(self, max_lag_days: int, allowance_ms: int):
        self.max_lag_days, self.allowance_ms = max_lag_days, allowance_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.total = handle.getValueState("total", "lines long, amounts long, revenue double, published boolean")

    def _closes_at(self, day) -> int:
        midnight = datetime(day.year, day.month, day.day, tzinfo=timezone.utc) + timedelta(days=self.max_lag_days + 1)
        return int(midnight.timestamp() * 1000)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        before = lines, amounts, revenue, published = self.total.get() or (0, 0, 0.0, False)
        for part in rows:
            counted = part["in_time"] & (not published)
            amount = part.loc[counted, "amount"]
            lines, amounts = lines + len(amount), amounts + int(amount.count())
            for value in amount.dropna().tolist():  # one after another: a sum by halves would differ in its last digits
                revenue += value
            if len(amount) < len(part):
                yield part[~counted].drop(columns="in_time").assign(lines=None, revenue=None)
        if lines > before[0]:
            self.total.update((lines, amounts, revenue, published))
            self.handle.registerTimer(self._closes_at(key[1]) - 1)  # timers fire once the watermark is past them
            self.handle.registerTimer(self._closes_at(key[1]) + self.allowance_ms)  # no line in time can come through after that

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        state = self.total.get()
        if state is None:
            return
        lines, amounts, revenue, published = state
        if not published:
            self.total.update((lines, amounts, revenue, True))
            yield pd.DataFrame({"region": [key[0]], "sale_date": [key[1]], "lines": [lines], "revenue": [revenue if amounts else None],
                                "file_name": [None], "line_no": [None], "landed_us": [None], "amount": [None]})
        if expiredTimerInfo.getExpiryTimeInMs() >= self._closes_at(key[1]) + self.allowance_ms:
            self.total.clear()

    def close(self) -> None:
        pass


def daily_revenue_close_stream(lines: DataFrame, out_path: str, corrections_path: str, checkpoint: str, max_lag_days: int = 7,
                               allowance_s: int = 3600, every: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Publish the revenue of each region and sale day once, when the day has closed.

    ``lines`` are landed sales lines, more or less by ``landed_at``: those that come more than
    ``allowance_s`` after younger ones are taken for repeats.  A day closes when any line, usable
    or not, landed on a day more than ``max_lag_days`` after it.  Lines that land later than that
    are appended to ``corrections_path``.  Both outputs only grow; a repeated batch replaces its
    own rows.
    """
    event = F.col("landed_at") + F.make_dt_interval(secs=F.lit(allowance_s))
    marked = lines.withColumn("event_time", event).withWatermark("event_time", f"{allowance_s} seconds")
    kept = marked.select(
        "region", parse_strict_date("sale_date").alias("sale_date"), parse_amount("total_amount").alias("amount"), "file_name",
        "line_no", "landed_at", "event_time",
        F.expr("customer_name IS NOT NULL AND region IS NOT NULL AND total_amount IS NOT NULL").alias("complete")) \
        .filter(F.when(F.col("event_time").isNotNull(), F.col("complete") & F.col("sale_date").isNotNull())) \
        .withColumn("in_time", F.datediff(utc_date("landed_at"), "sale_date") <= max_lag_days)  # the filter must stay above the watermark
    # Spark's own state knows the lines seen, for as long as a copy of them could still come through.
    fresh = kept.dropDuplicatesWithinWatermark(["file_name", "line_no"]).select(
        "region", "sale_date", "file_name", "line_no", F.unix_micros("landed_at").alias("landed_us"), "amount", "in_time")
    # Whole groups go to pandas; instants go as numbers, which no session time zone can shift.
    results = fresh.groupBy("region", "sale_date").transformWithStateInPandas(
        DayClosing(max_lag_days, allowance_s * 1000), f"{CLOSED}, file_name string, line_no int, landed_us long, amount double",
        "Append", "EventTime")

    def write(batch: DataFrame, batch_id: int) -> None:
        found = batch.withColumn("batch", F.lit(batch_id).cast("long")).persist()
        try:
            partitioned_overwrite(found.filter("lines IS NOT NULL").select("region", "sale_date", "lines", "revenue", "batch"), out_path, "batch")
            late = found.filter("lines IS NULL").withColumn("landed_at", F.timestamp_micros("landed_us"))
            partitioned_overwrite(late.select("region", "sale_date", "file_name", "line_no", "landed_at", "amount", "batch"), corrections_path, "batch")
        finally:
            found.unpersist()

    # The state is many small stores: disk space reserved ahead for each would be far more than they hold.
    with session_setting(lines.sparkSession, "spark.sql.streaming.stateStore.providerClass", _ROCKSDB), \
            session_setting(lines.sparkSession, "spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false"):
        return start(results.writeStream.outputMode("append").foreachBatch(write), checkpoint, every, available_now)


def read_closed_days(spark: SparkSession, path: str) -> DataFrame:
    """The published regions and days."""
    return spark.read.schema(CLOSED).parquet(path).select("region", "sale_date", "lines", "revenue")


def read_corrections(spark: SparkSession, path: str) -> DataFrame:
    """The lines that landed after their day had closed."""
    return spark.read.schema(CORRECTIONS).parquet(path).drop("batch")
