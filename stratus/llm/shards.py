"""Uniform shuffle into shards of exact size.

A shuffled order is a random permutation of all rows, cut into shards.  The cut is cheap to draw
without any row at hand: how many rows each input partition sends to each stretch of the output
follows a hypergeometric distribution, one row of a communication matrix per partition.  Every
task draws its own row, deals its rows out at random, the rows are exchanged, and each stretch is
put in random order.  Every permutation is equally likely and all sizes are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.llm.text import utf8
from stratus.sources.files import read_table


def stretches(rows: int, shards: int, max_rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut ``rows`` slots into shards at most one row apart, and shards into stretches.

    Returns shard, first slot and size of every stretch; no stretch has more than ``max_rows``.
    """
    shard, first, size = [], [], []
    for s in range(shards):
        total = rows // shards + (s < rows % shards)
        pieces = max(1, -(-total // max_rows))
        for p in range(pieces):
            shard.append(s)
            first.append(total * p // pieces)
            size.append(total * (p + 1) // pieces - total * p // pieces)
    return np.array(shard), np.array(first), np.array(size)


#: numpy draws hypergeometric counts only from populations below this size.
_NUMPY_LIMIT = 10 ** 9


def drawn_from_left(left: int, right: int, draws: int, rng: np.random.Generator) -> int:
    """How many of ``draws`` rows, taken at random without return, come from the ``left`` rows and not the ``right``.

    Populations of any size: the probabilities of all counts within twelve standard deviations are
    built up from the most likely one by their exact ratios, and one is picked.
    """
    total = left + right
    if total < _NUMPY_LIMIT:
        return int(rng.hypergeometric(left, right, draws)) if total else 0
    share = left / total
    mode = (draws + 1) * (left + 1) // (total + 2)
    spread = int(12 * np.sqrt(draws * share * (1 - share) * (total - draws) / (total - 1))) + 20
    counts = np.arange(max(0, draws - right, mode - spread), min(draws, left, mode + spread) + 1)
    k = counts[:-1].astype(float)
    ratios = np.log((left - k) * (draws - k)) - np.log((k + 1) * (right - draws + k + 1))
    weights = np.concatenate([[0.0], np.cumsum(ratios)])
    chances = np.cumsum(np.exp(weights - weights.max()))
    return int(counts[np.searchsorted(chances, rng.random() * chances[-1], side="right")])


def deal(sizes: np.ndarray, draws: int, rng: np.random.Generator) -> np.ndarray:
    """How many of ``draws`` rows fall on each of the stretches with ``sizes`` free slots."""
    total = int(sizes.sum())
    if total < _NUMPY_LIMIT:
        return rng.multivariate_hypergeometric(sizes, draws, method="marginals")
    if len(sizes) == 1:
        return np.array([draws])
    half = len(sizes) // 2
    left = int(sizes[:half].sum())
    taken = drawn_from_left(left, total - left, draws, rng)
    return np.concatenate([deal(sizes[:half], taken, rng), deal(sizes[half:], draws - taken, rng)])


def communication_row(part: int, counts: np.ndarray, sizes: np.ndarray, seed: int) -> np.ndarray:
    """Rows that partition ``part`` sends to each stretch: its row of the communication matrix.

    The partitions are halved again and again.  At each halving the free slots are dealt to both
    halves by a draw that depends only on the seed and the halves, so every task finds its own
    row in as many steps as there are halvings, and all rows together fill the stretches exactly.
    """
    before = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    low, high = 0, len(counts)
    free = sizes.astype(np.int64)
    while high - low > 1:
        middle = (low + high) // 2
        first = deal(free, int(before[middle] - before[low]), np.random.default_rng([seed, low, high]))
        if part < middle:
            high, free = middle, first
        else:
            low, free = middle, free - first
    return free


def shuffle_into_shards(rows: DataFrame, shards: int = 16, seed: int = 0, max_rows: int = 200_000) -> DataFrame:
    """Shuffle ``rows`` uniformly into ``shards`` shards whose sizes differ by at most one row.

    Adds ``shard`` and ``slot``, the position inside the shard, gapless from 0; input columns of
    these names are replaced.  ``rows`` is read twice and has to come in the same partitions both
    times, as the scan of a table or a checkpoint does; a partition that has changed is an error.
    Repeated rows and null values are rows and values like any other.  The tasks get the row count
    of every partition and the size of every stretch, never the matrix.
    """
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    rows = rows.select(kept)
    found = dict(rows.select().groupBy(F.spark_partition_id()).count().collect())
    counts = np.array([found.get(i, 0) for i in range(max(found, default=-1) + 1)], np.int64)
    shard, first, sizes = stretches(int(counts.sum()), shards, max_rows)
    known = rows.sparkSession.sparkContext.broadcast((counts, sizes))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        counts, sizes = known.value
        row = communication_row(part, counts, sizes, seed) if part < len(counts) else np.zeros(len(sizes), np.int64)
        rng = np.random.default_rng([seed, part])
        labels = rng.permutation(np.repeat(np.arange(len(row)), row))
        at = 0
        for batch in batches:
            mine = labels[at:at + batch.num_rows]
            at += batch.num_rows
            if len(mine) < batch.num_rows:
                break
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(mine, pa.int32()), pa.array(rng.random(len(mine)))],
                names=[*batch.schema.names, "_stretch", "_luck"])
        if at != len(labels):
            raise RuntimeError(f"partition {part} changed between the two reads: {len(labels)} rows, then {at} or more")

    schema = T.StructType([*rows.schema.fields, T.StructField("_stretch", T.IntegerType()), T.StructField("_luck", T.DoubleType())])
    places = rows.sparkSession.createDataFrame(
        [(i, int(s), int(f)) for i, (s, f) in enumerate(zip(shard, first, strict=True))], "_at int, shard int, _first long")
    slot = F.row_number().over(Window.partitionBy("_stretch").orderBy("_luck")) - 1
    return rows.mapInArrow(dealt, schema).withColumn("_slot", slot) \
        .join(F.broadcast(places), F.col("_stretch") == F.col("_at")) \
        .select(*kept, "shard", (F.col("_first") + F.col("_slot")).cast("long").alias("slot"))


def shard_listing(documents: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """Where a shuffle puts every document: its size, checksum, shard and slot; a null text counts as empty."""
    raw = utf8(F.col("text"))
    listed = documents.select("doc_id", (F.length(raw) + 1).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"))
    return shuffle_into_shards(listed, shards, seed).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def run_shard_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document in a uniform shuffle into 16 shards."""
    return shard_listing(read_table(spark, tables_dir, "documents"))
