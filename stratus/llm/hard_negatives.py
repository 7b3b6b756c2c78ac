"""Hard negatives by exact inner-product search in cover trees.

With one more entry, sqrt(M^2 - |x|^2), all candidates get the same norm M, so the inner product
of a query with a candidate follows from their distance.  A cover tree over these vectors keeps
for every centre the radius of the ball that covers everything below it; the inner products of
the query with the whole ball then lie within radius times |query| of that with the centre.  The
search takes the most promising ball first, skips balls outside the wanted window or below the
best rows found, and computes the inner product of every row it reaches exactly.

The candidates are dealt at random to trees of bounded size, one task each.  The anchors are sent
to every tree and read there as a stream, so neither a task nor the driver holds them all.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.vectors import matrix, whole_vectors
from stratus.session import new_run_dir
from stratus.sources.files import read_table


@dataclass
class Node:
    """Children of a cover tree node: the rows at their centres, covering radii, and nodes below (-1: none)."""

    rows: np.ndarray
    radii: np.ndarray
    below: np.ndarray


def _net(points: np.ndarray, radius: float, step: int = 512) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centres more than ``radius`` apart that cover all points; per point its centre's number and distance."""
    square = float(points[0] @ points[0])  # all points have the same norm
    centres: list[int] = []
    owner = np.empty(len(points), np.int64)
    apart = np.empty(len(points))
    for start in range(0, len(points), step):
        part = points[start:start + step]
        left = np.arange(len(part))
        if centres:
            inner = part @ points[centres].T
            nearest = inner.argmax(axis=1)
            away = np.sqrt(np.maximum(0, 2 * (square - inner[left, nearest])))
            owner[start + left], apart[start + left] = nearest, away
            left = left[away > radius]
        away = np.sqrt(np.maximum(0, 2 * (square - part[left] @ part[left].T)))
        np.fill_diagonal(away, 0)
        waiting = np.ones(len(left), bool)
        for i in range(len(left)):
            if waiting[i]:
                taken = waiting & (away[i] <= radius)
                owner[start + left[taken]], apart[start + left[taken]] = len(centres), away[i][taken]
                centres.append(start + int(left[i]))
                waiting &= ~taken
    return np.array(centres), owner, apart


class CoverTree:
    """Cover tree over whole-number vectors ``x``, with ``ids`` and ``labels`` per row."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray, leaf: int = 32):
        self.ids, self.labels = ids, labels
        norms = np.einsum("ij,ij->i", x.astype(float), x.astype(float))
        most = norms.max()
        self.exact_floats = most < 2 ** 52
        self.x = x.astype(float) if self.exact_floats else x
        points = np.column_stack([x, np.sqrt(most - norms)])
        self.slack = 1e-6 * np.sqrt(most)  # for the rounding of distances
        self.nodes: list[Node] = []
        waiting = [(np.arange(len(x)), 2 * np.sqrt(most), None)]
        while waiting:
            rows, radius, above = waiting.pop()
            if above is not None:
                self.nodes[above[0]].below[above[1]] = len(self.nodes)
            if len(rows) <= leaf or radius <= self.slack:
                self.nodes.append(Node(rows, np.zeros(len(rows)), np.full(len(rows), -1)))
                continue
            centres, owner, apart = _net(points[rows], radius / 2)
            radii = np.zeros(len(centres))
            np.maximum.at(radii, owner, apart)
            node = Node(rows[centres], radii, np.full(len(centres), -1))
            self.nodes.append(node)
            covered = np.ones(len(rows), bool)
            covered[centres] = False
            order = np.flatnonzero(covered)[np.argsort(owner[covered], kind="stable")]
            cuts = np.flatnonzero(np.diff(owner[order])) + 1
            for group in np.split(order, cuts) if len(order) else []:
                child = int(owner[group[0]])
                waiting.append((rows[group], radii[child], (len(self.nodes) - 1, child)))

    def inner(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Exact inner products of each query with each row, as floats where these are exact."""
        return queries.astype(self.x.dtype) @ self.x[rows].T

    def search(self, queries: np.ndarray, ids: np.ndarray, labels: np.ndarray, low: np.ndarray, high: np.ndarray,
               k: int, same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The first ``k`` rows of each window: query and window number, row, and score.

        ``low`` and ``high`` hold the windows' limits, one line per query.  Rows of the query's
        label (``same_label``) or of another are taken, never the query's own; the highest score
        comes first, then the smallest id.
        """
        m, w = low.shape
        if np.abs(queries).max(initial=0) >= 2 ** 26 and self.exact_floats:
            self.x, self.exact_floats = self.x.astype(np.int64), False
        reach = np.sqrt(np.einsum("ij,ij->i", queries.astype(float), queries.astype(float)))
        found_at, found_row, found_score = (np.empty(0, np.int64) for _ in range(3))
        worst = low.astype(float).ravel()  # score that a row needs to enter the window's list
        heap = [(-np.inf, 0, np.arange(m), np.full(m, np.inf), np.full(m, -np.inf))]
        while heap:
            _, number, who, above, under = heapq.heappop(heap)
            floor, top = worst.reshape(m, w)[who], high[who]
            open_ = ((above[:, None] >= floor) & (under[:, None] <= top) & (floor <= top)).any(axis=1)
            who = who[open_]
            if not len(who):
                continue
            node = self.nodes[number]
            scores = self.inner(queries[who], node.rows)
            right = (labels[who][:, None] == self.labels[node.rows]) == same_label
            right &= ids[who][:, None] != self.ids[node.rows]
            at, rows, values = [found_at], [found_row], [found_score]
            for window in range(w):
                line = who * w + window
                take = right & (scores >= worst[line][:, None]) & (scores <= high[who, window][:, None])
                q, c = np.nonzero(take)
                at.append(line[q])
                rows.append(node.rows[c])
                values.append(scores[q, c].astype(np.int64))
            found_at, found_row, found_score = map(np.concatenate, (at, rows, values))
            order = np.lexsort((self.ids[found_row], -found_score, found_at))
            found_at, found_row, found_score = found_at[order], found_row[order], found_score[order]
            place = np.arange(len(order)) - np.searchsorted(found_at, found_at)
            full = place == k - 1
            worst[found_at[full]] = found_score[full]
            found_at, found_row, found_score = found_at[place < k], found_row[place < k], found_score[place < k]
            for child in np.flatnonzero(node.below >= 0):
                margin = reach[who] * (node.radii[child] + self.slack) + 1
                best = scores[:, child] + margin
                heapq.heappush(heap, (-float(best.max()), int(node.below[child]), who, best, scores[:, child] - margin))
        return found_at, found_row, found_score


def first_in_windows(candidates: DataFrame, queries: DataFrame, k: int, same_label: bool, tree_rows: int = 8192,
                     step: int = 64) -> DataFrame:
    """The first ``k`` candidates of every query's windows: ``id``, ``window``, ``found``, ``score``, ``rank``.

    Both tables have ``id``, ``label`` and ``x``; the queries also ``low`` and ``high``, arrays of
    equally many limits, both included.  A window without enough candidates has fewer rows.
    """
    trees = max(1, -(-candidates.count() // tree_rows))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        tree = None
        for batch in batches:  # the candidates come first
            asks = batch.column("low").is_valid()
            split = len(asks) - asks.to_numpy(zero_copy_only=False).sum()
            if split:
                held.append(batch.slice(0, split))
            batch = batch.slice(split)
            if not batch.num_rows or not held:
                continue
            if tree is None:
                tree = CoverTree(*(np.concatenate([b.column(c).to_numpy() for b in held]) for c in ("id", "label")),
                                 np.concatenate([matrix(b.column("x")) for b in held]))
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                ids, labels = part.column("id").to_numpy(), part.column("label").to_numpy()
                low, high = matrix(part.column("low")), matrix(part.column("high"))
                at, rows, scores = tree.search(matrix(part.column("x")), ids, labels, low, high, k, same_label)
                yield pa.record_batch({"id": ids[at // low.shape[1]], "window": at % low.shape[1],
                                       "found": tree.ids[rows], "score": scores})

    limits = [F.lit(None).cast("array<long>").alias(c) for c in ("low", "high")]
    dealt = candidates.select(F.pmod(F.xxhash64("id"), F.lit(trees)).cast("int").alias("tree"), "id", "label", "x", *limits)
    sent = queries.select(F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"), "id", "label", "x", "low", "high")
    found = dealt.union(sent).repartitionById(trees, "tree").sortWithinPartitions(F.col("low").isNotNull()) \
        .select("id", "label", "x", "low", "high").mapInArrow(searched, "id long, window long, found long, score long")
    rank = F.row_number().over(Window.partitionBy("id", "window").orderBy(F.desc("score"), "found"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)


def mine(embeddings: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
         label: Column | None = None, positives: int = 5, negatives: int = 10, least_percent: int = 30,
         most_percent: int = 90) -> DataFrame:
    """Hard negatives of every anchor and each of its positives, best first.

    An anchor's positives are the ``positives`` rows of its label with the greatest inner product;
    its negatives for one of them are the ``negatives`` best rows of other labels that score
    between ``least_percent`` and ``most_percent`` of the positive.  Equal scores are ordered by
    id.  ``is_anchor`` is a condition on the input's columns, ``label`` (a whole number) defaults
    to its column of that name.  Rows without label, id or usable vector take no part; ids must be unique.

    Columns: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``,
    ``negative_score``.
    """
    spark = embeddings.sparkSession
    folder = new_run_dir(spark, "hard-negatives")
    label = F.col("label") if label is None else label
    whole_vectors(embeddings, vector_col, F.col(id_col).cast("long").alias("id"), label.cast("long").alias("label"),
                  F.coalesce(is_anchor, F.lit(False)).alias("anchor")) \
        .filter("id IS NOT NULL AND label IS NOT NULL").write.parquet(f"{folder}/vectors")
    rows = spark.read.parquet(f"{folder}/vectors")
    anchors = rows.filter("anchor")
    everything = [F.array(F.lit(limit).cast("long")).alias(name) for name, limit in (("low", -2 ** 62), ("high", 2 ** 62))]
    first_in_windows(rows, anchors.select("id", "label", "x", *everything), positives, same_label=True) \
        .write.parquet(f"{folder}/positives")
    best = spark.read.parquet(f"{folder}/positives").filter("score >= 0")  # below zero no window is open
    by_anchor = best.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("rank", F.col("found").alias("positive_id"), "score"))).alias("p"))
    # Every anchor has the same number of windows; those it lacks are empty (from 1 to 0).
    low = [F.coalesce(F.expr(f"(get(p, {i}).score * {least_percent} + 99) div 100"), F.lit(1)).cast("long") for i in range(positives)]
    high = [F.coalesce(F.expr(f"(get(p, {i}).score * {most_percent}) div 100"), F.lit(0)).cast("long") for i in range(positives)]
    windows = anchors.join(by_anchor, "id").select("id", "label", "x", F.array(*low).alias("low"), F.array(*high).alias("high"))
    found = first_in_windows(rows, windows, negatives, same_label=False)
    pairs = by_anchor.select("id", F.posexplode("p").alias("window", "p")).select("id", "window", "p.positive_id", F.col("p.score").alias("positive_score"))
    return found.join(pairs, ["id", "window"]).select(
        F.col("id").alias("anchor_id"), "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def run_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of each hundredth embedding; each seventh one carries the next label."""
    vec_id = F.col("vec_id")
    label = F.when(vec_id % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine(read_table(spark, tables_dir, "embeddings"), vec_id % 100 == 0, label=label)
