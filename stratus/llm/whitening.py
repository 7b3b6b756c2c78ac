"""Whitening of embeddings: leading principal components by Chebyshev-filtered subspace iteration.

The covariance V is never formed.  A block of directions Q is multiplied by it in one pass over
the centred rows, V Q = sum (x - m) ((x - m)^T Q) / n, and a polynomial of V costs one such pass
per degree.  The Chebyshev polynomial stays small on the unwanted part of the spectrum, between
zero and the least eigenvalue estimated by the block, and grows fast above it.  QR and a
Rayleigh-Ritz step then separate the directions, until the residual V q - e q of every wanted one
certifies it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.vectors import matrix, whole_vectors
from stratus.session import new_run_dir
from stratus.sources.files import read_table


def _ritz(q: np.ndarray, vq: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Eigenvalue estimates of V within the block, falling, with the rotated block and its product."""
    inner = q.T @ vq
    values, turn = np.linalg.eigh((inner + inner.T) / 2)
    turn = turn[:, ::-1]
    return values[::-1], q @ turn, vq @ turn


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int, guard: int = 28,
                       degree: int = 8, tolerance: float = 1e-13, max_rounds: int = 200,
                       seed: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``wanted`` greatest eigenvalues of a positive semidefinite V, their unit eigenvectors u, and V u.

    ``product(Q)`` returns V Q.  ``guard`` further directions widen the gap to the rest of the
    spectrum.  An eigenpair is certified when its residual is below ``tolerance`` times the
    greatest eigenvalue; a spectrum that isn't certified in ``max_rounds`` is an error.
    """
    block = min(size, wanted + guard)
    q = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, block)))[0]
    for _ in range(max_rounds):
        values, q, vq = _ritz(q, product(q))
        top = values[0]
        residuals = np.linalg.norm(vq - q * values, axis=0)[:wanted]
        if top <= 0 or residuals.max() <= tolerance * top:
            return values[:wanted], q[:, :wanted], vq[:, :wanted]
        # The unwanted spectrum is [0, 2 * half].  A block full of equal values ends below them.
        edge = values[-1] if values[-1] < 0.99 * values[wanted - 1] else 0.9 * values[-1]
        half = max(edge, 1e-8 * top) / 2
        shrink = first = half / (top - half)
        before, now = q, (vq - half * q) * (first / half)
        for _ in range(degree - 1):  # scaled so that the greatest eigenvalue keeps size one
            following = 1 / (2 / first - shrink)
            before, now = now, (product(now) - half * now) * (2 * following / half) - before * (shrink * following)
            shrink = following
        q = np.linalg.qr(now)[0]
    raise RuntimeError(f"no {wanted} certified components after {max_rounds} rounds")


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: ``count`` fitted vectors with their exact ``sums``, and the components found."""

    count: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield pa.record_batch({"rows": [batch.num_rows], "block": [matrix(batch.column("x")).astype("<i8").tobytes()]})


def _exact(x: np.ndarray, bound: int) -> np.ndarray:
    """``x`` as integers whose results may reach ``bound``: of machine size if that is enough."""
    return x.astype(np.int64 if bound < 2 ** 63 else object)


def fit(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """Learn from every distinct vector ``x`` once; None without any vector.

    The distinct vectors are written in blocks to the shared checkpoint folder, which every pass
    reads.  Only matrices of one row per dimension reach the driver.  Directions without variance
    are no components, so fewer than ``components`` may be found.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "whitening")
    vectors.select("x").distinct().mapInArrow(_packed, "rows long, block binary").write.parquet(folder)
    blocks = spark.read.parquet(folder)
    count = blocks.agg(F.sum("rows")).first()[0]
    if not count:
        return None
    rows = blocks.rdd.map(lambda r: np.frombuffer(r.block, "<i8").reshape(r.rows, -1))

    def totals(x: np.ndarray) -> np.ndarray:
        most = int(np.abs(x).max()) + 1
        wide = _exact(x, most * most * x.size)
        return np.append(wide.sum(axis=0).astype(object), int((wide * wide).sum()))

    *sums, squares = (int(t) for t in rows.map(totals).treeReduce(lambda a, b: a + b))
    trace = (count * squares - sum(s * s for s in sums)) / count ** 2
    mean = np.array([s / count for s in sums])

    def product(q: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ q)
        return rows.map(part).treeReduce(lambda a, b: a + b) / count

    wanted = min(components, len(sums))
    values, found, moved = leading_eigenpairs(product, len(sums), wanted)
    real = values > 1e-12 * trace
    values, found, moved = values[real], found[:, real], moved[:, real]
    white = found.T @ moved / np.sqrt(np.outer(values, values))
    error = float(np.abs(white - np.eye(len(values))).max()) if len(values) else 0.0
    return Whitening(count, sums, values, found, trace, error)


def whiten(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4) -> DataFrame:
    """Every usable embedding on the leading principal components, each scaled to variance one.

    One row per embedding and component: ``vec_id``, ``component`` (from 1, by falling variance),
    ``n`` (distinct vectors fitted), ``deviation`` (exact squared distance from the mean times n
    squared; null if too large for a long), ``whitened``, ``explained`` (the component's share of
    the variance) and ``identity_error`` (how far the whitened covariance is from the identity).
    Null and unusable vectors (see :func:`whole_vectors`) give no row; copies count once in the
    fit and each gets its rows.  Equal vectors only, or none, have no component and no row.
    """
    vectors = whole_vectors(embeddings, vector_col, F.col(id_col).alias("vec_id"))
    fitted = fit(vectors, components)
    schema = "deviation long, whitened array<double>"
    if fitted is None or not len(fitted.values):
        fitted = Whitening(0, [0], np.empty(0), np.empty((1, 0)), 1.0, 0.0)
        vectors = vectors.limit(0)

    @F.arrow_udf(f"struct<{schema.replace(' ', ':').replace(',:', ',')}>")
    def projected(column: pa.Array) -> pa.Array:
        x = matrix(column)
        most = fitted.count * (int(np.abs(x).max()) + 1) + max(map(abs, fitted.sums))
        bound = most * most * x.shape[1]
        away = _exact(x, bound) * fitted.count - _exact(np.array(fitted.sums, object), bound)
        deviation = (away * away).sum(axis=1)
        mean = np.array([s / fitted.count for s in fitted.sums])
        white = (x - mean) @ (fitted.vectors / np.sqrt(fitted.values))
        lists = pa.FixedSizeListArray.from_arrays(pa.array(white.ravel()), white.shape[1]).cast(pa.list_(pa.float64()))
        return pa.StructArray.from_arrays(
            [pa.array([int(d) if d < 2 ** 63 else None for d in deviation], pa.int64()), lists], ["deviation", "whitened"])

    explained = F.array(*[F.lit(float(v / fitted.trace)) for v in fitted.values]).cast("array<double>")
    return vectors.select("vec_id", projected("x").alias("p")) \
        .select("vec_id", "p.deviation", F.posexplode("p.whitened").alias("at", "whitened")) \
        .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.count).cast("long").alias("n"), "deviation",
                "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(fitted.identity_error).alias("identity_error"))


def run_whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on its four leading whitened components."""
    return whiten(read_table(spark, tables_dir, "embeddings"))
