"""Embeddings as vectors of whole numbers, on which sums and products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_vectors(rows: DataFrame, vector_col: str, *columns: Column, scale: int = 256) -> DataFrame:
    """``columns`` of the rows with a usable vector, and it as ``x``: every entry times ``scale``, rounded down to a long.

    A vector is not usable if it is null or empty, has an entry that is null, not finite or too
    large for a long, or differs in length from most vectors (of equally common lengths the
    greatest counts).
    """
    vector = F.transform(F.col(vector_col), lambda entry: entry.cast("double") * scale)
    fits = F.forall("v", lambda entry: F.coalesce(F.abs(entry) < F.lit(2.0 ** 63), F.lit(False)))  # NaN is greater
    usable = rows.select(*columns, vector.alias("v")).filter((F.size("v") > 0) & fits)
    sizes = usable.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return usable.filter(F.size("v") == (sizes["size"] if sizes else 0)).select(
        *usable.columns[:-1], F.transform("v", lambda entry: F.floor(entry).cast("long")).alias("x"))


def matrix(vectors: pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix with a row per list."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
