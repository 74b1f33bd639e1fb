"""Embedding vectors as DataFrame rows and numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the rows whose vector has a direction: no nulls, all finite, not all zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "embedding").where(finite & F.exists("embedding", lambda x: x != 0))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column of equally long vectors as rows in double precision."""
    flat = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).flatten()
    if isinstance(flat, pa.ChunkedArray):
        flat = flat.combine_chunks()
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def sampled(vectors: DataFrame, rows: int) -> np.ndarray:
    """At most ``rows`` vectors, drawn repeatably by a hash of their ids."""
    picked = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(rows).select("embedding").collect()
    return np.array([row.embedding for row in picked], dtype=np.float64)
