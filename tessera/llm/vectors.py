"""Columns of vectors as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad, F.lit(False)) & (F.size(vector) > 0)


def matrix(vectors: pa.ChunkedArray | pa.Array, width: int = 0) -> np.ndarray:
    """One row for each vector in double precision; shorter vectors are filled up with zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    at = vectors.offsets.to_numpy().astype(np.int64)
    values, sizes = vectors.values.to_numpy(zero_copy_only=False).astype(float), np.diff(at)
    width = max(width, int(sizes.max(initial=0)))
    if len(vectors) and (sizes == width).all():
        return values[at[0]:at[-1]].reshape(-1, width)
    out = np.zeros((len(vectors), width))
    for row, a, b in zip(out, at, at[1:], strict=False):
        row[:b - a] = values[a:b]
    return out
