"""Vectors of Arrow columns as matrices, and which of them can be used."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def whole(vector: Column) -> Column:
    """Whether a vector has entries, and none of them is null, infinite or not a number."""
    broken = F.exists(vector, lambda x: F.coalesce(F.isnan(x) | (F.abs(x) == float("inf")), F.lit(True)))
    return F.coalesce((F.size(vector) > 0) & ~broken, F.lit(False))


def matrix(vectors: pa.Array, dtype: type) -> np.ndarray:
    """One row for each vector; shorter ones end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = np.asarray(vectors.value_lengths())
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False)
    wide = int(sizes.max(initial=0))
    if (sizes == wide).all():
        return values.reshape(len(vectors), wide)
    out = np.zeros((len(vectors), wide), dtype=dtype)
    out[np.arange(wide) < sizes[:, None]] = values
    return out
