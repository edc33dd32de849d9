"""Vectors in tiles, so that matrix products compare all of them block by block."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of a tile: with 1,000 components in double precision, 64 MB.
TILE_ROWS = 8192


def usable(vector: str | Column) -> Column:
    """True where an array column is not null and holds finite numbers only."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite, F.lit(False))


def tile_count(vectors: DataFrame, tile_rows: int = TILE_ROWS) -> int:
    return max(1, -(-vectors.count() // tile_rows))


def tile_of(key: str, tiles: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(tiles)).cast("int")


def as_matrix(vectors: pa.ChunkedArray, dims: int) -> np.ndarray:
    """An Arrow list column of equally long vectors as a double-precision matrix."""
    flat = vectors.combine_chunks().flatten()
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), dims)
