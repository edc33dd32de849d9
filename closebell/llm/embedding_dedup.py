"""Near-duplicate embeddings by cosine, with quantised products as an exact filter.

Unit vectors are rounded to 8-bit integers. The product of two rounded vectors
misses the true cosine by no more than their rounding errors allow, which are
known per vector. Only pairs that may reach the threshold within that bound are
computed in double precision, so no link is lost and none is added.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.llm.components import connected_components, local_roots
from closebell.llm.vector_tiles import TILE_ROWS, as_matrix, tile_count, tile_of, usable
from closebell.sources.workspace import ensure_checkpoint_dir

STEP = 127.0
BLOCK = 1024
# Pairs whose cosines are computed at once.
PAIRS = 1 << 18
# Covers the rounding of the bounds themselves.
SLACK = 1e-6


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of unit vectors, the length of each vector's rounding error and of its rounded form."""
    codes = np.rint(unit * STEP).astype(np.int8)
    rounded = codes / STEP
    return codes, np.linalg.norm(unit - rounded, axis=1), np.linalg.norm(rounded, axis=1)


def near_rows(left: np.ndarray, right: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indexes of all pairs of rows whose cosine is at least `threshold`, up to `PAIRS` of them at a time.

    The codes are multiplied as 32-bit floats. Those hold the integer sums exactly,
    since for unit vectors they stay near 127 * 127 whatever the vectors' length.
    """
    largest = [np.abs(m).max(axis=1, keepdims=True) for m in (left, right)]
    left, right = left / largest[0], right / largest[1]
    lengths = [np.linalg.norm(m, axis=1) for m in (left, right)]
    a, a_error, a_norm = quantise(left / lengths[0][:, None])
    b, b_error, _ = quantise(right / lengths[1][:, None])
    # |x.y - x'.y'| <= |x - x'| |y| + |x'| |y - y'|, with |y| = 1
    least = ((threshold - a_error - a_norm * b_error.max() - SLACK) * STEP**2).astype(np.float32)
    b = b.astype(np.float32).T
    for at in range(0, len(left), BLOCK):
        maybe = np.flatnonzero(a[at : at + BLOCK].astype(np.float32) @ b >= least[at : at + BLOCK, None])
        for part in range(0, len(maybe), PAIRS):
            x, y = np.divmod(maybe[part : part + PAIRS], len(right))
            x += at
            cosine = np.einsum("ij,ij->i", left[x], right[y]) / (lengths[0][x] * lengths[1][y])
            near = cosine >= threshold
            yield x[near], y[near]


def near_duplicate_vectors(
    vectors: DataFrame, key: str, vector: str, threshold: float = 0.95, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Link rows of `vectors` whose cosine is at least `threshold` and group what is linked.

    Returns a row per input row: the key (long), n_links (linked rows, itself not
    counted) and component_id (smallest key it reaches, its own included). Null,
    empty and zero vectors and those with null or non-finite components have no
    links, nor have vectors of different lengths or rows without a key. Rows that
    repeat a key and vector count once; a repeated key with several vectors is
    one node, with the links of all.

    Every pair of tiles meets in one task. It counts near pairs and merges their groups as
    it finds them, and returns a count and at most one edge per row. So even a group that
    holds a third of all rows stays linear, in memory and in what is written.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(key).cast("long").alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    valid = (
        rows.filter(F.col("key").isNotNull() & usable("vector") & F.exists("vector", lambda x: x != 0))
        .distinct()
        .withColumn("dims", F.size("vector"))
        .checkpoint()
    )
    tiles = tile_count(valid, tile_rows)
    others = F.sequence(F.lit(0), F.lit(tiles - 1))
    dealt = (
        valid.withColumn("tile", tile_of("key", tiles))
        .withColumn("other", F.explode(others))
        .withColumn("low", F.least("tile", "other"))
        .withColumn("high", F.greatest("tile", "other"))
        .drop("other")
    )

    def compare(table: pa.Table) -> pa.Table:
        tile, low, high = table["tile"].to_numpy(), table["low"][0].as_py(), table["high"][0].as_py()
        keys, dims = table["key"].to_numpy(), table["dims"][0].as_py()
        matrix = as_matrix(table["vector"], dims)
        left, right = np.flatnonzero(tile == low), np.flatnonzero(tile == high)
        if not len(left) or not len(right):
            return pa.table({"key": keys[:0], "links": keys[:0], "root": keys[:0]})
        links, roots = np.zeros(len(keys), np.int64), np.arange(len(keys))
        for i, j in near_rows(matrix[left], matrix[right], threshold):
            i, j = left[i], right[j]
            apart = keys[i] != keys[j]
            i, j = i[apart], j[apart]
            links += np.bincount(i, minlength=len(keys))
            if low != high:
                links += np.bincount(j, minlength=len(keys))
            i, j = roots[i], roots[j]
            apart = i != j
            if apart.any():
                roots = local_roots(len(keys), i[apart], j[apart])[roots]
        linked = np.flatnonzero(links)
        return pa.table({"key": keys[linked], "links": links[linked], "root": keys[roots[linked]]})

    found = dealt.groupBy("low", "high", "dims").applyInArrow(compare, "key long, links long, root long").checkpoint()
    links = found.groupBy("key").agg(F.sum("links").alias("n_links"))
    roots = connected_components(found.select(F.col("key").alias("a"), F.col("root").alias("b")))
    smallest = roots.groupBy("root").agg(F.min("node").alias("component_id"))
    labels = roots.join(smallest, "root").select(F.col("node").alias("key"), "component_id")
    return (
        rows.select("key")
        .join(links, "key", "left")
        .join(labels, "key", "left")
        .select(
            F.col("key").alias(key),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "key").alias("component_id"),
        )
    )
