"""Exact top-k search by inner product, as tiled matrix products and tree merging."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.llm.vector_tiles import TILE_ROWS, as_matrix, tile_count, tile_of, usable
from closebell.sources.workspace import ensure_checkpoint_dir

BLOCK = 256
# Lists that one step of the merging tree joins.
FAN_IN = 8
_LARGEST = 2**63 - 1


def best_columns(queries: np.ndarray, rows: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k largest inner products per query among the allowed rows: query index, row index, score.

    Both matrices hold integers; ties go to the lower row index. Sums that double
    precision can't hold are made with Python's integers and end at the range of
    a 64-bit integer.
    """
    n = len(rows)
    bound = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * max(rows.shape[1], 1)
    if bound * n < 2**52:
        # one number per pair that orders by score, then by row
        order = (queries @ rows.T) * n + np.arange(n - 1, -1, -1)
        order[~allowed] = -np.inf
    else:
        exact = np.array([[int(v) for v in q] for q in queries], object) @ np.array([[int(v) for v in r] for r in rows], object).T
        order = np.clip(exact, -_LARGEST, _LARGEST) * n + np.arange(n - 1, -1, -1)
        order[~allowed] = -(_LARGEST**2)
    take = min(k, n)
    if order.dtype == object:
        top = np.array([sorted(range(n), key=r.__getitem__, reverse=True)[:take] for r in order])
    else:
        top = np.argpartition(-order, take - 1, axis=1)[:, :take]
    query = np.repeat(np.arange(len(queries)), take)
    top = top.ravel()
    kept = allowed[query, top]
    query, top = query[kept], top[kept]
    return query, top, np.array([int(v) // n for v in order[query, top]], np.int64)


def by_magnitude(rows: np.ndarray, matrix: np.ndarray, limit: float) -> list[np.ndarray]:
    """Split row numbers into those with components up to `limit` and the others; no part is empty."""
    large = np.abs(matrix[rows]).max(axis=1, initial=0) > limit
    return [part for part in (rows[~large], rows[large]) if len(part)]


def top_k(
    vectors: DataFrame, key: str, vector: Column, is_query: Column, k: int = 20, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """For each query row of `vectors`, the k other rows with the largest inner product.

    `vector` gives integer components as doubles. Returns query_id, rank (from 1),
    the key and score; ties go to the smaller key, and with fewer than k other
    rows all are listed. Rows without a key, null vectors and those with null or
    non-finite components take no part. Vectors of different lengths don't
    meet, and rows that repeat a key and vector count once.

    Query tiles and row tiles meet in pairs, one per task, each of which returns k
    rows per query. The lists are merged in steps of a few at a time. Vectors with huge components
    are searched apart, since their products need longer integers; a task with some returns up to twice as many rows.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    valid = (
        vectors.select(F.col(key).cast("long").alias("key"), vector.alias("vector"), is_query.alias("query"))
        .filter(F.col("key").isNotNull() & usable("vector"))
        .distinct()
        .withColumn("dims", F.size("vector"))
        .checkpoint()
    )
    queries, rows = valid.filter("query"), valid
    query_tiles, row_tiles = tile_count(queries, tile_rows), tile_count(rows, tile_rows)
    dealt = (
        queries.select("*", tile_of("key", query_tiles).alias("q"), F.explode(F.sequence(F.lit(0), F.lit(row_tiles - 1))).alias("r"))
        .unionByName(
            rows.withColumn("query", F.lit(False)).select(
                "*", F.explode(F.sequence(F.lit(0), F.lit(query_tiles - 1))).alias("q"), tile_of("key", row_tiles).alias("r")
            )
        )
    )

    def select(table: pa.Table) -> pa.Table:
        table = table.sort_by("key")
        asks, keys = table["query"].to_numpy(), table["key"].to_numpy()
        tile, matrix = table["r"][0].as_py(), as_matrix(table["vector"], table["dims"][0].as_py())
        limit = np.sqrt(2**51 / max(matrix.size, 1))
        wanted, found = (by_magnitude(np.flatnonzero(x), matrix, limit) for x in (asks, ~asks))
        out = [np.empty((3, 0), np.int64)]
        for queries, rows in itertools.product(wanted, found):
            for at in range(0, len(queries), BLOCK):
                block = queries[at : at + BLOCK]
                q, r, score = best_columns(matrix[block], matrix[rows], keys[block][:, None] != keys[rows], k)
                out.append(np.stack([keys[block][q], keys[rows][r], score]))
        query_id, row, score = np.concatenate(out, axis=1)
        return pa.table({"query_id": query_id, "node": np.full(len(row), tile, np.int32), "key": row, "score": score})

    lists = dealt.groupBy("q", "r", "dims").applyInArrow(select, "query_id long, node int, key long, score long")
    while True:
        row_tiles = -(-row_tiles // FAN_IN)
        lists = lists.withColumn("node", F.floor(F.col("node") / FAN_IN).cast("int"))
        best = Window.partitionBy("query_id", "node").orderBy(F.desc("score"), "key")
        lists = lists.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
        if row_tiles == 1:
            return lists.select("query_id", "rank", F.col("key").alias(key), "score")
        lists = lists.drop("rank")
