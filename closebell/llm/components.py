"""Connected components of a graph of any size, by repeated contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.sources.workspace import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of `edges` (columns `a` and `b`, of one type) by component.

    Returns one row per node that has an edge to another node: `node` and
    `root`, a node that stands for the whole component. In each round every
    node merges into one of its neighbours or itself: the smallest one in even
    rounds, which ends stars at once, and the one with the smallest hash in odd
    rounds, which halves chains whatever their order. Edges inside a merged
    node disappear, so the graph shrinks until none is left. Each round is
    stored in the checkpoint folder; nothing is collected.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.filter("a <> b").select("a", "b").distinct().checkpoint()
    steps = []
    while not links.isEmpty():
        turn = len(steps)

        def rank(name, turn=turn):
            key = F.xxhash64(F.col(name), F.lit(turn)) if turn % 2 else F.lit(0)
            return F.struct(key.alias("key"), F.col(name).alias("node"))

        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        merged = (
            both.groupBy("a")
            .agg(F.min(rank("b")).alias("best"))
            .select(F.col("a").alias("node"), F.least("best", rank("a")).getField("node").alias("root"))
            .checkpoint()
        )
        steps.append(merged)
        links = (
            links.join(merged.toDF("a", "x"), "a")
            .join(merged.toDF("b", "y"), "b")
            .filter("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct()
            .checkpoint()
        )
    if not steps:
        return links.toDF("node", "root")
    labels = steps[0]
    for later in steps[1:]:
        labels = labels.join(later.toDF("root", "next"), "root", "left").select(
            "node", F.coalesce("next", "root").alias("root")
        )
    return labels


def local_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to size - 1 and edges a-b held in memory: the smallest node each one reaches."""
    root = np.arange(size)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root
