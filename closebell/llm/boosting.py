"""Gradient-boosted trees, fitted to all examples in the tasks that hold them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark import RDD

# Features are flags, counts, and numbers of up to four digits; a tree can split them after each of these values.
CUTS = np.array([*range(21), 22, 24, 26, 28, 30, 33, 36, 40, 45, 50, 60, 70, 80, 99, 150, 255, 400, 600, 999, 1400, 1899, 1999, 2099, 3000, 5000, 7500])
BINS = len(CUTS) + 1
BLOCK_ROWS = 10_000
# Sums are made of whole multiples of this fraction, so that they don't depend on the order of the rows.
FINE = 2.0**36


class Examples(NamedTuple):
    """Examples as arrays. Each group has a classifier of its own."""

    group: np.ndarray
    bins: np.ndarray
    label: np.ndarray
    weight: np.ndarray


def binned(features: np.ndarray) -> np.ndarray:
    return np.searchsorted(CUTS, features, side="left").astype(np.uint8)


def example_blocks(rows: Iterable[tuple[int, list[float], bool, float]]) -> Iterator[Examples]:
    """Examples (group, features, label, weight) in blocks of bounded size."""
    for block in batched(rows, BLOCK_ROWS):
        group, features, label, weight = zip(*block, strict=True)
        yield Examples(np.array(group), binned(np.array(features)), np.array(label, float), np.array(weight, float))


class BoostedTrees:
    """Binary classifiers, one per group: sums of shallow trees, fitted to the logistic loss on binned features."""

    def __init__(self, groups: int, features: int, trees: int = 40, depth: int = 3, rate: float = 0.3):
        self.groups, self.features, self.trees, self.depth, self.rate = groups, features, trees, depth, rate
        self.splits: list[np.ndarray] = []
        self.leaves: list[np.ndarray] = []

    def fit(self, examples: RDD[Examples]) -> BoostedTrees:
        """Fit to all `examples`, which should be cached. Only sums per node, feature and bin leave the tasks."""
        for _ in range(self.trees):
            split = np.full((self.groups, 2**self.depth - 1, 2), (0, BINS))
            for level in range(self.depth):
                sums = examples.map(lambda e: self._sums(e, split, level)).reduce(add) / FINE
                first = 2**level - 1
                split[:, first : 2 * first + 1], halves = _best_splits(sums)
            pull, weight = halves
            self.leaves.append(self.rate * pull / (weight + 1.0))
            self.splits.append(split)
        return self

    def probability(self, group: np.ndarray, bins: np.ndarray) -> np.ndarray:
        score = np.zeros(len(group))
        for split, leaves in zip(self.splits, self.leaves, strict=True):
            score += leaves[group, _node(split, group, bins, self.depth)]
        return 1 / (1 + np.exp(-score))

    def _sums(self, e: Examples, split: np.ndarray, level: int) -> np.ndarray:
        """Gradients and their weights by group, node of the level, feature and bin."""
        chance = self.probability(e.group, e.bins)
        shape = (self.groups, 2**level, self.features, BINS)
        node = e.group * 2**level + _node(split, e.group, e.bins, level)
        slot = (node[:, None] * self.features + np.arange(self.features)) * BINS + e.bins
        values = (e.weight * (e.label - chance), e.weight * chance * (1 - chance))
        return np.stack(
            [np.bincount(slot.ravel(), np.repeat(np.rint(v * FINE), self.features), np.prod(shape)).reshape(shape) for v in values]
        )


def _node(split: np.ndarray, group: np.ndarray, bins: np.ndarray, level: int) -> np.ndarray:
    """The place of each row's node among those of a level."""
    rows, node = np.arange(len(group)), np.zeros(len(group), np.int64)
    for above in range(level):
        feature, last = split[group, 2**above - 1 + node].T
        node = 2 * node + (bins[rows, feature] > last)
    return node


def _best_splits(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per group and node, the feature and last bin on the left that gain most, and the sums of both halves.

    Where nothing gains, all rows stay on the left.
    """
    left = sums.cumsum(-1)
    whole = left[..., -1:]
    gain = sum(pull**2 / (weight + 1.0) for pull, weight in (left, whole - left)) - whole[0] ** 2 / (whole[1] + 1.0)
    groups, nodes = gain.shape[:2]
    flat = gain.reshape(groups, nodes, -1)
    best = np.where(flat.max(-1) > 1e-9, flat.argmax(-1), BINS - 1)
    taken = np.take_along_axis(left.reshape(2, groups, nodes, -1), best[None, ..., None], -1)
    halves = np.concatenate([taken, whole[:, :, :, 0] - taken], -1).reshape(2, groups, 2 * nodes)
    return np.stack([best // BINS, best % BINS], -1), halves
