"""Joining a large frame to a small aggregate of itself."""

from __future__ import annotations

from pyspark.sql import DataFrame

from closebell.sources.workspace import ensure_checkpoint_dir


def stored_join(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join `big` to an aggregate `small`, which is stored first and so computed once.

    Adaptive execution knows the stored bytes: it broadcasts a small table, and
    otherwise shuffles both sides and splits skewed partitions.
    """
    ensure_checkpoint_dir(big.sparkSession)
    return big.join(small.checkpoint(eager=True), on, how)
