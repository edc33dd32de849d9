"""Typical scores and spreads per source that outliers don't move, kept as mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = {"q05": 0.05, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q95": 0.95}
# Keeps ranks within about 0.4 %, at some 10 KB for a large source.
SKETCH_SIZE = 1000


def source_sketches(scored: DataFrame) -> DataFrame:
    """Per source, the number of scores and a sketch of their distribution."""
    return (
        scored.filter(F.col("sentiment_score").isNotNull())
        .groupBy("source")
        .agg(F.count("sentiment_score").alias("n_scores"), F.kll_sketch_agg_double("sentiment_score", SKETCH_SIZE).alias("sketch"))
    )


def merge_sketches(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """The sketches of both together; a source of one side alone keeps its own."""
    return (
        stored.unionByName(arrived)
        .groupBy("source")
        .agg(F.sum("n_scores").alias("n_scores"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    )


def sketch_quantiles(sketches: DataFrame) -> DataFrame:
    """n_scores and the quantiles of each source; every quantile is one of its scores."""
    found = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return sketches.select("source", "n_scores", *found)
