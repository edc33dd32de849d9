"""Source quantiles job: add a delivery's scores to the stored sketch of each source.

An update reads the new scores and the sketches, never the archive. The table remembers
the deliveries that it holds, so none is added twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closebell.operators.quantiles import merge_sketches, sketch_quantiles, source_sketches
from closebell.sources.stages import StageLayout, read_table, replace_table
from closebell.sources.versions import current_version

SKETCH_SCHEMA = "source string, n_scores bigint, sketch binary"


def update_source_sketches(spark: SparkSession, scored: DataFrame, name: str, layout: StageLayout) -> bool:
    """Add the scores of the delivery called `name`, unless that was done before."""
    version = current_version(spark, layout.source_sketches)
    applied = version.notes["deliveries"] if version else []
    if name in applied:
        return False
    stored = read_table(spark, layout.source_sketches, SKETCH_SCHEMA)
    merged = merge_sketches(stored, source_sketches(scored))
    replace_table(merged, layout.source_sketches, [], {"deliveries": [*applied, name]})
    return True


def read_source_quantiles(spark: SparkSession, layout: StageLayout) -> DataFrame:
    return sketch_quantiles(read_table(spark, layout.source_sketches, SKETCH_SCHEMA))
