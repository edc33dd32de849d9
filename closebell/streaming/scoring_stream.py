"""Micro-batch scoring of ``news_raw`` rows as the ingest stream stores them.

Each micro-batch keeps its relevant rows, drops those already in
``news_scored`` (anti join on the article key, restricted to the batch's year
partitions) and appends the rest with the classifier's scores. A replayed or
restarted batch therefore adds nothing, and irrelevant rows never reach the
classifier. Full-history features are not streamed: a new article changes
every z-score of its source, so the daily table is rebuilt in batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from closebell.config import FILTERED_SUBSETS, MARKET_KEYWORDS
from closebell.operators.relevance import relevant_rows
from closebell.operators.scoring import AnyClassifier, pending_rows, score_rows
from closebell.sources.stages import (
    RAW_SCHEMA,
    SCORED_STORED_SCHEMA,
    StageLayout,
    append_scores,
    read_scored,
    read_table,
)


def score_micro_batch(
    batch: DataFrame,
    scored_path: str,
    classifier: AnyClassifier = None,
    keywords: tuple[str, ...] = MARKET_KEYWORDS,
    filtered_subsets: tuple[str, ...] = FILTERED_SUBSETS,
) -> int:
    """Score the relevant, not yet scored rows of one batch; returns rows added."""
    spark = batch.sparkSession
    # of all rows, since only the relevant ones' years would need their texts
    years = [r["event_year"] for r in batch.select("event_year").distinct().collect()]
    if not years:
        return 0
    relevant = relevant_rows(batch, keywords, filtered_subsets)
    stored = read_table(spark, scored_path, SCORED_STORED_SCHEMA).filter(F.col("event_year").isin(years))
    return append_scores(spark, score_rows(pending_rows(relevant, stored), classifier), scored_path, years=years)


def run_scoring_stream(
    spark: SparkSession,
    layout: StageLayout,
    classifier: AnyClassifier = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Score everything the ingest stream has committed, then stop."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    source = reader.parquet(layout.raw_stream)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        score_micro_batch(batch, layout.scored_stream, classifier)

    query = (
        source.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", f"{layout.checkpoints}/scoring_stream")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def read_scored_stream(spark: SparkSession, layout: StageLayout) -> DataFrame:
    return read_scored(spark, layout.scored_stream)
