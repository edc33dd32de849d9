"""Resumable ingest: the feed folder read as a stream of arriving Parquet files.

Cleaning is the batch ingest's. Each stored row is keyed by the file it came
from and its position in that file, so a key never changes once written and
identical rows stay apart. The Parquet file sink commits every micro-batch in
its own log together with the checkpoint, so a stop at any point followed by a
restart stores each arriving row exactly once; a restart with no new file adds
nothing. Stream output lives in its own folder, apart from full-refresh output
(whose keys follow a different scheme).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from closebell.config import MAX_TEXT_CHARS, STUDY_END, STUDY_START
from closebell.operators.clean import raw_columns, tag_feed
from closebell.sources.feed import FEED_SCHEMA
from closebell.sources.stages import RAW_SCHEMA, StageLayout


def file_position_key() -> Column:
    """``<sha256 of the file path>:<row index in the file>``."""
    return F.concat(
        F.sha2(F.col("_metadata.file_path"), 256), F.lit(":"), F.col("_metadata.row_index").cast("string")
    )


def feed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream with the declared feed schema."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def clean_stream(
    stream: DataFrame, start: str = STUDY_START, end: str = STUDY_END, max_chars: int = MAX_TEXT_CHARS
) -> DataFrame:
    """news_raw rows of a feed stream, keyed by file position. Late event times
    are accepted whenever they arrive: nothing here waits on event time."""
    keyed = stream.withColumn("_position_key", file_position_key())
    tagged = tag_feed(keyed, start, end)
    return tagged.filter(F.col("reject_reason").isNull()).select(
        *raw_columns(max_chars).values(), F.col("_position_key").alias("article_id")
    ).select(*RAW_SCHEMA.fieldNames())


def run_ingest_stream(
    spark: SparkSession,
    landing_dir: str,
    layout: StageLayout,
    max_files_per_trigger: int | None = None,
    start: str = STUDY_START,
    end: str = STUDY_END,
) -> StreamingQuery:
    """Process every file that has arrived and stop (``availableNow``); run it
    again, on a schedule or after a failure, to pick up where it left off."""
    rows = clean_stream(feed_stream(spark, landing_dir, max_files_per_trigger), start, end)
    query = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", f"{layout.checkpoints}/ingest_stream")
        .partitionBy("event_year")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(layout.raw_stream)
    )
    query.awaitTermination()
    return query


def read_raw_stream(spark: SparkSession, layout: StageLayout) -> DataFrame:
    """The committed stream output (the sink's log hides partial writes)."""
    return spark.read.schema(RAW_SCHEMA).parquet(layout.raw_stream)
