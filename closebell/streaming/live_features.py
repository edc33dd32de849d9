"""Features that follow the feed as it arrives: per session, and per burst of a source's news.

Spark keeps the running statistics in the stream's checkpoint, so every arriving row counts
once, whatever its order or age. Each micro-batch replaces the result table as a whole, and
one that is replayed after a stop writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from closebell.config import BURST_GAP, FREEZE_DATE, STUDY_END
from closebell.operators.features import session_statistics, source_stats, with_zscore
from closebell.operators.relevance import relevant_rows
from closebell.operators.scoring import AnyClassifier, score_rows
from closebell.operators.sessions import assign_sessions
from closebell.sources.stages import DAILY_SCHEMA, StageLayout, read_table, replace_table
from closebell.streaming.ingest_stream import clean_stream, feed_stream

STATS_SCHEMA = "source string, n_rows bigint, n_scores bigint, score_mean double, score_std double"
BURST_SCHEMA = "source string, burst_start timestamp, burst_end timestamp, news_count bigint, score_mean double"


def freeze_source_stats(with_session: DataFrame, layout: StageLayout, freeze_date: str = FREEZE_DATE) -> None:
    """Store the source statistics of scored articles with sessions up to `freeze_date`."""
    known = with_session.filter(F.col("session") <= F.to_date(F.lit(freeze_date)))
    replace_table(source_stats(known), layout.frozen_stats, [], {"freeze_date": freeze_date})


def scored_stream(spark: SparkSession, landing_dir: str, classifier: AnyClassifier, max_files: int | None) -> DataFrame:
    """Relevant articles with their scores, as feed files arrive in `landing_dir`."""
    return score_rows(relevant_rows(clean_stream(feed_stream(spark, landing_dir, max_files))), classifier)


def _keep_current(result: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Process all files that have arrived, keep the table at `path` equal to `result`, and stop."""
    query = (
        result.writeStream.foreachBatch(lambda rows, number: replace_table(rows, path, [], {"batch": number}))
        .option("checkpointLocation", checkpoint)
        .outputMode("complete")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def run_live_features(
    spark: SparkSession,
    landing_dir: str,
    calendar: DataFrame,
    layout: StageLayout,
    freeze_date: str = FREEZE_DATE,
    end: str = STUDY_END,
    classifier: AnyClassifier = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the features of sessions after `freeze_date` current, with the frozen source statistics.

    The state has one row per session. `freeze_source_stats` must have run before.
    """
    frozen = read_table(spark, layout.frozen_stats, STATS_SCHEMA).select("source", "score_mean", "score_std")
    articles = assign_sessions(scored_stream(spark, landing_dir, classifier, max_files_per_trigger), calendar)
    live = articles.filter((F.col("session") > F.to_date(F.lit(freeze_date))) & (F.col("session") <= F.to_date(F.lit(end))))
    scaled = with_zscore(live.join(frozen, "source", "left"), "score_mean", "score_std")
    result = scaled.groupBy("session").agg(*session_statistics("sent_z"))
    return _keep_current(result, layout.live_sessions, f"{layout.checkpoints}/live_sessions")


def read_live_features(spark: SparkSession, layout: StageLayout) -> DataFrame:
    return read_table(spark, layout.live_sessions, DAILY_SCHEMA)


def run_news_bursts(
    spark: SparkSession,
    landing_dir: str,
    layout: StageLayout,
    gap: str = BURST_GAP,
    classifier: AnyClassifier = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep each source's bursts of news current: articles less than `gap` apart belong together.

    A late article can lengthen a burst or join two. Articles at exactly 00:00:00 UTC are
    left out, since most of them give only a date. The state has one row per burst.
    """
    articles = scored_stream(spark, landing_dir, classifier, max_files_per_trigger)
    timed = articles.filter(F.unix_micros("event_time_utc") % 86_400_000_000 != 0)
    result = (
        timed.groupBy("source", F.session_window("event_time_utc", gap))
        .agg(
            F.min("event_time_utc").alias("burst_start"),
            F.max("event_time_utc").alias("burst_end"),
            F.count(F.lit(1)).alias("news_count"),
            F.avg("sentiment_score").alias("score_mean"),
        )
        .drop("session_window")
    )
    return _keep_current(result, layout.news_bursts, f"{layout.checkpoints}/news_bursts")


def read_news_bursts(spark: SparkSession, layout: StageLayout) -> DataFrame:
    return read_table(spark, layout.news_bursts, BURST_SCHEMA)
