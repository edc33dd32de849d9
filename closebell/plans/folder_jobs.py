"""Jobs over one data folder holding ``news_feed``, ``feed_delivery`` and
``market_closures`` Parquet files (plus, for the events slice, ``events``).

Each function takes ``(spark, data_dir)`` and returns a DataFrame. Functions
that exercise a stored stage run the real job into a fresh folder under the
shared checkpoint root and return what was written, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.config import (
    CALENDAR_END,
    CALENDAR_START,
    LONG_LEXICON_NEGATIVE,
    LONG_LEXICON_POSITIVE,
    STUDY_END,
    STUDY_START,
    TRAINING_THROUGH_YEAR,
)
from closebell.functions.timestamps import wall_clock_as_utc
from closebell.operators import clean, features, relevance, reports, scoring, sessions, windows
from closebell.operators.fast_scorer import load_scorer, save_scorer, train_fast_scorer as fit_scorer
from closebell.operators.restatement import restated_sessions
from closebell.operators.tickers import mentioned_tickers, ticker_features
from closebell.operators.topics import session_topics as topic_weights, text_terms
from closebell.plans import coverage as coverage_plan
from closebell.plans import daily as daily_plan
from closebell.plans.agent_data import read_observations, write_agent_data
from closebell.plans.corrections import admit_delivery, apply_delivery, read_archive, start_archive
from closebell.plans.end_to_end import daily_result, run_end_to_end
from closebell.plans.ingest import audit_frame, ingest_frame, run_ingest
from closebell.plans.outlets import read_outlets, run_outlet_register
from closebell.plans.quantiles import read_source_quantiles, update_source_sketches
from closebell.plans.refresh import run_full_refresh
from closebell.plans.rescore import run_rescore
from closebell.plans.score import run_incremental_scoring
from closebell.sources.closures import nyse_rule_closures, read_market_closures
from closebell.sources.feed import FEED_COLUMNS, feed_row_count as count_feed_rows, read_feed
from closebell.sources.stages import (
    SCORED_SCHEMA,
    StageLayout,
    append_scores,
    export_daily_csv,
    read_daily_csv,
    read_raw,
    read_rejects,
    read_scored,
    write_raw,
)
from closebell.sources.workspace import ensure_checkpoint_dir, fresh_workspace


def feed_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/news_feed.parquet"


def closures_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/market_closures.parquet"


def load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, feed_path(data_dir))


def load_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, f"{data_dir.rstrip('/')}/feed_delivery.parquet")


def load_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    closures = read_market_closures(spark, closures_path(data_dir))
    return sessions.trading_calendar(spark, closures, start=CALENDAR_START, end=CALENDAR_END)


def raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """news_raw rows of the feed, computed without storing them."""
    return ingest_frame(load_feed(spark, data_dir))


def raw_rows_unkeyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """news_raw columns without the article key, for reports that never use it.

    The rows are dealt over all tasks before their texts are cleaned: a large file can have
    few row groups, each of which one task reads.
    """
    dealt = load_feed(spark, data_dir).withColumn("_row", F.monotonically_increasing_id()).repartition("_row").drop("_row")
    tagged = clean.tag_feed(dealt)
    return tagged.filter(F.col("reject_reason").isNull()).select(*clean.raw_columns().values())


def relevant_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return relevance.relevant_rows(raw_rows(spark, data_dir))


def lexicon_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """news_scored rows of every relevant article, from the lexicon classifier.

    The rows are narrow (no text), so they are checkpointed once: the feature
    steps read them several times (statistics, then the join back).
    """
    ensure_checkpoint_dir(spark)
    return scoring.score_rows(relevant_raw(spark, data_dir)).checkpoint(eager=True)


def scored_with_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.assign_sessions(lexicon_scored(spark, data_dir), load_calendar(spark, data_dir))


def _fresh_layout(spark: SparkSession, name: str) -> StageLayout:
    return StageLayout(fresh_workspace(spark, name))


def _ingested(spark: SparkSession, data_dir: str, name: str) -> StageLayout:
    layout = _fresh_layout(spark, name)
    run_ingest(spark, load_feed(spark, data_dir), layout)
    return layout


def _scored_stages(spark: SparkSession, data_dir: str, name: str) -> StageLayout:
    layout = _ingested(spark, data_dir, name)
    run_incremental_scoring(spark, layout)
    return layout


# Feed and cleaning -----------------------------------------------------------


def feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed as delivered, with its declared schema."""
    return load_feed(spark, data_dir)


def feed_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """All feed rows, before any parsing; null when unknown."""
    return count_feed_rows(spark, feed_path(data_dir))


def metadata_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows with the metadata values later steps read."""
    return clean.with_metadata(load_feed(spark, data_dir)).select(*FEED_COLUMNS, *clean.metadata_columns())


def event_time_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed row's event instant in UTC, null when it does not resolve."""
    return clean.with_metadata(load_feed(spark, data_dir)).select(
        "date", "extra_fields", clean.event_time_utc().alias("event_time_utc")
    )


def source_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed row's publisher, the z-score group."""
    return clean.with_metadata(load_feed(spark, data_dir)).select("extra_fields", clean.source_name().alias("source"))


def subset_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed row's dataset, the relevance and coverage group."""
    return clean.with_metadata(load_feed(spark, data_dir)).select("extra_fields", clean.subset_name().alias("subset"))


def text_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed text and its classifier-ready form."""
    from closebell.functions.text import normalize_text

    return load_feed(spark, data_dir).select("text", normalize_text(F.col("text")).alias("clean_text"))


def valid_time_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows whose event time resolves."""
    tagged = clean.tag_feed(load_feed(spark, data_dir))
    return tagged.filter(F.col("event_time_utc").isNotNull()).select(*FEED_COLUMNS, "event_time_utc")


def event_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows whose event time lies in the study period, bounds included."""
    return valid_time_filter(spark, data_dir).filter(
        clean.in_range(F.col("event_time_utc"), STUDY_START, STUDY_END)
    )


def article_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed row with its stable, unique article_id."""
    return clean.with_article_key(load_feed(spark, data_dir))


# Ingest and its reports -------------------------------------------------------


def ingest_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job and return the stored news_raw."""
    layout = _ingested(spark, data_dir, "ingest")
    return read_raw(spark, layout.news_raw)


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counters of an ingest run from empty."""
    layout = _fresh_layout(spark, "audit")
    return audit_frame(spark, run_ingest(spark, load_feed(spark, data_dir), layout, quarantine=False))


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantined feed rows of an ingest run, with their reason."""
    layout = _ingested(spark, data_dir, "rejects")
    return read_rejects(spark, layout.news_raw)


def raw_table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append ingest rows to a news_raw that does not exist yet; read it back."""
    layout = _fresh_layout(spark, "raw-write")
    write_raw(raw_rows(spark, data_dir), layout.news_raw, "append")
    return read_raw(spark, layout.news_raw)


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ingest_summary(raw_rows_unkeyed(spark, data_dir))


def subset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.subset_summary(raw_rows_unkeyed(spark, data_dir))


def total_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.total_summary(raw_rows_unkeyed(spark, data_dir))


def raw_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and score, then rebuild news_raw from the feed; returns news_raw."""
    layout = _scored_stages(spark, data_dir, "refresh")
    run_full_refresh(spark, load_feed(spark, data_dir), layout)
    return read_raw(spark, layout.news_raw)


def orphan_score_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and score, refresh news_raw, prune orphaned scores; returns news_scored."""
    layout = _scored_stages(spark, data_dir, "prune")
    run_full_refresh(spark, load_feed(spark, data_dir), layout)
    return read_scored(spark, layout.news_scored)


# Relevance and scoring ---------------------------------------------------------


def relevance_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """news_raw rows worth scoring."""
    return relevant_raw(spark, data_dir)


def signed_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon label, confidence and signed score of every relevant article."""
    labelled = scoring.with_signed_score(scoring.lexicon_predictions(relevant_raw(spark, data_dir)))
    return labelled.select("article_id", "sentiment_label", "confidence", "sentiment_score")


def lexicon_factory() -> scoring.TextClassifier:
    return scoring.LexiconClassifier()


def classify_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top label and confidence of every relevant article through the
    model path (an Arrow pandas UDF), here with the lexicon model."""
    labelled = scoring.model_predictions(relevant_raw(spark, data_dir), lexicon_factory)
    return labelled.select("article_id", "sentiment_label", "confidence")


def relevance_keyword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market keyword, archive articles containing it and those it alone keeps."""
    return reports.relevance_keyword_hits(raw_rows_unkeyed(spark, data_dir))


def relevance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword filter counters right after ingest, with nothing scored yet."""
    raw = raw_rows(spark, data_dir)
    return reports.relevance_report(raw, spark.createDataFrame([], SCORED_SCHEMA))


def incremental_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, then score every relevant article once; returns news_scored."""
    layout = _scored_stages(spark, data_dir, "scoring")
    return read_scored(spark, layout.news_scored)


def scored_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append lexicon scores of the relevant rows to an empty news_scored."""
    layout = _fresh_layout(spark, "append")
    append_scores(spark, lexicon_scored(spark, data_dir), layout.news_scored)
    return read_scored(spark, layout.news_scored)


def stage_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three columns of news_scored the features need, read from the stage."""
    layout = _scored_stages(spark, data_dir, "stage-scan")
    return daily_plan.read_scored_stage(spark, layout)


def scored_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key problems in news_scored after ingest and scoring (none when correct)."""
    layout = _scored_stages(spark, data_dir, "key-check")
    return reports.scored_key_check(read_raw(spark, layout.news_raw), read_scored(spark, layout.news_scored))


# Sessions ----------------------------------------------------------------------


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The XNYS day calendar from the closure table."""
    return load_calendar(spark, data_dir).select("date", "is_session", "next_session").orderBy("date")


def session_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.with_cutoff_date(raw_rows_unkeyed(spark, data_dir)).select("event_time_utc", "cutoff_date")


def session_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    with_cutoff = sessions.with_cutoff_date(raw_rows(spark, data_dir))
    return sessions.attach_session(with_cutoff, load_calendar(spark, data_dir)).select(
        "article_id", "cutoff_date", "session"
    )


def session_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.assign_sessions(raw_rows(spark, data_dir), load_calendar(spark, data_dir)).select(
        "article_id", "event_time_utc", "source", "session"
    )


def early_close_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.assign_sessions_early_close(raw_rows(spark, data_dir), load_calendar(spark, data_dir)).select(
        "article_id", "event_time_utc", "session"
    )


# Features ----------------------------------------------------------------------


def source_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    z = features.source_zscore(scored_with_sessions(spark, data_dir))
    return z.select("article_id", "source", "session", "sentiment_score", "sent_z")


def source_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.source_stats(scored_with_sessions(spark, data_dir))


def session_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session, the share of scored articles from each subset."""
    return features.session_source_mix(scored_with_sessions(spark, data_dir))


def source_tone_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-publisher score level and spread by year, to see tone drift."""
    return features.source_tone_by_year(lexicon_scored(spark, data_dir))


def point_in_time_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    z = features.point_in_time_zscore(scored_with_sessions(spark, data_dir))
    return z.select("article_id", "source", "session", "sentiment_score", "sent_z_pit")


def session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-session features before the date trim."""
    return daily_plan.untrimmed_features(lexicon_scored(spark, data_dir), load_calendar(spark, data_dir))


def session_range_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.trim_sessions(session_features(spark, data_dir))


def point_in_time_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_plan.daily_features(
        lexicon_scored(spark, data_dir), load_calendar(spark, data_dir), zscore=daily_plan.ZSCORE_POINT_IN_TIME
    )


def early_close_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_plan.daily_features(lexicon_scored(spark, data_dir), load_calendar(spark, data_dir), early_close=True)


def _daily(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    calendar = load_calendar(spark, data_dir)
    return daily_plan.daily_features(lexicon_scored(spark, data_dir), calendar), calendar


def dense_session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    daily, calendar = _daily(spark, data_dir)
    return features.dense_session_features(daily, calendar)


def session_news_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    daily, calendar = _daily(spark, data_dir)
    return features.session_news_gaps(daily, calendar)


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, score and build the daily CSV from the stored scores; returns
    the daily table as written."""
    layout = _scored_stages(spark, data_dir, "daily")
    daily_plan.run_daily(spark, layout, load_calendar(spark, data_dir))
    return read_daily_csv(spark, layout.daily_csv).orderBy("session")


def daily_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily features as one CSV file and read it back."""
    layout = _fresh_layout(spark, "csv")
    daily, _ = _daily(spark, data_dir)
    export_daily_csv(daily, layout.daily_csv)
    return read_daily_csv(spark, layout.daily_csv)


def end_to_end_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship: ingest, scoring and daily features as one run over stages."""
    layout = _fresh_layout(spark, "end-to-end")
    run_end_to_end(spark, load_feed(spark, data_dir), load_calendar(spark, data_dir), layout)
    return daily_result(spark, layout)


def events_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily features from the shared events table: ``ts`` as a UTC instant,
    ``event_type`` as the source and ``value`` as the score, with sessions
    from the public NYSE rules."""
    events = spark.read.parquet(f"{data_dir.rstrip('/')}/events.parquet")
    scored = events.filter(F.col("ts").isNotNull()).select(
        wall_clock_as_utc(F.col("ts")).alias("event_time_utc"),
        F.col("event_type").alias("source"),
        F.col("value").cast("double").alias("sentiment_score"),
    )
    first_year, last_year = int(CALENDAR_START[:4]), int(CALENDAR_END[:4])
    calendar = sessions.trading_calendar(spark, nyse_rule_closures(spark, first_year, last_year))
    return daily_plan.daily_features(scored, calendar)


def trailing_session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every session's sentiment together with that of the trailing week and month."""
    z = features.point_in_time_zscore(scored_with_sessions(spark, data_dir))
    return windows.trailing_session_features(z, load_calendar(spark, data_dir))


def closure_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """The news that came while the exchange was closed before each session."""
    z = features.source_zscore(scored_with_sessions(spark, data_dir))
    return windows.closure_news(z, load_calendar(spark, data_dir))


def ticker_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily features per ticker that articles mention."""
    ensure_checkpoint_dir(spark)
    mentions = relevant_raw(spark, data_dir).withColumn("tickers", mentioned_tickers(F.col("text")))
    scored = scoring.score_rows(mentions, keep=["tickers"]).checkpoint()
    placed = sessions.assign_sessions(scored, load_calendar(spark, data_dir))
    return ticker_features(features.source_zscore(placed))


def late_news_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the later delivery changes in the daily features, and why."""
    ensure_checkpoint_dir(spark)
    parts = [lexicon_scored(spark, data_dir).withColumn("is_late", F.lit(False))]
    late = relevance.relevant_rows(ingest_frame(load_delivery(spark, data_dir)))
    parts.append(scoring.score_rows(late).withColumn("is_late", F.lit(True)))
    placed = sessions.assign_sessions(parts[0].unionByName(parts[1]), load_calendar(spark, data_dir)).checkpoint()
    return restated_sessions(placed)


def robust_source_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of each source's scores, from the archive's sketches and then the delivery's."""
    layout = _fresh_layout(spark, "quantiles")
    update_source_sketches(spark, lexicon_scored(spark, data_dir), "news_feed", layout)
    delivered = scoring.score_rows(relevance.relevant_rows(ingest_frame(load_delivery(spark, data_dir))))
    update_source_sketches(spark, delivered, "feed_delivery", layout)
    return read_source_quantiles(spark, layout)


def session_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The terms that set each session's news apart, and how they were received."""
    ensure_checkpoint_dir(spark)
    articles = relevant_raw(spark, data_dir).withColumn("terms", text_terms(F.col("text")))
    scored = scoring.score_rows(articles, keep=["terms"]).checkpoint()
    placed = sessions.assign_sessions(scored, load_calendar(spark, data_dir))
    return topic_weights(features.source_zscore(placed))


def outlet_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, then find the sources that are one outlet spelled differently."""
    layout = _ingested(spark, data_dir, "outlets")
    run_outlet_register(spark, layout)
    return read_outlets(spark, layout)


def agent_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trading agent's training and test observations, from point-in-time features."""
    layout = _fresh_layout(spark, "agent-data")
    write_agent_data(spark, point_in_time_daily_features(spark, data_dir), load_calendar(spark, data_dir), layout)
    return read_observations(spark, layout)


# Corrections and new classifiers ------------------------------------------------


def delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the feed, and merge the later delivery only if its format is that of the archive; returns the comparison."""
    layout = _fresh_layout(spark, "delivery-check")
    start_archive(spark, load_feed(spark, data_dir), layout)
    return admit_delivery(spark, load_delivery(spark, data_dir), "feed_delivery", layout)


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive, ingest and score the feed, then apply the later delivery; returns the merged feed."""
    layout = _scored_stages(spark, data_dir, "corrections")
    start_archive(spark, load_feed(spark, data_dir), layout)
    apply_delivery(spark, load_delivery(spark, data_dir), "feed_delivery", layout)
    return read_archive(spark, layout)


def rescore_with_new_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed, then replace all scores by those of a lexicon with longer word lists."""
    layout = _scored_stages(spark, data_dir, "rescore")
    longer = scoring.Lexicon(LONG_LEXICON_POSITIVE, LONG_LEXICON_NEGATIVE)
    run_rescore(spark, layout, longer, "long lexicon")
    return read_scored(spark, layout.news_scored)


def train_fast_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the labels of earlier years, store it, and predict the later articles'."""
    ensure_checkpoint_dir(spark)
    layout = _fresh_layout(spark, "fast-scorer")
    labelled = scoring.lexicon_predictions(relevant_raw(spark, data_dir)).select(
        "article_id", "event_time_utc", "event_year", "text", "sentiment_label"
    ).checkpoint()
    save_scorer(spark, fit_scorer(labelled.filter(F.col("event_year") <= TRAINING_THROUGH_YEAR)), layout.fast_scorer)
    later = labelled.filter(F.col("event_year") > TRAINING_THROUGH_YEAR).withColumnRenamed("sentiment_label", "known_label")
    predicted = load_scorer(spark, layout.fast_scorer).add_predictions(later)
    return predicted.select(
        "article_id",
        "event_time_utc",
        F.col("known_label").alias("sentiment_label"),
        F.col("sentiment_label").alias("predicted_label"),
        "confidence",
    )


# Coverage ----------------------------------------------------------------------


def _relevant_unkeyed(spark: SparkSession, data_dir: str) -> DataFrame:
    return relevance.relevant_rows(raw_rows_unkeyed(spark, data_dir))


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_coverage(_relevant_unkeyed(spark, data_dir))


def coverage_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.coverage_pivot(daily_coverage(spark, data_dir))


def weekly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekly_coverage(coverage_pivot(spark, data_dir))


def coverage_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.coverage_stack(weekly_coverage(spark, data_dir))


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, then run the coverage job over the stored news_raw."""
    layout = _ingested(spark, data_dir, "coverage")
    return coverage_plan.run_coverage(spark, layout)
