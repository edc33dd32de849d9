"""Per-source normalisation and per-session features.

A source can hold a large share of all articles (a forum that is also the
fallback name of its dataset), so nothing here windows or groups the article
rows by source alone without map-side partial aggregation: statistics are
``groupBy`` aggregates, joined back to the articles through `stored_join`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.config import STUDY_END, STUDY_START
from closebell.operators.joins import stored_join
from closebell.operators.sessions import calendar_sessions


def source_stats(scored: DataFrame, source_col: str = "source", score_col: str = "sentiment_score") -> DataFrame:
    """Per source: rows (repeats included), non-null scores, their mean (null
    when none) and sample standard deviation (null below two, 0.0 when constant)."""
    return scored.groupBy(source_col).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(score_col).alias("n_scores"),
        F.avg(score_col).alias("score_mean"),
        F.stddev_samp(score_col).alias("score_std"),
    )


def source_tone_by_year(
    scored: DataFrame, source_col: str = "source", score_col: str = "sentiment_score"
) -> DataFrame:
    """Per source and UTC event year: rows, mean and sample std of the scores.
    A drifting mean shows where full-history z-scores mix different tones."""
    from closebell.functions.timestamps import utc_year

    return (
        scored.groupBy(source_col, utc_year(F.col("event_time_utc")).alias("event_year"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg(score_col).alias("score_mean"),
            F.stddev_samp(score_col).alias("score_std"),
        )
        .orderBy(source_col, "event_year")
    )


def session_source_mix(with_session: DataFrame) -> DataFrame:
    """Per session and subset: article count and its share of the session, so
    a feature can be discounted on sessions one source dominates. Both
    aggregates are partial ``groupBy``s; the per-session totals join back on a
    table with one row per session."""
    per_subset = with_session.groupBy("session", "subset").agg(F.count(F.lit(1)).alias("n"))
    totals = per_subset.groupBy("session").agg(F.sum("n").alias("_total"))
    return (
        per_subset.join(totals, "session")
        .select("session", "subset", F.col("n").cast("long").alias("n"), (F.col("n") / F.col("_total")).alias("share"))
        .orderBy("session", "subset")
    )


def _z(score, mean, std):
    z = F.try_divide(score - mean, std)
    return F.coalesce(z, F.lit(0.0))


def with_zscore(
    scored: DataFrame, mean_col: str, std_col: str, score_col: str = "sentiment_score", out_col: str = "sent_z"
) -> DataFrame:
    """Add the z-score against statistics that the rows carry; 0.0 where these are missing or the std is 0."""
    return scored.withColumn(out_col, _z(F.col(score_col), F.col(mean_col), F.col(std_col)))


def source_zscore(
    scored: DataFrame,
    source_col: str = "source",
    score_col: str = "sentiment_score",
    out_col: str = "sent_z",
) -> DataFrame:
    """Add ``(score - mean) / sample std`` of the row's source over all its
    rows. A null score, a single-row or a constant source give 0.0."""
    stats = scored.groupBy(source_col).agg(
        F.avg(score_col).alias("_m"), F.stddev_samp(score_col).alias("_sd")
    )
    joined = stored_join(scored, stats, [source_col], how="left")
    return joined.withColumn(out_col, _z(F.col(score_col), F.col("_m"), F.col("_sd"))).drop("_m", "_sd")


def point_in_time_zscore(
    scored: DataFrame,
    source_col: str = "source",
    session_col: str = "session",
    score_col: str = "sentiment_score",
    out_col: str = "sent_z_pit",
) -> DataFrame:
    """Add the z-score against the source's history up to and including the
    row's own session, so a value never changes when later news arrives.

    Articles are first reduced to one row per (source, session) with count,
    mean, spread, min and max; running totals over those rows (at most one per
    session of the calendar for each source) give the history's moments, which
    are joined back to the articles.
    """
    per_session = scored.groupBy(source_col, session_col).agg(
        F.count(score_col).alias("_n"),
        F.avg(score_col).alias("_mean"),
        F.var_pop(score_col).alias("_var"),
        F.min(score_col).alias("_lo"),
        F.max(score_col).alias("_hi"),
    ).filter(F.col("_n") > 0)
    history = Window.partitionBy(source_col).orderBy(session_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n = F.sum("_n").over(history)
    weighted = F.sum(F.col("_n") * F.col("_mean")).over(history)
    within = F.sum(F.col("_n") * F.col("_var")).over(history)
    squares = F.sum(F.col("_n") * F.col("_mean") * F.col("_mean")).over(history)
    running = per_session.select(
        source_col,
        session_col,
        n.alias("_N"),
        weighted.alias("_S"),
        within.alias("_W"),
        squares.alias("_Q"),
        F.min("_lo").over(history).alias("_LO"),
        F.max("_hi").over(history).alias("_HI"),
    )
    mean = F.col("_S") / F.col("_N")
    m2 = F.greatest(F.col("_W") + F.col("_Q") - F.col("_N") * mean * mean, F.lit(0.0))
    std = F.when((F.col("_N") > 1) & (F.col("_HI") > F.col("_LO")), F.sqrt(m2 / (F.col("_N") - 1)))
    moments = running.select(source_col, session_col, mean.alias("_m"), std.alias("_sd"))
    joined = stored_join(scored, moments, [source_col, session_col], how="left")
    return joined.withColumn(out_col, _z(F.col(score_col), F.col("_m"), F.col("_sd"))).drop("_m", "_sd")


def session_statistics(z_col: str) -> list[Column]:
    """Count, mean, sample std (0.0 for a single article) and sum of the z-scores of a group."""
    return [
        F.count(F.lit(1)).alias("news_count"),
        F.avg(z_col).alias("sent_mean"),
        F.coalesce(F.stddev_samp(z_col), F.lit(0.0)).alias("sent_std"),
        F.sum(z_col).alias("sent_sum"),
    ]


def session_features(z: DataFrame, z_col: str = "sent_z", session_col: str = "session") -> DataFrame:
    """One row per session with articles and the statistics of their z-scores."""
    return z.groupBy(session_col).agg(*session_statistics(z_col)).withColumnRenamed(session_col, "session")


def trim_sessions(daily: DataFrame, start: str = STUDY_START, end: str = STUDY_END) -> DataFrame:
    """Keep start <= session <= end, in session order."""
    lo, hi = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    return daily.filter(F.col("session").between(lo, hi)).orderBy("session")


def dense_session_features(
    daily: DataFrame, calendar: DataFrame, start: str = STUDY_START, end: str = STUDY_END
) -> DataFrame:
    """A row for every session of the calendar in range; zeros where no news."""
    sessions = calendar_sessions(calendar, start, end)
    return (
        sessions.join(daily, "session", "left")
        .select(
            "session",
            F.coalesce(F.col("news_count"), F.lit(0).cast("long")).alias("news_count"),
            F.coalesce(F.col("sent_mean"), F.lit(0.0)).alias("sent_mean"),
            F.coalesce(F.col("sent_std"), F.lit(0.0)).alias("sent_std"),
            F.coalesce(F.col("sent_sum"), F.lit(0.0)).alias("sent_sum"),
        )
        .orderBy("session")
    )


def session_news_gaps(
    daily: DataFrame, calendar: DataFrame, start: str = STUDY_START, end: str = STUDY_END
) -> DataFrame:
    """Sessions in range with no article, and the latest earlier session that
    had one (null if none). Both inputs are bounded by the calendar range."""
    sessions = calendar_sessions(calendar, start, end)
    marked = sessions.join(daily.select("session", F.lit(True).alias("_news")), "session", "left")
    before = Window.orderBy("session").rowsBetween(Window.unboundedPreceding, -1)
    return (
        marked.withColumn("prev_news_session", F.max(F.when(F.col("_news"), F.col("session"))).over(before))
        .filter(F.col("_news").isNull())
        .select("session", "prev_news_session")
        .orderBy("session")
    )
