"""Spark jobs against the DuckDB SQL that states their result."""

import math
import os

import duckdb
import pytest

from closebell.plans import folder_jobs, oracles
from tests.conftest import data_dir

CASES = [
    ("feed_scan", oracles.FEED_SCAN_SQL, folder_jobs.feed_scan),
    ("feed_row_count", oracles.FEED_ROW_COUNT_SQL, folder_jobs.feed_row_count),
    ("text_normalize", oracles.TEXT_NORMALIZE_SQL, folder_jobs.text_normalize),
    ("trading_calendar", oracles.TRADING_CALENDAR_SQL, folder_jobs.trading_calendar),
    ("events_daily_sentiment", oracles.EVENTS_DAILY_SENTIMENT_SQL, folder_jobs.events_daily_sentiment),
    ("event_time_resolve", oracles.EVENT_TIME_RESOLVE_SQL, folder_jobs.event_time_resolve),
    ("valid_time_filter", oracles.VALID_TIME_FILTER_SQL, folder_jobs.valid_time_filter),
    ("event_range_filter", oracles.EVENT_RANGE_FILTER_SQL, folder_jobs.event_range_filter),
    ("session_cutoff", oracles.SESSION_CUTOFF_SQL, folder_jobs.session_cutoff),
    ("total_summary", oracles.TOTAL_SUMMARY_SQL, folder_jobs.total_summary),
    ("source_resolve", oracles.SOURCE_RESOLVE_SQL, folder_jobs.source_resolve),
    ("daily_sentiment", oracles.DAILY_SENTIMENT_SQL, folder_jobs.daily_sentiment),
    ("subset_resolve", oracles.SUBSET_RESOLVE_SQL, folder_jobs.subset_resolve),
    ("subset_summary", oracles.SUBSET_SUMMARY_SQL, folder_jobs.subset_summary),
    ("daily_coverage", oracles.DAILY_COVERAGE_SQL, folder_jobs.daily_coverage),
    ("weekly_coverage", oracles.WEEKLY_COVERAGE_SQL, folder_jobs.weekly_coverage),
    ("end_to_end_features", oracles.DAILY_SENTIMENT_SQL, folder_jobs.end_to_end_features),
    ("daily_csv_export", oracles.DAILY_SENTIMENT_SQL, folder_jobs.daily_csv_export),
    ("session_range_sort", oracles.DAILY_SENTIMENT_SQL, folder_jobs.session_range_sort),
    ("session_features", oracles.SESSION_FEATURES_SQL, folder_jobs.session_features),
    ("source_score_stats", oracles.SOURCE_SCORE_STATS_SQL, folder_jobs.source_score_stats),
    ("dense_session_features", oracles.DENSE_SESSION_FEATURES_SQL, folder_jobs.dense_session_features),
    ("session_news_gaps", oracles.SESSION_NEWS_GAPS_SQL, folder_jobs.session_news_gaps),
    ("ingest_rejects", oracles.INGEST_REJECTS_SQL, folder_jobs.ingest_rejects),
    ("ingest_audit", oracles.INGEST_AUDIT_SQL, folder_jobs.ingest_audit),
    ("ingest_summary", oracles.INGEST_SUMMARY_SQL, folder_jobs.ingest_summary),
    ("relevance_report", oracles.RELEVANCE_REPORT_SQL, folder_jobs.relevance_report),
    ("coverage_pivot", oracles.COVERAGE_PIVOT_SQL, folder_jobs.coverage_pivot),
    ("coverage_stack", oracles.COVERAGE_STACK_SQL, folder_jobs.coverage_stack),
    ("early_close_daily_features", oracles.EARLY_CLOSE_DAILY_FEATURES_SQL, folder_jobs.early_close_daily_features),
    (
        "point_in_time_daily_features",
        oracles.POINT_IN_TIME_DAILY_FEATURES_SQL,
        folder_jobs.point_in_time_daily_features,
    ),
]


def _norm(value):
    if isinstance(value, float):
        return round(value, 6) + 0.0 if not math.isnan(value) else "nan"
    if hasattr(value, "isoformat") and not isinstance(value, str):
        return value.isoformat()
    return value


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'America/Chicago'")
    for name in ("news_feed", "market_closures", "events"):
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,job", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, scale, name, sql, job):
    folder = data_dir(scale)
    expected = sorted(_duck(folder, sql), key=repr)
    got = sorted((tuple(_norm(v) for v in row) for row in job(spark, folder).collect()), key=repr)
    assert len(got) == len(expected)
    assert got == expected


def test_events_first_session(spark):
    first = folder_jobs.events_daily_sentiment(spark, data_dir("sf0.001")).first()
    assert (str(first.session), first.news_count) == ("2024-01-02", 66)
    assert (round(first.sent_mean, 6), round(first.sent_std, 6), round(first.sent_sum, 6)) == (0.06441, 1.116592, 4.251042)
