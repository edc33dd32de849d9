"""Trailing, closure, ticker, restatement and quantile features against plain Python."""

import datetime as dt
import re
import statistics
from collections import defaultdict
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from closebell.operators import windows
from closebell.operators.features import point_in_time_zscore, source_zscore
from closebell.operators.quantiles import QUANTILES
from closebell.operators.tickers import mentioned_tickers
from closebell.plans import folder_jobs
from closebell.plans.quantiles import read_source_quantiles, update_source_sketches
from tests.conftest import data_dir

FIRST, LAST = dt.date(2010, 1, 1), dt.date(2025, 12, 31)


def near(value):
    return pytest.approx(value, abs=1e-9)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def placed(spark, folder):
    return folder_jobs.scored_with_sessions(spark, folder).checkpoint()


@pytest.fixture(scope="module")
def calendar(spark, folder):
    return {r.date: r for r in folder_jobs.load_calendar(spark, folder).collect()}


def test_trailing_features(spark, folder, placed, calendar):
    by_session = defaultdict(list)
    for r in point_in_time_zscore(placed).collect():
        by_session[r.session].append(r.sent_z_pit)
    sessions = [d for d, r in sorted(calendar.items()) if r.is_session and FIRST <= d <= LAST]
    found = folder_jobs.trailing_session_features(spark, folder).collect()
    assert [r.session for r in found] == sessions
    for i, r in enumerate(found):
        for length, count, mean in ((1, r.news_count, r.sent_mean), (5, r.count_5, r.mean_5), (21, r.count_21, r.mean_21)):
            z = [x for s in sessions[max(0, i + 1 - length) : i + 1] for x in by_session[s]]
            assert count == len(z) and mean == near(statistics.fmean(z) if z else 0.0)


def test_later_news_changes_no_earlier_trailing_row(spark, folder, placed):
    day = F.to_date(F.lit("2019-06-28"))
    days = folder_jobs.load_calendar(spark, folder)
    whole, cut = (
        windows.trailing_session_features(point_in_time_zscore(rows), days).filter(F.col("session") <= day).collect()
        for rows in (placed, placed.filter(F.col("session") <= day))
    )
    assert len(whole) > 2000 and all(a.count_21 == b.count_21 and a.mean_21 == near(b.mean_21) for a, b in zip(whole, cut, strict=True))


def test_closure_news(spark, folder, placed, calendar):
    zone = ZoneInfo("America/New_York")
    sessions = [d for d, r in sorted(calendar.items()) if r.is_session]
    articles = [
        (r.event_micros, r.sent_z)
        for r in source_zscore(placed).withColumn("event_micros", F.unix_micros("event_time_utc")).collect()
        if r.event_micros % 86_400_000_000
    ]
    articles.sort()
    found = folder_jobs.closure_news(spark, folder).withColumns(
        {"low": F.unix_micros("closed_from"), "high": F.unix_micros("closed_until")}
    ).collect()
    assert [r.session for r in found] == [d for d in sessions if FIRST <= d <= LAST]
    before = dict(zip(sessions[1:], sessions[:-1], strict=True))
    for r in found:
        closed = dt.datetime.combine(before[r.session], dt.time(), zone) + dt.timedelta(minutes=calendar[before[r.session]].close_minutes)
        opened = dt.datetime.combine(r.session, dt.time(9, 30), zone)
        assert (r.low, r.high) == (int(closed.timestamp() * 1e6), int(opened.timestamp() * 1e6))
        z = [x for t, x in articles if r.low <= t < r.high]
        assert r.news_count == len(z) and r.sent_mean == near(statistics.fmean(z) if z else 0.0)
    assert "NestedLoop" not in folder_jobs.closure_news(spark, folder)._jdf.queryExecution().executedPlan().toString()


def test_closure_after_an_early_close(spark):
    closures = spark.createDataFrame(
        [("XNYS", dt.date(2024, 11, 28), "holiday", None, ""), ("XNYS", dt.date(2024, 11, 29), "early_close", "13:00", "")] * 2,
        "exchange string, closure_date date, kind string, local_close string, label string",
    )
    from closebell.operators.sessions import trading_calendar

    rows = windows.closures_before_sessions(trading_calendar(spark, closures, start="2024-11-20", end="2024-12-05"))
    found = rows.filter("session = '2024-12-02'").select(F.unix_seconds("closed_from"), F.unix_seconds("closed_until")).first()
    utc = [dt.datetime(2024, 11, 29, 18, tzinfo=dt.UTC), dt.datetime(2024, 12, 2, 14, 30, tzinfo=dt.UTC)]
    assert list(found) == [int(t.timestamp()) for t in utc]


@pytest.mark.parametrize(
    "text,tickers",
    [
        ("$spy, and $SPY", ["SPY"]), ("US$SPY", []), ("$500", []), ("$SPY500", []), ("($a)$b", ["A", "B"]), ("$$IBM $ABCDEF é$X $Xé $Y.", ["Y"]),
        (None, []), ("", []), ("$GE$F", ["GE"]), ("$A_ $B-", ["B"]),
    ],
)
def test_mentions(spark, text, tickers):
    frame = spark.createDataFrame([(text,)], "text string")
    assert frame.select(mentioned_tickers(F.col("text"))).first()[0] == tickers


def test_ticker_features(spark, folder, placed):
    z = source_zscore(placed).select("article_id", "session", "sent_z")
    texts = folder_jobs.relevant_raw(spark, folder).select("article_id", "text")
    groups = defaultdict(list)
    for r in z.join(texts, "article_id").collect():
        for ticker in {t.upper() for t in re.findall(r"(?<![\w$])\$([A-Za-z]{1,5})(?!\w)", r.text or "")}:
            if FIRST <= r.session <= LAST:
                groups[r.session, ticker].append(r.sent_z)
    found = folder_jobs.ticker_daily_sentiment(spark, folder).collect()
    assert {(r.session, r.ticker) for r in found} == set(groups) and len(found) == len(groups)
    for r in found:
        z = groups[r.session, r.ticker]
        spread = statistics.stdev(z) if len(z) > 1 else 0.0
        assert (r.news_count, r.sent_mean, r.sent_std, r.sent_sum) == (len(z), near(statistics.fmean(z)), near(spread), near(sum(z)))


def test_restatement(spark, folder):
    found = folder_jobs.late_news_restatement(spark, folder).collect()
    old = {r.session: r for r in folder_jobs.session_range_sort(spark, folder).collect()}
    assert {r.session for r in found if r.count_before} == set(old)
    for r in found:
        assert r.count_after >= r.count_before
        if r.count_before:
            assert (r.count_before, r.mean_before) == (old[r.session].news_count, near(old[r.session].sent_mean))
        else:
            assert r.mean_before is r.mean_restated is None
        if r.count_after == r.count_before:
            assert r.mean_after == near(r.mean_restated)
    assert any(r.count_after > r.count_before for r in found)


def test_source_quantiles_after_many_deliveries(spark, workspace):
    rows = spark.range(60_000).select(
        F.when(F.col("id") % 3 == 0, "small").otherwise("large").alias("source"), F.pmod(F.xxhash64("id"), F.lit(5000)).cast("double").alias("sentiment_score"), "id"
    )
    one = spark.createDataFrame([("lone", 0.5, 0), ("lone", None, 1)], "source string, sentiment_score double, id long")
    for part in range(6):
        delivery = rows.filter(F.col("id") % 6 == part)
        assert update_source_sketches(spark, delivery.unionByName(one) if part == 0 else delivery, f"delivery {part}", workspace)
    assert not update_source_sketches(spark, rows, "delivery 3", workspace)
    found = {r.source: r for r in read_source_quantiles(spark, workspace).collect()}
    assert [found["lone"][q] for q in ("n_scores", *QUANTILES)] == [1] + [0.5] * 5
    scores = defaultdict(list)
    for r in rows.collect():
        scores[r.source].append(r.sentiment_score)
    for source, values in scores.items():
        assert found[source].n_scores == len(values)
        for name, q in QUANTILES.items():
            value = found[source][name]
            assert value in values
            assert sum(v < value for v in values) / len(values) <= q + 0.01
            assert sum(v <= value for v in values) / len(values) >= q - 0.01
