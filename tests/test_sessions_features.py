"""Sessions, the calendar, z-scores and daily features on rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from closebell.operators import features, sessions
from closebell.plans import daily as daily_plan
from closebell.sources.closures import nyse_rule_closures, read_market_closures
from tests.conftest import data_dir

D = dt.date


@pytest.fixture(scope="module")
def calendar(spark):
    return sessions.trading_calendar(spark, read_market_closures(spark, data_dir("sf0.001") + "/market_closures.parquet")).cache()


def _sessions_per_year(cal):
    rows = (
        cal.filter(F.col("is_session") & F.col("date").between("2010-01-01", "2025-12-31"))
        .groupBy(F.year("date").alias("y"))
        .count()
        .collect()
    )
    return {r.y: r["count"] for r in rows}


def test_calendar_session_counts(calendar):
    per_year = _sessions_per_year(calendar)
    assert sum(per_year.values()) == 4024
    for y in (2012, 2023, 2025):
        assert per_year[y] == 250
    for y in (2017, 2018, 2022):
        assert per_year[y] == 251
    assert per_year[2020] == 253
    assert all(per_year[y] == 252 for y in per_year if y not in (2012, 2023, 2025, 2017, 2018, 2022, 2020))


def test_rule_calendar_agrees_with_closure_table(spark, calendar):
    rules = sessions.trading_calendar(spark, nyse_rule_closures(spark, 2009, 2027))
    a = calendar.select("date", "is_session", "next_session")
    b = rules.select("date", "is_session", "next_session")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_calendar_edges(calendar):
    got = {r.date: r.next_session for r in calendar.filter(F.col("date").isin(
        D(2024, 1, 6), D(2024, 1, 13), D(2012, 10, 29), D(2021, 12, 31), D(2026, 1, 1), D(2027, 12, 31)
    )).collect()}
    assert got[D(2024, 1, 6)] == D(2024, 1, 8)
    assert got[D(2024, 1, 13)] == D(2024, 1, 16)
    assert got[D(2012, 10, 29)] == D(2012, 10, 31)
    assert got[D(2021, 12, 31)] == D(2021, 12, 31)
    assert got[D(2026, 1, 1)] == D(2026, 1, 2)
    assert got[D(2027, 12, 31)] == D(2027, 12, 31)


CASES = [
    ("2024-01-05 20:59:59", D(2024, 1, 5)),
    ("2024-01-05 21:00:00", D(2024, 1, 8)),
    ("2024-01-12 21:00:00", D(2024, 1, 16)),
    ("2024-03-08 20:30:00", D(2024, 3, 8)),
    ("2024-03-11 20:30:00", D(2024, 3, 12)),
    ("2024-07-01 19:59:59", D(2024, 7, 1)),
    ("2024-07-01 20:00:00", D(2024, 7, 2)),
    ("2024-03-28 20:00:00", D(2024, 4, 1)),
    ("2024-11-29 19:00:00", D(2024, 11, 29)),
    ("2024-01-09 00:00:00", D(2024, 1, 9)),
    ("2012-10-29 14:00:00", D(2012, 10, 31)),
    ("2025-01-09 15:00:00", D(2025, 1, 10)),
    ("2021-12-31 15:00:00", D(2021, 12, 31)),
    ("2010-01-01 00:00:00", D(2010, 1, 4)),
    ("2025-12-31 21:00:00", D(2026, 1, 2)),
]


def _instants(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return df.select("i", F.to_timestamp(F.concat("s", F.lit("Z")), "yyyy-MM-dd HH:mm:ssX").alias("event_time_utc"))


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_session_assignment(spark, calendar, zone):
    instants = _instants(spark, [c[0] for c in CASES]).cache()
    instants.count()
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = dict(
            (r.i, r.session) for r in sessions.assign_sessions(instants, calendar).select("i", "session").collect()
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [got[i] for i in range(len(CASES))] == [c[1] for c in CASES]


def test_cutoff_dates(spark):
    values = ["2024-01-05 20:59:59", "2024-01-05 21:00:00", "2024-07-01 19:59:59", "2024-07-01 20:00:00", "2010-01-01 00:00:00"]
    got = [r.cutoff_date for r in sessions.with_cutoff_date(_instants(spark, values)).orderBy("i").collect()]
    assert got == [D(2024, 1, 5), D(2024, 1, 6), D(2024, 7, 1), D(2024, 7, 2), D(2010, 1, 1)]


def test_early_close_cutoff(spark, calendar):
    # 2024-11-29 closes at 13:00 New York time (18:00 UTC).
    values = ["2024-11-29 17:59:59", "2024-11-29 18:00:00", "2024-11-29 20:59:59", "2024-11-27 20:00:00"]
    got = [r.session for r in sessions.assign_sessions_early_close(_instants(spark, values), calendar).orderBy("i").collect()]
    assert got == [D(2024, 11, 29), D(2024, 12, 2), D(2024, 12, 2), D(2024, 11, 27)]


def _scored(spark):
    rows = [
        ("A", D(2024, 1, 2), 0.9), ("A", D(2024, 1, 2), 0.0), ("A", D(2024, 1, 3), -0.9),
        ("B", D(2024, 1, 2), 0.5), ("B", D(2024, 1, 3), 0.5), ("C", D(2024, 1, 5), -0.7),
    ]
    return spark.createDataFrame(rows, "source string, session date, sentiment_score double")


def test_zscore_and_daily_features(spark):
    z = features.source_zscore(_scored(spark))
    got = sorted((r.source, r.session, round(r.sent_z, 6)) for r in z.collect())
    assert [g[2] for g in got] == [0.0, 1.0, -1.0, 0.0, 0.0, 0.0]
    daily = [
        (r.session, r.news_count, round(r.sent_mean, 6), round(r.sent_std, 6), round(r.sent_sum, 6))
        for r in features.session_features(z).orderBy("session").collect()
    ]
    assert daily == [
        (D(2024, 1, 2), 3, 0.333333, 0.57735, 1.0),
        (D(2024, 1, 3), 2, -0.5, 0.707107, -1.0),
        (D(2024, 1, 5), 1, 0.0, 0.0, 0.0),
    ]


def test_zscore_null_score_and_shift_invariance(spark):
    rows = [("A", D(2024, 1, 2), 0.9), ("A", D(2024, 1, 2), None), ("A", D(2024, 1, 3), -0.3), (None, D(2024, 1, 3), 0.4)]
    df = spark.createDataFrame(rows, "source string, session date, sentiment_score double")
    z = {(r.source, r.sentiment_score): r.sent_z for r in features.source_zscore(df).collect()}
    assert z[("A", None)] == 0.0 and z[(None, 0.4)] == 0.0
    shifted = df.withColumn("sentiment_score", F.col("sentiment_score") + 5)
    z2 = {(r.source, r.sentiment_score): r.sent_z for r in features.source_zscore(shifted).collect()}
    assert z2[("A", 5.9)] == pytest.approx(z[("A", 0.9)])


def test_point_in_time_zscore(spark):
    pit = features.point_in_time_zscore(_scored(spark))
    got = {(r.source, r.session, r.sentiment_score): r.sent_z_pit for r in pit.collect()}
    # A on 2024-01-02: scores 0.9 and 0.0, mean 0.45, std 0.636396.
    assert got[("A", D(2024, 1, 2), 0.9)] == pytest.approx(0.45 / 0.6363961030678927)
    # Last session of A equals the full-history value.
    assert got[("A", D(2024, 1, 3), -0.9)] == pytest.approx(-1.0)
    assert got[("B", D(2024, 1, 3), 0.5)] == 0.0 and got[("C", D(2024, 1, 5), -0.7)] == 0.0


def test_point_in_time_prefix_law(spark):
    rows = [("S", D(2024, 1, 2) + dt.timedelta(days=i % 9), ((i * 37) % 11) / 10 - 0.5) for i in range(60)]
    df = spark.createDataFrame(rows, "source string, session date, sentiment_score double")
    full = {(r.session, r.sentiment_score): r.sent_z_pit for r in features.point_in_time_zscore(df).collect()}
    cut = df.filter(F.col("session") <= D(2024, 1, 6))
    part = {(r.session, r.sentiment_score): r.sent_z_pit for r in features.point_in_time_zscore(cut).collect()}
    for key, value in part.items():
        assert full[key] == pytest.approx(value, abs=1e-12)


def test_dense_and_gaps_partition_the_sessions(spark, calendar):
    rows = [("A", "2024-01-02 15:00:00", 0.5), ("A", "2024-01-03 15:00:00", -0.5), ("B", "2024-01-10 15:00:00", 0.1)]
    scored = spark.createDataFrame(rows, "source string, t string, sentiment_score double").select(
        "source", "sentiment_score", F.to_timestamp(F.concat("t", F.lit("Z")), "yyyy-MM-dd HH:mm:ssX").alias("event_time_utc")
    )
    daily = daily_plan.daily_features(scored, calendar)
    dense = features.dense_session_features(daily, calendar)
    gaps = features.session_news_gaps(daily, calendar)
    assert dense.count() == 4024
    assert gaps.count() + daily.count() == 4024
    prev = {r.session: r.prev_news_session for r in gaps.filter(F.col("session").between("2023-12-29", "2024-01-12")).collect()}
    assert prev[D(2023, 12, 29)] is None
    assert prev[D(2024, 1, 4)] == D(2024, 1, 3)
    assert prev[D(2024, 1, 11)] == D(2024, 1, 10)


def test_source_tone_by_year_matches_pandas(spark):
    import pandas as pd

    rows = [
        ("A", "2019-03-04 10:00:00", 0.5), ("A", "2019-07-01 10:00:00", -0.5), ("A", "2020-01-02 10:00:00", 0.75),
        ("B", "2019-12-31 23:59:59", None), ("B", "2019-05-05 05:05:05", 0.25), ("A", "2019-03-04 10:00:00", 0.5),
    ]
    df = spark.createDataFrame(rows, "source string, t string, sentiment_score double").select(
        "source", "sentiment_score", F.to_timestamp(F.concat("t", F.lit("Z")), "yyyy-MM-dd HH:mm:ssX").alias("event_time_utc")
    )
    got = {(r.source, r.event_year): (r.n_rows, r.score_mean, r.score_std) for r in features.source_tone_by_year(df).collect()}
    pdf = pd.DataFrame(rows, columns=["source", "t", "score"])
    pdf["year"] = pdf["t"].str[:4].astype(int)
    for (source, year), g in pdf.groupby(["source", "year"]):
        n, mean, std = got[(source, year)]
        assert n == len(g)
        assert mean == pytest.approx(g["score"].mean())
        if g["score"].count() > 1:
            assert std == pytest.approx(g["score"].std())
        else:
            assert std is None
    assert len(got) == pdf.groupby(["source", "year"]).ngroups


def test_session_source_mix_matches_counts(spark):
    rows = [
        (D(2024, 1, 2), "a"), (D(2024, 1, 2), "a"), (D(2024, 1, 2), "b"),
        (D(2024, 1, 3), "unknown"), (D(2024, 1, 3), "unknown"),
    ]
    df = spark.createDataFrame(rows, "session date, subset string")
    got = [(r.session, r.subset, r.n, round(r.share, 6)) for r in features.session_source_mix(df).collect()]
    assert got == [
        (D(2024, 1, 2), "a", 2, round(2 / 3, 6)),
        (D(2024, 1, 2), "b", 1, round(1 / 3, 6)),
        (D(2024, 1, 3), "unknown", 2, 1.0),
    ]
