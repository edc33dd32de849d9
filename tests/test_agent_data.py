"""Observations for the trading agent, session topics and the outlet register against plain Python."""

import datetime as dt
import math
import re
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from closebell.operators.features import dense_session_features, source_zscore
from closebell.operators.observations import FEATURES, scaled_features
from closebell.operators.outlets import outlet_register, with_outlets
from closebell.operators.topics import session_topics, text_terms
from closebell.plans import agent_data, folder_jobs
from closebell.plans.daily import daily_features, run_daily
from closebell.plans.outlets import read_outlets, run_outlet_register
from closebell.sources.stages import StageMissingError, append_scores, write_raw
from tests.conftest import data_dir

TRAINED = dt.date(2022, 12, 31)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def near(values):
    return pytest.approx(values, abs=1e-8)


def test_observations(spark, folder):
    daily = folder_jobs.point_in_time_daily_features(spark, folder)
    sessions = dense_session_features(daily, folder_jobs.load_calendar(spark, folder)).collect()
    trained = [r for r in sessions if r.session <= TRAINED]
    scaled = [[] for _ in sessions]
    for name in FEATURES:
        values = [float(r[name]) for r in trained]
        mean, spread = statistics.fmean(values), statistics.stdev(values)
        for row, r in zip(scaled, sessions, strict=True):
            row.append((r[name] - mean) / spread if spread else 0.0)
    found = folder_jobs.agent_training_set(spark, folder).orderBy("session").collect()
    assert len(found) == 4005 and [r.session for r in found] == [r.session for r in sessions[19:]]
    for i, r in enumerate(found):
        assert r.split == ("train" if r.session <= TRAINED else "test")
        assert r.observation == near(sum(scaled[i : i + 20], []))
        assert i == 0 or r.observation[:76] == found[i - 1].observation[4:]


def test_scaling_is_stored_and_later_news_changes_no_training_row(spark, workspace):
    calendar = folder_jobs.load_calendar(spark, data_dir("odd"))
    daily = spark.createDataFrame(
        [(dt.date(2021, 3, 1), 4, 0.5, 0.1, 2.0), (dt.date(2022, 3, 1), 2, -0.5, 0.0, -1.0), (dt.date(2024, 3, 1), 9, 0.9, 0.3, 8.1)],
        "session date, news_count long, sent_mean double, sent_std double, sent_sum double",
    )
    with pytest.raises(StageMissingError):
        agent_data.read_scaling(spark, workspace)
    sets = []
    for rows in (daily, daily.filter("session < '2023-01-01'")):
        agent_data.write_agent_data(spark, rows, calendar, workspace)
        sets.append({r.session: r.observation for r in agent_data.read_observations(spark, workspace).filter("split = 'train'").collect()})
    assert sets[0] == sets[1]
    scaling = agent_data.read_scaling(spark, workspace)
    live = daily.filter("session = '2021-03-01'").select(scaled_features(scaling)).first()[0]
    assert live == sets[0][dt.date(2021, 3, 1)][-4:]


@pytest.mark.parametrize(
    "text,terms",
    [(None, []), ("", []), ("An ox", []), ("The CAT, the cat's", ["the", "cat"]), ("Größe x2y abc1def", ["größe", "abc", "def"]), ("a-bcd", ["bcd"])],
)
def test_terms(spark, text, terms):
    assert spark.createDataFrame([(text,)], "text string").select(text_terms(F.col("text"))).first()[0] == terms


def test_session_topics(spark, folder):
    z = source_zscore(folder_jobs.scored_with_sessions(spark, folder)).select("article_id", "session", "sent_z")
    articles = z.join(folder_jobs.relevant_raw(spark, folder).select("article_id", "text"), "article_id").collect()
    everywhere, sessions = Counter(), defaultdict(lambda: defaultdict(list))
    for r in articles:
        for term in set(re.findall(r"[^\W\d_]{3,}", r.text.lower())):
            everywhere[term] += 1
            sessions[r.session][term].append(r.sent_z)
    found = defaultdict(list)
    for r in folder_jobs.session_topics(spark, folder).collect():
        found[r.session].append(r)
    assert set(found) == {s for s, terms in sessions.items() if terms and dt.date(2010, 1, 1) <= s <= dt.date(2025, 12, 31)}
    for session, rows in found.items():
        weights = {t: round(len(z) * math.log(len(articles) / everywhere[t]), 6) for t, z in sessions[session].items()}
        best = sorted(weights, key=lambda t: (-weights[t], t))[:5]
        assert [(r["rank"], r.term) for r in rows] == list(enumerate(best, 1))
        for r in rows:
            scores = sessions[session][r.term]
            assert (r.news_count, r.weight, r.sent_mean) == (len(scores), near(weights[r.term]), near(statistics.fmean(scores)))


def test_topics_of_no_articles(spark):
    assert session_topics(spark.createDataFrame([], "session date, sent_z double, terms array<string>")).count() == 0


def test_register_equals_the_rule_by_hand(spark, folder):
    counts = Counter(r.source for r in folder_jobs.relevant_raw(spark, folder).select("source").collect())
    groups = defaultdict(list)
    for source in counts:
        groups[re.sub(r"\s+", " ", source.lower())].append(source)
    names = {s: min(alike, key=lambda x: (-counts[x], x)) for alike in groups.values() for s in alike}
    found = folder_jobs.outlet_register(spark, folder).collect()
    assert sorted((r.source, r.outlet, r.news_count) for r in found) == sorted((s, names[s], n) for s, n in counts.items())


def test_spellings_and_ties(spark):
    # made-up outlets
    sources = ["r/marketmovers"] * 3 + ["R/MARKETMOVERS", "The  Post", "the post", "Café", "Cafe"]
    register = outlet_register(spark.createDataFrame([(s,) for s in sources], "source string"))
    found = {r.source: r.outlet for r in register.collect()}
    assert found == {
        "r/marketmovers": "r/marketmovers", "R/MARKETMOVERS": "r/marketmovers", "The  Post": "The  Post", "the post": "The  Post",
        "Café": "Café", "Cafe": "Cafe",
    }
    renamed = with_outlets(spark.createDataFrame([("the post",), ("unseen",)], "source string"), register)
    assert {r.source for r in renamed.collect()} == {"The  Post", "unseen"}


def test_daily_features_by_outlet(spark, workspace):
    folder = data_dir("odd")
    scored = folder_jobs.lexicon_scored(spark, folder)
    calendar = folder_jobs.load_calendar(spark, folder)
    append_scores(spark, scored, workspace.news_scored)
    with pytest.raises(StageMissingError):
        run_daily(spark, workspace, calendar, by_outlet=True)
    write_raw(folder_jobs.raw_rows(spark, folder), workspace.news_raw, "overwrite")
    run_outlet_register(spark, workspace)
    found = run_daily(spark, workspace, calendar, by_outlet=True).collect()
    renamed = with_outlets(scored, read_outlets(spark, workspace))
    expected = {r.session: r.sent_sum for r in daily_features(renamed, calendar).collect()}
    assert {r.session: r.sent_sum for r in found} == near(expected)
