"""Corrections, new classifiers and live streams: repeats, stops and other orders."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from closebell.config import LONG_LEXICON_NEGATIVE, LONG_LEXICON_POSITIVE
from closebell.operators.corrections import merge_delivery
from closebell.operators.fast_scorer import load_scorer, prediction_report, save_scorer, train_fast_scorer
from closebell.operators.features import source_stats
from closebell.operators.scoring import Lexicon, lexicon_predictions, score_rows
from closebell.plans import corrections, folder_jobs, rescore
from closebell.plans.ingest import run_ingest
from closebell.plans.score import run_incremental_scoring
from closebell.sources.stages import read_raw, read_scored
from closebell.sources.versions import current_version
from closebell.streaming.live_features import (
    freeze_source_stats,
    read_live_features,
    read_news_bursts,
    run_live_features,
    run_news_bursts,
)
from tests.conftest import data_dir

FEED = "date string, text string, extra_fields string"


def link(extra):
    """The link of a row's metadata, where Python's own parser accepts it."""
    try:
        fields = json.loads(extra or "null", parse_constant=lambda name: 1 / 0)
    except (ValueError, ZeroDivisionError):
        return None
    fields = fields if isinstance(fields, dict) else {}
    return next((v for k in ("url", "web_url", "post_id") if isinstance(v := fields.get(k), str) and v), None)


def merged_by_hand(archive, delivery):
    known, links = set(archive), {link(r[2]) for r in archive} - {None}
    fresh = [r for r in delivery if r not in known]
    rank = lambda r: [(v is not None, (v or "").encode()) for v in (r[1], r[2], r[0])]
    best = {}
    for row in fresh:
        key = link(row[2])
        if key is not None and (key not in best or rank(row) > rank(best[key])):
            best[key] = row
    rows = [(*best[key], "corrected") if (key := link(r[2])) in best else (*r, "kept") for r in archive]
    for row in fresh:
        key = link(row[2])
        if key is None or (key not in links and best[key] == row):
            rows.append((*row, "new"))
    return Counter(rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merge_equals_the_rules_by_hand(spark, scale):
    archive, delivery = folder_jobs.load_feed(spark, data_dir(scale)), folder_jobs.load_delivery(spark, data_dir(scale))
    by_hand = merged_by_hand([tuple(r) for r in archive.collect()], [tuple(r) for r in delivery.collect()])
    assert Counter(tuple(r) for r in merge_delivery(archive, delivery).collect()) == by_hand
    assert {status for *_, status in by_hand} == {"kept", "corrected", "new"}


def test_versions_of_one_link(spark):
    a, b = '{"url":"u"}', '{"url":"","post_id":"p"}'
    archive = [("1", "old", a), ("2", "older", a), ("3", "x", None), ("3", "x", None)]
    delivery = [("1", "old", a), ("1", "b", a), ("1", "z", a), ("0", None, a), ("3", "x", None), ("4", None, b), ("5", None, b), ("5", None, b), ("6", "y", "{")]
    found = merge_delivery(spark.createDataFrame(archive, FEED), spark.createDataFrame(delivery, FEED)).collect()
    assert Counter(map(tuple, found)) == merged_by_hand(archive, delivery)
    assert Counter(r.status for r in found) == {"corrected": 2, "kept": 2, "new": 3}


def test_a_delivery_is_applied_once_even_after_a_stop(spark, workspace, monkeypatch):
    feed, delivery = folder_jobs.load_feed(spark, data_dir("odd")), folder_jobs.load_delivery(spark, data_dir("odd"))
    run_ingest(spark, feed, workspace)
    run_incremental_scoring(spark, workspace)
    kept_before = {r.article_id: r for r in read_scored(spark, workspace.news_scored).collect()}
    corrections.start_archive(spark, feed, workspace)

    def stopped(*args, **options):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(corrections, "run_full_refresh", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            corrections.apply_delivery(spark, delivery, "april", workspace)
    merged = Counter(map(tuple, corrections.read_archive(spark, workspace).collect()))
    assert not corrections.apply_delivery(spark, delivery, "april", workspace)
    assert Counter(map(tuple, corrections.read_archive(spark, workspace).collect())) == merged
    raw_version = current_version(spark, workspace.news_raw)
    ids = {r.article_id for r in folder_jobs.relevance.relevant_rows(read_raw(spark, workspace.news_raw)).select("article_id").collect()}
    scored = {r.article_id: r for r in read_scored(spark, workspace.news_scored).collect()}
    assert set(scored) == ids and ids & set(kept_before) and set(kept_before) - ids
    assert all(scored[i] == kept_before[i] for i in ids & set(kept_before))
    assert not corrections.apply_delivery(spark, delivery, "april", workspace)
    assert current_version(spark, workspace.news_raw) == raw_version


def test_rescoring_stops_and_continues(spark, workspace, monkeypatch):
    run_ingest(spark, folder_jobs.load_feed(spark, data_dir("odd")), workspace)
    run_incremental_scoring(spark, workspace)
    rows = lambda: sorted(map(str, read_scored(spark, workspace.news_scored).collect()))
    old, longer = rows(), Lexicon(LONG_LEXICON_POSITIVE, LONG_LEXICON_NEGATIVE)
    expected = sorted(map(str, score_rows(folder_jobs.relevance.relevant_rows(read_raw(spark, workspace.news_raw)), longer).collect()))
    with monkeypatch.context() as patch:
        patch.setattr(rescore, "put_in_force", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            rescore.run_rescore(spark, workspace, longer, "longer", slice_rows=50)
    assert rows() == old
    changes = rescore.run_rescore(spark, workspace, longer, "longer").collect()
    assert rows() == expected != old
    assert sum(r.articles for r in changes) == len(old) and all(r.old_label and r.new_label for r in changes)
    assert rescore.run_rescore(spark, workspace, longer, "longer") is None and rows() == expected
    rescore.run_rescore(spark, workspace, None, "default")
    assert rows() == old
    gained = score_rows(spark.createDataFrame([("k", None, "s", "d", "Shares gained.")], "article_id string, event_time_utc timestamp, source string, subset string, text string"), longer).first()
    assert (gained.sentiment_label, round(gained.sentiment_score, 6)) == ("positive", 0.666667)


def test_fast_scorer_learns_and_scores(spark, workspace):
    labelled = lexicon_predictions(folder_jobs.relevant_raw(spark, data_dir("sf0.01"))).checkpoint()
    scorer = train_fast_scorer(labelled.filter("event_year <= 2022"))
    save_scorer(spark, scorer, workspace.fast_scorer)
    stored = load_scorer(spark, workspace.fast_scorer)
    later = labelled.filter("event_year > 2022").withColumnRenamed("sentiment_label", "known")
    found = stored.add_predictions(later).select(F.col("sentiment_label").alias("predicted_label"), F.col("known").alias("sentiment_label"), "confidence", "text")
    report = prediction_report(found).collect()
    right, wrong = sum(r.right for r in report), sum(r.wrong for r in report)
    assert right + wrong == later.count() and right / (right + wrong) >= 0.9
    assert found.filter("confidence < 0 or confidence > 1 or confidence is null").isEmpty()
    assert found.groupBy("text").agg(F.count_distinct("predicted_label").alias("n")).filter("n > 1").isEmpty()
    run_ingest(spark, folder_jobs.load_feed(spark, data_dir("sf0.001")), workspace)
    assert run_incremental_scoring(spark, workspace, stored).rows_appended == read_scored(spark, workspace.news_scored).count() > 0


@pytest.fixture(scope="module")
def both_feeds(spark):
    return [folder_jobs.load_feed(spark, data_dir("odd")), folder_jobs.load_delivery(spark, data_dir("odd"))]


def close(rows):
    return [tuple(round(v, 9) + 0.0 if isinstance(v, float) else v for v in r) for r in rows]


def test_live_features_ignore_order_and_restarts(spark, workspace, both_feeds):
    calendar = folder_jobs.load_calendar(spark, data_dir("odd"))
    placed = folder_jobs.scored_with_sessions(spark, data_dir("odd"))
    results = []
    for name, feeds in (("a", both_feeds), ("b", both_feeds[::-1])):
        layout = type(workspace)(f"{workspace.root}/{name}")
        freeze_source_stats(placed, layout)
        for feed in feeds:
            feed.repartition(3).write.mode("append").parquet(f"{layout.root}/landing")
            run_live_features(spark, f"{layout.root}/landing", calendar, layout, max_files_per_trigger=2)
            run_live_features(spark, f"{layout.root}/landing", calendar, layout)  # nothing new
        results.append(close(read_live_features(spark, layout).orderBy("session").collect()))
    assert results[0] == results[1]
    stats = {r.source: r for r in source_stats(placed.filter("session <= '2022-12-31'")).collect()}
    late = folder_jobs.relevance.relevant_rows(folder_jobs.ingest_frame(both_feeds[1]))
    delivered = folder_jobs.sessions.assign_sessions(score_rows(late), calendar)
    z = defaultdict(list)
    for r in [*placed.collect(), *delivered.collect()]:
        known = stats.get(r.source)
        if dt.date(2022, 12, 31) < r.session <= dt.date(2025, 12, 31):
            z[r.session].append((r.sentiment_score - known.score_mean) / known.score_std if known and known.score_std else 0.0)
    assert [(r[0], r[1]) for r in results[0]] == [(s, len(v)) for s, v in sorted(z.items())]
    assert all(r[4] == pytest.approx(sum(z[r[0]]), abs=1e-8) for r in results[0])


def test_bursts_ignore_order_and_equal_brute_force(spark, workspace, both_feeds):
    results = []
    for name, feeds in (("a", both_feeds), ("b", both_feeds[::-1])):
        layout = type(workspace)(f"{workspace.root}/{name}")
        for feed in feeds:
            feed.repartition(2).write.mode("append").parquet(f"{layout.root}/landing")
            run_news_bursts(spark, f"{layout.root}/landing", layout, max_files_per_trigger=1)
        found = read_news_bursts(spark, layout).withColumns({c: F.unix_micros(c) for c in ("burst_start", "burst_end")})
        results.append(sorted(close(found.collect())))
    assert results[0] == results[1]
    by_source = defaultdict(list)
    for feed in both_feeds:
        scored = score_rows(folder_jobs.relevance.relevant_rows(folder_jobs.ingest_frame(feed)))
        for r in scored.select("source", F.unix_micros("event_time_utc").alias("at"), "sentiment_score").collect():
            if r["at"] % 86_400_000_000:
                by_source[r["source"]].append((r["at"], r["sentiment_score"]))
    bursts = []
    for source, articles in by_source.items():
        for at, score in sorted(articles):
            if bursts and bursts[-1][0] == source and at - bursts[-1][1][-1][0] < 6 * 3_600_000_000:
                bursts[-1][1].append((at, score))
            else:
                bursts.append((source, [(at, score)]))
    expected = [(s, b[0][0], b[-1][0], len(b), sum(x for _, x in b) / len(b)) for s, b in bursts]
    assert results[0] == sorted(close(expected))
