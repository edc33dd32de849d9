"""Article keys, stored stages, reruns and restarts, on rows built here and on
the smallest data folder."""

import re

import pytest
from pyspark.sql import functions as F

from closebell.operators import clean
from closebell.operators.relevance import relevant_rows
from closebell.operators.scoring import model_udf
from closebell.plans.daily import read_scored_stage, run_daily
from closebell.plans.end_to_end import daily_result, run_end_to_end
from closebell.plans.folder_jobs import load_calendar, load_feed
from closebell.plans.ingest import run_ingest
from closebell.plans.refresh import run_full_refresh
from closebell.plans import score
from closebell.plans.score import plan_slices, run_incremental_scoring
from closebell.sources.stages import (
    DuplicateKeyError,
    StageMissingError,
    append_scores,
    overwrite_scores,
    read_daily_csv,
    read_raw,
    read_rejects,
    read_scored,
    write_raw,
)
from tests.conftest import data_dir


def _keyed(df, copies_per_task=100_000):
    return clean.with_article_key(df, copies_per_task=copies_per_task)


def test_identical_rows_get_distinct_stable_keys(spark):
    # A hot group: one row repeated 500 times next to a few unique and null rows.
    rows = [("2024-01-02", "same text", '{"dataset":"d"}')] * 500 + [
        ("2024-01-03", "other", None), (None, None, None), (None, None, None), ("", "", ""),
    ]
    df = spark.createDataFrame(rows, "date string, text string, extra_fields string")
    first = _keyed(df.repartition(3), 7).collect()
    second = _keyed(df.repartition(5).orderBy(F.rand(7)), 7).collect()
    assert len(first) == len(rows) and len({r.article_id for r in first}) == len(rows)
    pairs = lambda rs: sorted((r.date or "", r.text or "", r.extra_fields or "", r.article_id) for r in rs)
    assert pairs(first) == pairs(second)
    hot = sorted(int(r.article_id.rsplit("-", 1)[1]) for r in first if r.text == "same text")
    assert hot == list(range(1, 501))


def test_keys_do_not_depend_on_copies_per_task(spark):
    rows = [("a", "t", "{}")] * 40 + [("b", "u", "{}")] * 3
    df = spark.createDataFrame(rows, "date string, text string, extra_fields string")
    a = sorted(r.article_id for r in _keyed(df, 1).collect())
    b = sorted(r.article_id for r in _keyed(df, 13).collect())
    assert a == b


def test_keys_without_a_shuffle_of_the_texts(spark):
    rows = [(f"2024-01-{n % 28 + 1:02}", f"text {n}", None) for n in range(300)]
    rows += [("2024-01-02", "same text", "{}")] * 40 + [(None, None, None)] * 2 + [(None, "", None), ("", None, None)]
    df = spark.createDataFrame(rows, "date string, text string, extra_fields string").repartition(3)
    kept = clean.with_article_key(df, copies_per_task=7, spread=False)
    assert sorted(map(str, kept.collect())) == sorted(map(str, _keyed(df).collect()))
    single, others = clean.split_repeats(df)
    assert single.count() + others.count() == len(rows) and single.count() > 200
    plan = single._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"hashpartitioning\((\w+)#", plan)) <= {"_hash", "_slot"}


def test_ingest_rerun_keeps_rows_and_keys(spark, workspace):
    feed = load_feed(spark, data_dir("odd"))
    audit = run_ingest(spark, feed, workspace)
    assert audit.rows_read == feed.count()
    assert audit.rows_read == audit.rows_skipped + audit.rows_stored
    first = read_raw(spark, workspace.news_raw)
    assert first.count() == audit.rows_stored
    assert first.select("article_id").distinct().count() == audit.rows_stored
    ids = sorted(r.article_id for r in first.select("article_id").collect())
    run_ingest(spark, feed, workspace)
    again = sorted(r.article_id for r in read_raw(spark, workspace.news_raw).select("article_id").collect())
    assert ids == again
    rejects = read_rejects(spark, workspace.news_raw)
    assert rejects.count() == audit.rows_skipped
    by_reason = {r.reason: r["count"] for r in rejects.groupBy("reason").count().collect()}
    assert by_reason.get("bad_time", 0) == audit.rows_bad_time
    assert by_reason.get("out_of_range", 0) == audit.rows_out_of_range


def test_append_rejects_repeated_keys(spark, workspace):
    rows = [("k1", "2024-01-02 10:00:00", "s", "d", "positive", 0.6), ("k2", "2024-01-02 10:00:00", "s", "d", "neutral", 0.0)]
    schema = "article_id string, t string, source string, subset string, sentiment_label string, sentiment_score double"
    batch = spark.createDataFrame(rows, schema).withColumn("event_time_utc", F.to_timestamp("t")).drop("t")
    assert append_scores(spark, batch, workspace.news_scored) == 2
    with pytest.raises(DuplicateKeyError):
        append_scores(spark, batch.filter(F.col("article_id") == "k1"), workspace.news_scored)
    with pytest.raises(DuplicateKeyError):
        append_scores(spark, batch.unionByName(batch).withColumn("article_id", F.lit("k3")), workspace.news_scored)
    assert sorted(r.article_id for r in read_scored(spark, workspace.news_scored).collect()) == ["k1", "k2"]


def test_empty_scored_stage_is_an_error(spark, workspace):
    with pytest.raises(StageMissingError, match="scoring"):
        read_scored_stage(spark, workspace)


def test_end_to_end_rerun_and_csv(spark, workspace):
    sf = data_dir("sf0.001")
    feed, calendar = load_feed(spark, sf), load_calendar(spark, sf)
    run_end_to_end(spark, feed, calendar, workspace)
    daily = daily_result(spark, workspace).collect()
    raw_n = read_raw(spark, workspace.news_raw).count()
    scored_n = read_scored(spark, workspace.news_scored).count()
    run_end_to_end(spark, feed, calendar, workspace)
    assert read_raw(spark, workspace.news_raw).count() == raw_n
    assert read_scored(spark, workspace.news_scored).count() == scored_n
    assert daily_result(spark, workspace).collect() == daily
    for r in daily:
        assert r.sent_sum == pytest.approx(r.news_count * r.sent_mean, abs=1e-9)
    sessions = [r.session for r in daily]
    assert sessions == sorted(sessions)
    files = [f for f in spark.sparkContext.wholeTextFiles(workspace.daily_csv).collect() if f[0].endswith(".csv")]
    assert len(files) == 1
    assert files[0][1].splitlines()[0] == "session,news_count,sent_mean,sent_std,sent_sum"


def test_refresh_prunes_orphans(spark, workspace):
    feed = load_feed(spark, data_dir("sf0.001"))
    run_ingest(spark, feed, workspace)
    run_incremental_scoring(spark, workspace)
    before = read_scored(spark, workspace.news_scored).count()
    smaller = feed.filter(~F.coalesce(F.col("text").contains("a"), F.lit(False)))
    run_full_refresh(spark, smaller, workspace)
    raw_ids = read_raw(spark, workspace.news_raw).select("article_id")
    scored = read_scored(spark, workspace.news_scored)
    assert scored.join(raw_ids, "article_id", "left_anti").count() == 0
    assert scored.count() < before
    run_full_refresh(spark, smaller, workspace)
    assert read_scored(spark, workspace.news_scored).count() == scored.count()


def test_plan_slices():
    assert plan_slices([(2010, 3), (2011, 4), (2012, 10), (2013, 1)], 8) == [[2010, 2011], [2012], [2013]]
    assert plan_slices([], 8) == []


def test_no_row_is_lost_when_the_order_changes_with_each_evaluation(spark):
    rows = spark.range(20_000).select(
        F.col("id").cast("string").alias("date"), F.lit("t").alias("text"), F.lit("{}").alias("extra_fields")
    )
    keyed = _keyed(rows.repartition(7).orderBy(F.rand()))
    assert keyed.select("article_id").distinct().count() == 20_000
    assert keyed.count() == 20_000


def test_stored_scores_reject_a_key_of_another_year(spark, workspace):
    schema = "article_id string, event_time_utc timestamp, source string, subset string, sentiment_score double, "
    schema += "sentiment_label string"
    first = spark.createDataFrame([("k", None, "s", "d", 0.5, "positive")], schema).withColumn(
        "event_time_utc", F.timestamp_seconds(F.lit(1_700_000_000))
    )
    append_scores(spark, first, workspace.news_scored)
    for moment in (F.timestamp_seconds(F.lit(1_720_000_000)), F.lit(None).cast("timestamp")):
        with pytest.raises(DuplicateKeyError):
            append_scores(spark, first.withColumn("event_time_utc", moment), workspace.news_scored)
    assert read_scored(spark, workspace.news_scored).count() == 1


def test_raw_table_append_adds_to_what_is_stored(spark, workspace):
    run_ingest(spark, load_feed(spark, data_dir("sf0.001")), workspace)
    stored = read_raw(spark, workspace.news_raw)
    before = stored.count()
    write_raw(stored.limit(3).withColumn("article_id", F.concat("article_id", F.lit("x"))), workspace.news_raw, "append")
    assert read_raw(spark, workspace.news_raw).count() == before + 3


def test_audit_counts_what_is_written(spark, workspace, monkeypatch):
    from closebell.plans import ingest

    whole = ingest.feed_outcomes
    monkeypatch.setattr(ingest, "feed_outcomes", lambda *a: whole(*a).filter(F.length("text") % 2 == 0))
    audit = run_ingest(spark, load_feed(spark, data_dir("sf0.001")), workspace)
    assert audit.rows_stored < audit.rows_read - audit.rows_skipped


def test_model_is_built_once_per_worker(spark, tmp_path):
    from functools import partial

    class CountedModel:
        def __init__(self, folder):
            import os
            import uuid

            open(f"{folder}/{os.getpid()}-{uuid.uuid4()}", "w").close()

        def __call__(self, texts):
            return [("positive", 1.0) for _ in texts]

    texts = spark.range(64).repartition(16).select(F.col("id").cast("string").alias("text"))
    predict = model_udf(partial(CountedModel, str(tmp_path)))
    assert {r[0].label for r in texts.select(predict("text")).collect()} == {"positive"}
    builds = [p.name.split("-")[0] for p in tmp_path.iterdir()]
    assert builds and len(builds) == len(set(builds))


def test_stopped_scoring_continues_and_slices_read_their_own_rows(spark, workspace, monkeypatch):
    run_ingest(spark, load_feed(spark, data_dir("sf0.001")), workspace)
    scans, append = [], score.append_scores

    def stops_at_third(spark, batch, path, **options):
        scans.append(re.findall(r"PartitionFilters: \[.*?part#\d+L? >= (\d+)", batch._jdf.queryExecution().executedPlan().toString()))
        if len(scans) == 3:
            raise RuntimeError("stopped")
        return append(spark, batch, path, **options)

    with monkeypatch.context() as patch:
        patch.setattr(score, "append_scores", stops_at_third)
        with pytest.raises(RuntimeError, match="stopped"):
            run_incremental_scoring(spark, workspace, slice_rows=10)
    # one pruned scan for each slice, and each of other parts
    assert [len(s) for s in scans] == [1, 1, 1] and len({s[0] for s in scans}) == 3
    run_incremental_scoring(spark, workspace)
    clean_run = type(workspace)(f"{workspace.root}/clean")
    write_raw(read_raw(spark, workspace.news_raw), clean_run.news_raw, "overwrite")
    run_incremental_scoring(spark, clean_run)
    rows = [sorted(map(str, read_scored(spark, w.news_scored).collect())) for w in (workspace, clean_run)]
    assert rows[0] == rows[1] and rows[0]


def test_failed_replacement_leaves_the_tables(spark, workspace):
    run_ingest(spark, load_feed(spark, data_dir("odd")).limit(200), workspace)
    run_incremental_scoring(spark, workspace)
    raw, scored = read_raw(spark, workspace.news_raw), read_scored(spark, workspace.news_scored)
    before = raw.count(), scored.count()
    fails = F.when(F.rand() >= 0, F.raise_error(F.lit("stopped")))
    with pytest.raises(Exception, match="stopped"):
        write_raw(raw.withColumn("source", fails.cast("string")), workspace.news_raw, "overwrite")
    with pytest.raises(Exception, match="stopped"):
        overwrite_scores(scored.withColumn("source", fails.cast("string")), workspace.news_scored)
    assert (read_raw(spark, workspace.news_raw).count(), read_scored(spark, workspace.news_scored).count()) == before
    overwrite_scores(scored.filter("sentiment_score > 0"), workspace.news_scored)
    assert read_scored(spark, workspace.news_scored).filter("sentiment_score <= 0").isEmpty()


def test_a_stop_between_the_steps_of_a_switch_keeps_the_table(spark, workspace, monkeypatch):
    from closebell.sources import stages, versions

    run_ingest(spark, load_feed(spark, data_dir("odd")).limit(100), workspace)
    path, rows = workspace.news_raw, read_raw(spark, workspace.news_raw)
    before = rows.count()

    def stopped(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:  # all rows are written, the switch has not begun
        patch.setattr(stages, "put_in_force", stopped)
        with pytest.raises(KeyboardInterrupt):
            write_raw(rows.limit(1), path, "overwrite")
    assert read_raw(spark, path).count() == before
    to_path, fs = versions._file_system(spark, path)
    fs.create(to_path(f"{path}/_versions/_99999999-half")).close()  # the switch's file was begun, not renamed
    assert read_raw(spark, path).count() == before
    write_raw(rows.limit(1), path, "overwrite")
    assert read_raw(spark, path).count() == 1 and rows.count() == before  # an earlier reader keeps its version


def test_ingest_evaluates_a_computed_feed_once(spark, workspace):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        seen.add(1)
        return text

    feed = load_feed(spark, data_dir("odd"))
    audit = run_ingest(spark, feed.withColumn("text", counted("text")), workspace)
    assert seen.value == audit.rows_read == feed.count()
    assert read_rejects(spark, workspace.news_raw).count() == audit.rows_skipped > 0


def test_a_finished_scoring_run_removes_its_pending_copy(spark, workspace):
    from closebell.sources import versions, workspace as folders

    run_ingest(spark, load_feed(spark, data_dir("odd")), workspace)
    run_incremental_scoring(spark, workspace)
    to_path, fs = versions._file_system(spark, workspace.root)
    left = [s.getPath().getName() for s in fs.listStatus(to_path(f"{folders.shared_root(spark)}/closebell"))]
    assert not [name for name in left if name.startswith("pending-scores")]
