"""Resumable ingest and micro-batch scoring against the batch jobs."""

import os
import shutil

from pyspark.sql import functions as F

from closebell.operators.relevance import relevant_rows
from closebell.plans.ingest import ingest_frame
from closebell.sources.feed import read_feed
from closebell.streaming.ingest_stream import read_raw_stream, run_ingest_stream
from closebell.streaming.scoring_stream import read_scored_stream, run_scoring_stream
from tests.conftest import data_dir


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def _drop(name, landing, seq):
    os.makedirs(landing, exist_ok=True)
    shutil.copyfile(os.path.join(data_dir("odd"), f"{name}.parquet"), os.path.join(landing, f"{seq:03d}-{name}.parquet"))


def _content(df):
    cols = ["event_time_utc", "date_utc", "text", "extra_fields", "source", "subset", "event_year"]
    return df.select(*cols)


def test_stream_ingest_restarts_and_new_files(spark, workspace):
    landing = _local(workspace.root) + "/landing"
    _drop("news_feed", landing, 1)
    run_ingest_stream(spark, landing, workspace)
    first = read_raw_stream(spark, workspace)
    n1 = first.count()
    run_ingest_stream(spark, landing, workspace)
    assert read_raw_stream(spark, workspace).count() == n1
    _drop("feed_delivery", landing, 2)
    run_ingest_stream(spark, landing, workspace)
    final = read_raw_stream(spark, workspace)
    batch = ingest_frame(read_feed(spark, [os.path.join(data_dir("odd"), t + ".parquet") for t in ("news_feed", "feed_delivery")]))
    assert final.count() == batch.count()
    assert _content(final).exceptAll(_content(batch)).count() == 0
    assert _content(batch).exceptAll(_content(final)).count() == 0
    assert final.select("article_id").distinct().count() == final.count()
    old_ids = {r.article_id for r in first.select("article_id").collect()}
    assert old_ids <= {r.article_id for r in final.select("article_id").collect()}


def test_stream_scoring_matches_batch(spark, workspace):
    landing = _local(workspace.root) + "/landing"
    _drop("news_feed", landing, 1)
    run_ingest_stream(spark, landing, workspace)
    run_scoring_stream(spark, workspace)
    run_scoring_stream(spark, workspace)
    _drop("feed_delivery", landing, 2)
    run_ingest_stream(spark, landing, workspace)
    run_scoring_stream(spark, workspace)
    scored = read_scored_stream(spark, workspace)
    relevant = relevant_rows(read_raw_stream(spark, workspace))
    assert scored.count() == relevant.count()
    assert scored.select("article_id").distinct().count() == scored.count()
    assert scored.join(relevant.select("article_id"), "article_id", "left_anti").count() == 0
    assert scored.filter(F.col("sentiment_label").isNull()).count() == 0
