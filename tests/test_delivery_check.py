"""Comparing deliveries with the archive before merging them."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from closebell.config import SOURCE_KEYS
from closebell.operators.clean import tag_feed
from closebell.operators.delivery_check import delivery_report
from closebell.plans import corrections, folder_jobs
from tests.conftest import data_dir

FEED = "date string, text string, extra_fields string"


def fields_of(extra):
    try:
        fields = json.loads(extra or "null", parse_constant=lambda name: 1 / 0)
    except (ValueError, ZeroDivisionError):
        return {}
    return fields if isinstance(fields, dict) else {}


def faults_by_hand(feed):
    """Rows per subset, and per subset and fault."""
    rows, faults = Counter(), Counter()
    for r in tag_feed(feed).select(F.col("event_time_utc").isNull().alias("bad_time"), "text", "extra_fields").collect():
        fields = fields_of(r.extra_fields)
        named = lambda key: isinstance(fields.get(key), str) and fields[key].strip()
        subset = named("dataset") or "unknown"
        rows[subset] += 1
        faults[subset, "bad_time"] += r.bad_time
        faults[subset, "no_publisher"] += not any(map(named, SOURCE_KEYS))
        faults[subset, "no_text"] += not (r.text or "").strip()
    return rows, faults


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_equals_counts_by_hand(spark, scale):
    folder = data_dir(scale)
    (old, old_faults), (new, new_faults) = (faults_by_hand(load(spark, folder)) for load in (folder_jobs.load_feed, folder_jobs.load_delivery))
    found = {(r.subset, r.fault): r[2:] for r in folder_jobs.delivery_check(spark, folder).collect()}
    assert set(found) == {(s, f) for s in old.keys() | new.keys() for f in ("bad_time", "no_publisher", "no_text")}
    for (subset, fault), row in found.items():
        before = old_faults[subset, fault] / old[subset] if old[subset] else None
        now = new_faults[subset, fault] / new[subset] if new[subset] else None
        suspect = new[subset] >= 30 and (before is None or now - before > 0.1)
        assert row == (old[subset], new[subset], before, now, suspect)


def feed(spark, rows, publisher_key="source", dataset="press"):
    """Made-up articles whose publisher stands under the given key."""
    extra = json.dumps({"dataset": dataset, publisher_key: "The Daily"})
    return spark.createDataFrame([("2024-03-01", f"article {i}", extra) for i in range(rows)], FEED)


def test_only_a_sound_delivery_is_merged(spark, workspace):
    corrections.start_archive(spark, feed(spark, 50), workspace)
    renamed = feed(spark, 40, publisher_key="publisher_name")
    report = corrections.admit_delivery(spark, renamed, "renamed key", workspace)
    assert [(r.subset, r.fault) for r in report.filter("suspect").collect()] == [("press", "no_publisher")]
    assert not corrections.is_applied(spark, "renamed key", workspace)
    assert corrections.read_archive(spark, workspace).count() == 50
    few = renamed.limit(29)
    assert corrections.admit_delivery(spark, few, "few", workspace).filter("suspect").count() == 0
    assert corrections.is_applied(spark, "few", workspace)
    assert corrections.read_archive(spark, workspace).count() == 79


def test_new_subsets_and_equal_deliveries(spark):
    archive = feed(spark, 60)
    assert delivery_report(archive, archive).filter("suspect").count() == 0
    unknown = delivery_report(archive, feed(spark, 30, dataset="Press")).filter("suspect").collect()
    assert [(r.subset, r.archive_share) for r in unknown] == [("Press", None)] * 3
    nothing = spark.createDataFrame([], FEED)
    assert delivery_report(nothing, nothing).count() == 0
    assert {r.delivered_share for r in delivery_report(archive, nothing).collect()} == {None}
