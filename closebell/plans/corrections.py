"""Corrections job: merge a delivery into the archived feed and bring the later stages up to date.

The archive, ``feed_archive``, remembers the deliveries it holds, in the same step that
puts the merged rows in force. Each later stage is brought up to date by comparing it
with the one before, so a run that was stopped at any point is finished by running it
again, and a delivery is never applied twice.

Run it on its own::

    python -m closebell.plans.corrections --delivery 'data/delivery/*.parquet' --name 2026-04-02 --stages out/stages
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.config import SUSPECT_LEAST_ROWS, SUSPECT_SHARE
from closebell.operators.corrections import KEPT, merge_delivery
from closebell.operators.delivery_check import delivery_report
from closebell.operators.scoring import AnyClassifier
from closebell.plans.refresh import prune_orphan_scores, run_full_refresh
from closebell.plans.score import run_incremental_scoring
from closebell.sources.feed import FEED_COLUMNS, read_feed
from closebell.sources.stages import ARCHIVE_SCHEMA, StageLayout, StageMissingError, read_table, replace_table
from closebell.sources.versions import current_version
from closebell.sources.workspace import ensure_checkpoint_dir


def start_archive(spark: SparkSession, feed: DataFrame, layout: StageLayout) -> None:
    """Archive a whole feed as delivered, before the first delivery of corrections."""
    rows = feed.select(*FEED_COLUMNS, F.lit(KEPT).alias("status"))
    replace_table(rows, layout.archive, [], {"deliveries": []})


def read_archive(spark: SparkSession, layout: StageLayout) -> DataFrame:
    """The archived feed rows, and what the last delivery did to each."""
    return read_table(spark, layout.archive, ARCHIVE_SCHEMA)


def is_applied(spark: SparkSession, name: str, layout: StageLayout) -> bool:
    """Whether the archive holds the delivery of this name."""
    archive = current_version(spark, layout.archive)
    if archive is None:
        raise StageMissingError(f"{layout.archive} holds no rows; archive the feed first")
    return name in archive.notes["deliveries"]


def merge_into_archive(spark: SparkSession, delivery: DataFrame, name: str, layout: StageLayout) -> bool:
    """Merge `delivery` into the archive unless one of this `name` is there already; returns whether it was new."""
    if is_applied(spark, name, layout):
        return False
    applied = current_version(spark, layout.archive).notes["deliveries"]
    merged = merge_delivery(read_archive(spark, layout), delivery)
    replace_table(merged, layout.archive, [], {"deliveries": [*applied, name]})
    return True


def admit_delivery(
    spark: SparkSession,
    delivery: DataFrame,
    name: str,
    layout: StageLayout,
    share: float = SUSPECT_SHARE,
    least_rows: int = SUSPECT_LEAST_ROWS,
) -> DataFrame:
    """Compare `delivery` with the archive, and merge it only if nothing about it is suspect.

    Returns the comparison, made before the merge.
    """
    ensure_checkpoint_dir(spark)
    report = delivery_report(read_archive(spark, layout), delivery, share, least_rows).checkpoint()
    if report.filter("suspect").isEmpty():
        merge_into_archive(spark, delivery, name, layout)
    return report


def apply_delivery(
    spark: SparkSession, delivery: DataFrame, name: str, layout: StageLayout, classifier: AnyClassifier = None
) -> bool:
    """Merge `delivery` into the archive unless one of this `name` is there already.

    Then news_raw is rebuilt from the archive, scores of articles that are gone are dropped
    and missing ones are added. Returns whether the delivery was new.
    """
    is_new = merge_into_archive(spark, delivery, name, layout)
    archive = current_version(spark, layout.archive)
    raw = current_version(spark, layout.news_raw)
    if raw is None or raw.notes.get("archive") != archive.number:
        run_full_refresh(spark, read_archive(spark, layout), layout, notes={"archive": archive.number})
    else:
        prune_orphan_scores(spark, layout)
    run_incremental_scoring(spark, layout, classifier)
    return is_new


def main(argv: Sequence[str] | None = None) -> None:
    from closebell.session import get_spark

    parser = argparse.ArgumentParser(description="Merge a delivery of new and corrected articles into the archive.")
    parser.add_argument("--delivery", nargs="+", required=True, help="Parquet paths or globs of the delivery")
    parser.add_argument("--name", required=True, help="name of the delivery; each name is applied once")
    parser.add_argument("--stages", required=True, help="folder holding the stages")
    parser.add_argument("--feed", nargs="+", help="the feed so far, to start an archive that doesn't exist yet")
    parser.add_argument("--unchecked", action="store_true", help="merge the delivery even if its format looks changed")
    args = parser.parse_args(argv)
    spark = get_spark("closebell-corrections")
    layout = StageLayout(args.stages)
    if args.feed and current_version(spark, layout.archive) is None:
        start_archive(spark, read_feed(spark, args.feed), layout)
    delivery = read_feed(spark, args.delivery)
    if is_applied(spark, args.name, layout):
        print(f"{args.name} had been applied before")
    elif not args.unchecked:
        suspects = admit_delivery(spark, delivery, args.name, layout).filter("suspect")
        if not suspects.isEmpty():
            suspects.show(truncate=False)
            raise SystemExit(f"{args.name} was not merged: these faults are much more frequent than before, or the subset is new")
    apply_delivery(spark, delivery, args.name, layout)
    read_archive(spark, layout).groupBy("status").count().show()


if __name__ == "__main__":
    main()
