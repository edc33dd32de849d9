"""Incremental scoring job: relevant ``news_raw`` rows without a score ->
``news_scored``.

Work is committed in slices of about a million pending rows (whole event
years packed together, or one year split by key hash). A run starts by finding the pending rows with an anti join
against what is stored, so a rerun, or a run restarted after a stop, scores
only what is missing; a stop loses at most the slice in flight. The keyword
filter and the anti join run before the classifier, so irrelevant or already
scored rows never reach it.

Run it on its own::

    python -m closebell.plans.score --stages out/stages
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.config import FILTERED_SUBSETS, MARKET_KEYWORDS
from closebell.operators.relevance import relevant_rows
from closebell.operators.reports import relevance_report, scoring_backlog
from closebell.operators.scoring import AnyClassifier, pending_rows, score_rows
from closebell.sources.stages import COMPRESSION, SCORED_STORED_SCHEMA, StageLayout, append_scores, read_raw, read_scored, read_table
from closebell.sources.workspace import scratch_folder

# More than the buckets of any one event year.
YEAR_PARTS = 1_000_000


@dataclass
class ScoringRun:
    slices: int
    rows_appended: int


def pending_for(
    spark: SparkSession,
    layout: StageLayout,
    keywords: tuple[str, ...] = MARKET_KEYWORDS,
    filtered_subsets: tuple[str, ...] = FILTERED_SUBSETS,
) -> DataFrame:
    """Relevant news_raw rows with no stored score."""
    raw = read_raw(spark, layout.news_raw)
    return pending_rows(relevant_rows(raw, keywords, filtered_subsets), read_scored(spark, layout.news_scored))


def plan_slices(part_counts: list[tuple[int, int]], slice_rows: int) -> list[list[int]]:
    """Group consecutive parts of the pending rows into slices of at most `slice_rows`, or of one part."""
    slices: list[list[int]] = []
    room = 0
    for part, n in sorted(part_counts):
        if not slices or n > room:
            slices.append([])
            room = slice_rows
        slices[-1].append(part)
        room -= n
    return slices


def store_pending(pending: DataFrame, path: str, year_rows: dict[int, int], slice_rows: int) -> DataFrame:
    """Write the pending rows to `path` in parts that can be read on their own.

    A part is an event year, or a hash bucket of a year with more than
    `slice_rows` articles (`year_rows` has all of a year's, pending or not).
    Returns the stored rows with their part, which starts with the year.
    """
    buckets = F.create_map(*[F.lit(x) for year, n in year_rows.items() for x in (year, -(-n // slice_rows))])
    bucket = F.pmod(F.xxhash64("article_id"), buckets[F.col("event_year")].cast("long"))
    rows = pending.select(
        "article_id", "event_time_utc", "source", "subset", "text", (F.col("event_year") * F.lit(YEAR_PARTS) + bucket).alias("part")
    )
    if max(year_rows.values()) > slice_rows:
        # several tasks share a part, and each writes to few; whole years lie together in news_raw already
        rows = rows.repartition("part", F.crc32("article_id") % 16)
    rows.write.partitionBy("part").parquet(path, compression=COMPRESSION)
    return pending.sparkSession.read.schema(rows.schema).parquet(path)


def run_incremental_scoring(
    spark: SparkSession,
    layout: StageLayout,
    classifier: AnyClassifier = None,
    keywords: tuple[str, ...] = MARKET_KEYWORDS,
    filtered_subsets: tuple[str, ...] = FILTERED_SUBSETS,
    through_year: int | None = None,
    slice_rows: int = 1_000_000,
    batch_size: int = 32,
    scored_path: str | None = None,
) -> ScoringRun:
    """Score every pending row, one slice at a time, appending to news_scored
    (or to the table at `scored_path`).

    `classifier` is a picklable factory of a `TextClassifier`, or a classifier that
    Spark runs itself; ``None`` uses the built-in lexicon expression. `through_year` stops after that event
    year (a bounded backfill). Slices hold about `slice_rows` pending rows and
    each is committed on its own, bounding the work a stop can lose. The pending
    rows are found once and stored by slice, so that a slice reads its own rows alone.
    """
    scored_path = scored_path or layout.news_scored
    raw = read_raw(spark, layout.news_raw).filter(F.col("event_year").isNotNull())
    if through_year is not None:
        raw = raw.filter(F.col("event_year") <= through_year)
    # One row per event year: a bounded list.
    year_rows = {r["event_year"]: r["count"] for r in raw.groupBy("event_year").count().collect()}
    if not year_rows:
        return ScoringRun(0, 0)
    scored = read_table(spark, scored_path, SCORED_STORED_SCHEMA)
    pending = pending_rows(relevant_rows(raw, keywords, filtered_subsets), scored)
    appended = 0
    with scratch_folder(spark, "pending-scores") as folder:
        stored = store_pending(pending, folder, year_rows, slice_rows)
        part_counts = [(r["part"], r["count"]) for r in stored.groupBy("part").count().collect()]
        slices = plan_slices(part_counts, slice_rows)
        for parts in slices:
            todo = stored.filter(F.col("part").between(parts[0], parts[-1]))
            years = sorted({part // YEAR_PARTS for part in parts})
            appended += append_scores(spark, score_rows(todo, classifier, batch_size), scored_path, years=years)
    return ScoringRun(len(slices), appended)


def main(argv: Sequence[str] | None = None) -> None:
    from closebell.session import get_spark

    parser = argparse.ArgumentParser(description="Score relevant news_raw rows that have no score yet.")
    parser.add_argument("--stages", required=True, help="folder holding the stages")
    parser.add_argument("--model", default=None, help="Hugging Face model name; omitted, the lexicon classifier")
    parser.add_argument("--batch-size", type=int, default=32)
    parser.add_argument("--slice-rows", type=int, default=1_000_000)
    args = parser.parse_args(argv)
    spark = get_spark("closebell-score")
    layout = StageLayout(args.stages)
    factory = None
    if args.model:
        from functools import partial

        from closebell.operators.scoring import TransformersClassifier

        factory = partial(TransformersClassifier, args.model)
    raw = read_raw(spark, layout.news_raw)
    scored = read_scored(spark, layout.news_scored)
    relevance_report(raw, scored).show(truncate=False)
    scoring_backlog(raw, scored).show(truncate=False)
    run = run_incremental_scoring(
        spark, layout, factory, slice_rows=args.slice_rows, batch_size=args.batch_size
    )
    if run.rows_appended == 0:
        print("news_scored is up to date")
    else:
        print(f"appended {run.rows_appended:,} scores in {run.slices} slices")


if __name__ == "__main__":
    main()
