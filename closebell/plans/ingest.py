"""Ingest job: raw feed -> ``news_raw``, with the rejected rows quarantined.

The feed is evaluated once and every row's metadata is parsed once. Rows whose
event time resolves inside the study range are cleaned and keyed; the others are
written beside them, as delivered and with the reason. A full run replaces
``news_raw`` (so a rerun stores nothing twice) and records counters of what was
read, stored and dropped, and why.

Run it on its own::

    python -m closebell.plans.ingest --feed 'data/feed/*.parquet' --stages out/stages
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from closebell.config import MAX_TEXT_CHARS, STUDY_END, STUDY_START
from closebell.operators.clean import (
    REASON_BAD_TIME,
    REASON_OUT_OF_RANGE,
    raw_columns,
    tag_feed,
    with_article_key,
)
from closebell.operators.reports import ingest_summary
from closebell.sources.feed import read_feed
from closebell.sources.stages import OUTCOME, STORED, StageLayout, read_raw, write_raw


@dataclass
class IngestAudit:
    rows_read: int
    rows_bad_time: int
    rows_out_of_range: int
    rows_stored: int

    @property
    def rows_skipped(self) -> int:
        return self.rows_bad_time + self.rows_out_of_range

    def as_row(self) -> tuple[int, int, int, int, int]:
        return (self.rows_read, self.rows_bad_time, self.rows_out_of_range, self.rows_skipped, self.rows_stored)


AUDIT_SCHEMA = "rows_read bigint, rows_bad_time bigint, rows_out_of_range bigint, rows_skipped bigint, rows_stored bigint"


def feed_outcomes(
    feed: DataFrame,
    start: str = STUDY_START,
    end: str = STUDY_END,
    max_chars: int = MAX_TEXT_CHARS,
    observation: Observation | None = None,
    spread: bool = True,
) -> DataFrame:
    """Every feed row as it goes into news_raw, lazily, with its outcome; with an
    `observation`, the audit counters are collected while the rows are produced."""
    # keyed first, so that the parsing runs on the shuffled rows of every task
    tagged = tag_feed(with_article_key(feed, spread=spread), start, end)
    reason = F.col("reject_reason")
    if observation is not None:
        tagged = tagged.observe(
            observation,
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(reason == REASON_BAD_TIME).alias("rows_bad_time"),
            F.count_if(reason == REASON_OUT_OF_RANGE).alias("rows_out_of_range"),
        )
    stored = reason.isNull()
    cleaned = {"text": F.col("text"), "event_year": F.lit(None).cast("int")}
    columns = [F.when(stored, c).otherwise(cleaned[n]).alias(n) if n in cleaned else c for n, c in raw_columns(max_chars).items()]
    return tagged.select(
        *columns, F.when(stored, F.col("article_id")).alias("article_id"), F.coalesce(reason, F.lit(STORED)).alias(OUTCOME)
    )


def ingest_frame(
    feed: DataFrame, start: str = STUDY_START, end: str = STUDY_END, max_chars: int = MAX_TEXT_CHARS
) -> DataFrame:
    """The articles that ingest stores from a feed, lazily."""
    tagged = tag_feed(with_article_key(feed), start, end)
    return tagged.filter(F.col("reject_reason").isNull()).select(*raw_columns(max_chars).values(), "article_id")


def run_ingest(
    spark: SparkSession,
    feed: DataFrame,
    layout: StageLayout,
    start: str = STUDY_START,
    end: str = STUDY_END,
    max_chars: int = MAX_TEXT_CHARS,
    quarantine: bool = True,
    notes: dict[str, Any] | None = None,
    spread: bool = True,
) -> IngestAudit:
    """Replace news_raw with the cleaned feed and, with `quarantine`, the
    rejected rows with their reason. Returns the run's counters; rows_stored is
    counted at the write, apart from the others, so that a loss would show.
    A feed that lies in many tasks already needs no `spread` (see `with_article_key`)."""
    observation = Observation("ingest_audit")
    written = Observation("ingest_written")
    rows = feed_outcomes(feed, start, end, max_chars, observation, spread)
    if not quarantine:
        rows = rows.filter(F.col(OUTCOME) == STORED)
    counted = rows.observe(written, F.count_if(F.col(OUTCOME) == STORED).alias("rows_stored"))
    write_raw(counted, layout.news_raw, "overwrite", notes)
    counts = observation.get
    return IngestAudit(
        counts["rows_read"], counts["rows_bad_time"], counts["rows_out_of_range"], written.get["rows_stored"]
    )


def audit_frame(spark: SparkSession, audit: IngestAudit) -> DataFrame:
    return spark.createDataFrame([audit.as_row()], AUDIT_SCHEMA)


def main(argv: Sequence[str] | None = None) -> None:
    from closebell.session import get_spark

    parser = argparse.ArgumentParser(description="Ingest the raw news feed into news_raw.")
    parser.add_argument("--feed", nargs="+", required=True, help="Parquet paths or globs of the feed")
    parser.add_argument("--stages", required=True, help="folder holding the stages")
    parser.add_argument("--start", default=STUDY_START)
    parser.add_argument("--end", default=STUDY_END)
    args = parser.parse_args(argv)
    spark = get_spark("closebell-ingest")
    layout = StageLayout(args.stages)
    audit = run_ingest(spark, read_feed(spark, args.feed), layout, args.start, args.end)
    print(
        f"read {audit.rows_read:,}  stored {audit.rows_stored:,}  skipped {audit.rows_skipped:,} "
        f"(bad time {audit.rows_bad_time:,}, out of range {audit.rows_out_of_range:,})"
    )
    ingest_summary(read_raw(spark, layout.news_raw)).show(truncate=False)


if __name__ == "__main__":
    main()
