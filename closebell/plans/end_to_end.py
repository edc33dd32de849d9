"""The whole run: feed -> ``news_raw`` -> ``news_scored`` -> daily CSV.

Each step writes its stage and the next one reads it, exactly as when the
steps run on their own. Ingest replaces ``news_raw`` with identical keys on an
unchanged feed, and scoring only adds missing keys, so running again changes no
stage.

Run it::

    python -m closebell.plans.end_to_end --feed 'data/feed/*.parquet' \\
        --closures data/market_closures.parquet --stages out/stages
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from closebell.config import STUDY_END, STUDY_START
from closebell.operators.scoring import AnyClassifier
from closebell.plans.daily import ZSCORE_FULL, run_daily
from closebell.plans.ingest import IngestAudit
from closebell.plans.refresh import run_full_refresh
from closebell.plans.score import ScoringRun, run_incremental_scoring
from closebell.sources.stages import StageLayout, read_daily_csv


@dataclass
class EndToEndRun:
    ingest: IngestAudit
    scoring: ScoringRun


def run_end_to_end(
    spark: SparkSession,
    feed: DataFrame,
    calendar: DataFrame,
    layout: StageLayout,
    classifier: AnyClassifier = None,
    start: str = STUDY_START,
    end: str = STUDY_END,
    zscore: str = ZSCORE_FULL,
    spread: bool = True,
) -> EndToEndRun:
    """Ingest (replacing news_raw and pruning orphaned scores), score what is
    missing, and write the daily CSV. A feed that lies in many tasks already needs
    no `spread` (see `with_article_key`)."""
    audit = run_full_refresh(spark, feed, layout, start, end, spread=spread)
    scoring = run_incremental_scoring(spark, layout, classifier)
    run_daily(spark, layout, calendar, start, end, zscore)
    return EndToEndRun(audit, scoring)


def daily_result(spark: SparkSession, layout: StageLayout) -> DataFrame:
    """The daily table as written, read back from the CSV."""
    return read_daily_csv(spark, layout.daily_csv).orderBy("session")


def main(argv: Sequence[str] | None = None) -> None:
    from closebell.operators.sessions import trading_calendar
    from closebell.session import get_spark
    from closebell.sources.closures import read_market_closures
    from closebell.sources.feed import read_feed

    parser = argparse.ArgumentParser(description="Feed to daily sentiment features in one run.")
    parser.add_argument("--feed", nargs="+", required=True)
    parser.add_argument("--closures", required=True)
    parser.add_argument("--stages", required=True)
    args = parser.parse_args(argv)
    spark = get_spark("closebell-end-to-end")
    layout = StageLayout(args.stages)
    calendar = trading_calendar(spark, read_market_closures(spark, args.closures))
    run = run_end_to_end(spark, read_feed(spark, args.feed), calendar, layout)
    print(f"stored {run.ingest.rows_stored:,} articles, scored {run.scoring.rows_appended:,}; wrote {layout.daily_csv}")


if __name__ == "__main__":
    main()
