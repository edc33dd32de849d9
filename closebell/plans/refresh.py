"""Full refresh: rebuild ``news_raw`` from the whole feed and drop the scores
whose article no longer exists. Scores of articles that survive are kept as
they are, so they are not scored again.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from closebell.config import STUDY_END, STUDY_START
from closebell.plans.ingest import IngestAudit, run_ingest
from closebell.sources.stages import StageLayout, overwrite_scores, read_raw, read_scored, table_exists


def prune_orphan_scores(spark: SparkSession, layout: StageLayout, scored_path: str | None = None) -> int:
    """Rewrite news_scored (or the scores at `scored_path`) keeping only rows whose
    article_id is in news_raw. Returns the number of rows removed; nothing is
    rewritten when none is."""
    scored_path = scored_path or layout.news_scored
    if not table_exists(spark, scored_path):
        return 0
    scored = read_scored(spark, scored_path)
    keys = read_raw(spark, layout.news_raw).select("article_id")
    orphans = scored.join(keys, "article_id", "left_anti").count()
    if orphans == 0:
        return 0
    overwrite_scores(scored.join(keys, "article_id", "left_semi"), scored_path)
    return orphans


def run_full_refresh(
    spark: SparkSession,
    feed: DataFrame,
    layout: StageLayout,
    start: str = STUDY_START,
    end: str = STUDY_END,
    notes: dict[str, Any] | None = None,
    spread: bool = True,
) -> IngestAudit:
    """Replace news_raw with the current feed, then prune orphaned scores."""
    audit = run_ingest(spark, feed, layout, start, end, notes=notes, spread=spread)
    prune_orphan_scores(spark, layout)
    return audit
