"""Rescoring job: give every article a score of a new classifier, then switch to those scores.

The new scores are built as a table of their own inside news_scored's folder, slice by
slice. Until all exist, readers get the old ones. A stopped run continues where it was,
and a finished one changes nothing when it is run again.

Run it on its own::

    python -m closebell.plans.rescore --stages out/stages --model NAME
"""

from __future__ import annotations

import argparse
import hashlib
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.operators.scoring import AnyClassifier, TransformersClassifier
from closebell.plans.refresh import prune_orphan_scores
from closebell.plans.score import run_incremental_scoring
from closebell.sources.stages import StageLayout, overwrite_scores, read_scored
from closebell.sources.versions import current_version, put_in_force


def label_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Articles per old and new label; null stands for articles that only one side has."""
    labels = [side.select("article_id", F.col("sentiment_label").alias(name)) for side, name in ((old, "old_label"), (new, "new_label"))]
    counted = labels[0].join(labels[1], "article_id", "full").groupBy("old_label", "new_label").agg(F.count(F.lit(1)).alias("articles"))
    return counted.orderBy("old_label", "new_label")


def run_rescore(
    spark: SparkSession, layout: StageLayout, classifier: AnyClassifier, name: str, slice_rows: int = 1_000_000, batch_size: int = 32
) -> DataFrame | None:
    """Replace all scores by those of `classifier`, which `name` tells apart from others.

    Returns the articles per old and new label, or None if the scores were this
    classifier's already; then only missing ones are added.
    """
    before = current_version(spark, layout.news_scored)
    options = {"slice_rows": slice_rows, "batch_size": batch_size}
    if before is not None and before.notes.get("classifier") == name:
        run_incremental_scoring(spark, layout, classifier, **options)
        return None
    old = read_scored(spark, layout.news_scored)
    # a later return to an earlier classifier builds anew, beside its old scores
    number = before.number if before else 0
    path = f"{layout.news_scored}/after-{number}-{hashlib.sha256(name.encode()).hexdigest()[:12]}"
    run_incremental_scoring(spark, layout, classifier, scored_path=path, **options)
    prune_orphan_scores(spark, layout, path)  # news_raw may have changed since a stopped run
    new = read_scored(spark, path)
    if current_version(spark, path) is None:  # nothing to score: an empty table takes over
        overwrite_scores(new, path)
    put_in_force(spark, layout.news_scored, current_version(spark, path).folder, {"classifier": name})
    return label_changes(old, new)


def main(argv: Sequence[str] | None = None) -> None:
    from closebell.session import get_spark

    parser = argparse.ArgumentParser(description="Replace all stored scores by those of another model.")
    parser.add_argument("--stages", required=True, help="folder holding the stages")
    parser.add_argument("--model", required=True, help="Hugging Face model name")
    parser.add_argument("--batch-size", type=int, default=32)
    args = parser.parse_args(argv)
    spark = get_spark("closebell-rescore")
    model = partial(TransformersClassifier, args.model)
    changes = run_rescore(spark, StageLayout(args.stages), model, args.model, batch_size=args.batch_size)
    if changes is None:
        print(f"the scores are {args.model}'s already")
    else:
        changes.show(truncate=False)


if __name__ == "__main__":
    main()
