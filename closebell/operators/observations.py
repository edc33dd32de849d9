"""Observations for the trading agent: scaled features of the last sessions as one array."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.config import FREEZE_DATE, OBSERVED_SESSIONS

FEATURES = ("news_count", "sent_mean", "sent_std", "sent_sum")

# Mean and sample standard deviation by feature.
Scaling = dict[str, list[float]]


def fit_scaling(sessions: DataFrame, train_end: str = FREEZE_DATE) -> Scaling:
    """The mean and spread of each feature over the sessions up to `train_end`; zeros without any."""
    trained = sessions.filter(F.col("session") <= F.to_date(F.lit(train_end)))
    moments = [F.array(F.avg(name), F.stddev_samp(name)).alias(name) for name in FEATURES]
    row = trained.agg(*moments).first()
    return {name: [value or 0.0 for value in row[name]] for name in FEATURES}


def scaled_features(scaling: Scaling) -> Column:
    """A session's features as an array, each less its mean and divided by its spread; 0.0 for a constant one."""
    return F.array(
        *[(F.col(name) - F.lit(mean)) / F.lit(spread) if spread else F.lit(0.0) for name, (mean, spread) in scaling.items()]
    )


def observations(
    sessions: DataFrame, scaling: Scaling, train_end: str = FREEZE_DATE, length: int = OBSERVED_SESSIONS
) -> DataFrame:
    """Per session with enough sessions before it: the split it belongs to and its observation.

    `sessions` has a row for every session of the calendar, also without news. An observation
    lists the scaled features of the last `length` sessions, the oldest first.
    """
    # one row per session of the calendar, whatever the number of articles
    order = Window.orderBy("session")
    trailing = order.rowsBetween(1 - length, Window.currentRow)
    return (
        sessions.select("session", scaled_features(scaling).alias("_scaled"))
        .select(
            "session",
            F.when(F.col("session") <= F.to_date(F.lit(train_end)), "train").otherwise("test").alias("split"),
            F.flatten(F.collect_list("_scaled").over(trailing)).alias("observation"),
        )
        .filter(F.size("observation") == length * len(FEATURES))
    )
