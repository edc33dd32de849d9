"""Agent data job: daily features -> the trading agent's training and test observations.

Features are point-in-time, and their scaling is learned from the training sessions alone, so
later news changes no training row. The scaling is stored with the observations, in one step,
for use on live features.

Run it on its own::

    python -m closebell.plans.agent_data --stages out/stages --closures data/market_closures.parquet
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from closebell.config import EXCHANGE, FREEZE_DATE, OBSERVED_SESSIONS
from closebell.operators.features import dense_session_features
from closebell.operators.observations import Scaling, fit_scaling, observations
from closebell.plans.daily import ZSCORE_POINT_IN_TIME, read_scored_stage, untrimmed_features
from closebell.sources.stages import StageLayout, StageMissingError, read_table, replace_table
from closebell.sources.versions import current_version
from closebell.sources.workspace import ensure_checkpoint_dir

OBSERVATION_SCHEMA = "session date, split string, observation array<double>"


def write_agent_data(
    spark: SparkSession,
    daily: DataFrame,
    calendar: DataFrame,
    layout: StageLayout,
    train_end: str = FREEZE_DATE,
    length: int = OBSERVED_SESSIONS,
) -> None:
    """Store the observations of the `daily` features, training and test set in folders of their own."""
    ensure_checkpoint_dir(spark)
    sessions = dense_session_features(daily, calendar).checkpoint()
    scaling = fit_scaling(sessions, train_end)
    replace_table(observations(sessions, scaling, train_end, length), layout.agent_data, ["split"], {"scaling": scaling})


def read_observations(spark: SparkSession, layout: StageLayout) -> DataFrame:
    """Both sets; a filter on `split` reads one of them."""
    return read_table(spark, layout.agent_data, OBSERVATION_SCHEMA).select("session", "split", "observation")


def read_scaling(spark: SparkSession, layout: StageLayout) -> Scaling:
    """The scaling of the stored observations, for `scaled_features` on live ones."""
    version = current_version(spark, layout.agent_data)
    if version is None:
        raise StageMissingError(f"{layout.agent_data} holds no rows; run closebell.plans.agent_data first")
    return version.notes["scaling"]


def main(argv: Sequence[str] | None = None) -> None:
    from closebell.operators.sessions import trading_calendar
    from closebell.session import get_spark
    from closebell.sources.closures import read_market_closures

    parser = argparse.ArgumentParser(description="Build the trading agent's observations from news_scored.")
    parser.add_argument("--stages", required=True, help="folder holding the stages")
    parser.add_argument("--closures", required=True, help="Parquet closure calendar")
    parser.add_argument("--exchange", default=EXCHANGE)
    parser.add_argument("--train-end", default=FREEZE_DATE, help="last date of the training set")
    args = parser.parse_args(argv)
    spark = get_spark("closebell-agent-data")
    layout = StageLayout(args.stages)
    calendar = trading_calendar(spark, read_market_closures(spark, args.closures), args.exchange)
    daily = untrimmed_features(read_scored_stage(spark, layout), calendar, ZSCORE_POINT_IN_TIME)
    write_agent_data(spark, daily, calendar, layout, args.train_end)
    read_observations(spark, layout).groupBy("split").count().show()


if __name__ == "__main__":
    main()
