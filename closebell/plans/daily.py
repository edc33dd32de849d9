"""Daily features job: ``news_scored`` -> one row per trading session -> CSV.

Each scored article gets its session (market-close cutoff, then the first
exchange session on or after it), is z-scored within its source over the whole
history, and the z-scores are aggregated per session. The study-range trim
comes last, so news after the final close still shapes the source statistics.

Run it on its own::

    python -m closebell.plans.daily --stages out/stages --closures data/market_closures.parquet
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from closebell.config import EXCHANGE, EXCHANGE_TZ, REGULAR_CLOSE, STUDY_END, STUDY_START
from closebell.operators.features import point_in_time_zscore, session_features, source_zscore, trim_sessions
from closebell.operators.outlets import with_outlets
from closebell.operators.sessions import assign_sessions, assign_sessions_early_close
from closebell.plans.outlets import read_outlets
from closebell.sources.stages import SCORED_STORED_SCHEMA, StageLayout, export_daily_csv, read_stage

ZSCORE_FULL = "full_history"
ZSCORE_POINT_IN_TIME = "point_in_time"


def sessions_for(
    scored: DataFrame,
    calendar: DataFrame,
    early_close: bool = False,
    tz: str = EXCHANGE_TZ,
    close: str = REGULAR_CLOSE,
) -> DataFrame:
    """Scored rows with their session; rows without one are dropped."""
    if early_close:
        return assign_sessions_early_close(scored, calendar, tz=tz)
    return assign_sessions(scored, calendar, tz=tz, close=close)


def untrimmed_features(
    scored: DataFrame,
    calendar: DataFrame,
    zscore: str = ZSCORE_FULL,
    early_close: bool = False,
) -> DataFrame:
    """Per-session features of scored rows (``event_time_utc``, ``source``,
    ``sentiment_score``) before the date trim."""
    with_session = sessions_for(scored, calendar, early_close)
    if zscore == ZSCORE_POINT_IN_TIME:
        return session_features(point_in_time_zscore(with_session), "sent_z_pit")
    if zscore != ZSCORE_FULL:
        raise ValueError(f"unknown z-score mode {zscore!r}")
    return session_features(source_zscore(with_session), "sent_z")


def daily_features(
    scored: DataFrame,
    calendar: DataFrame,
    start: str = STUDY_START,
    end: str = STUDY_END,
    zscore: str = ZSCORE_FULL,
    early_close: bool = False,
) -> DataFrame:
    """The daily feature table: untrimmed features, trimmed to the study range."""
    return trim_sessions(untrimmed_features(scored, calendar, zscore, early_close), start, end)


def read_scored_stage(spark: SparkSession, layout: StageLayout) -> DataFrame:
    """news_scored rows with a time, only the three columns the features need;
    an empty stage is an error naming the scoring step."""
    return read_stage(
        spark,
        layout.news_scored,
        SCORED_STORED_SCHEMA,
        ["event_time_utc", "source", "sentiment_score"],
        written_by="the scoring job (closebell.plans.score)",
        non_null="event_time_utc",
    )


def run_daily(
    spark: SparkSession,
    layout: StageLayout,
    calendar: DataFrame,
    start: str = STUDY_START,
    end: str = STUDY_END,
    zscore: str = ZSCORE_FULL,
    early_close: bool = False,
    by_outlet: bool = False,
) -> DataFrame:
    """Build the daily table from the stored scores and write it as one CSV
    file; returns the daily DataFrame. With `by_outlet`, spellings that the stored
    register counts as one outlet share their z-score statistics."""
    scored = read_scored_stage(spark, layout)
    if by_outlet:
        scored = with_outlets(scored, read_outlets(spark, layout))
    daily = daily_features(scored, calendar, start, end, zscore, early_close)
    export_daily_csv(daily, layout.daily_csv)
    return daily


def main(argv: Sequence[str] | None = None) -> None:
    from closebell.operators.sessions import trading_calendar
    from closebell.session import get_spark
    from closebell.sources.closures import read_market_closures

    parser = argparse.ArgumentParser(description="Build daily session features from news_scored.")
    parser.add_argument("--stages", required=True, help="folder holding the stages")
    parser.add_argument("--closures", required=True, help="Parquet closure calendar")
    parser.add_argument("--exchange", default=EXCHANGE)
    parser.add_argument("--start", default=STUDY_START)
    parser.add_argument("--end", default=STUDY_END)
    parser.add_argument("--point-in-time", action="store_true", help="z-score against history up to each session")
    parser.add_argument("--early-close", action="store_true", help="honour early closes in the cutoff")
    parser.add_argument("--outlets", action="store_true", help="take the outlets of the stored register as sources")
    args = parser.parse_args(argv)
    spark = get_spark("closebell-daily")
    layout = StageLayout(args.stages)
    calendar = trading_calendar(spark, read_market_closures(spark, args.closures), args.exchange)
    mode = ZSCORE_POINT_IN_TIME if args.point_in_time else ZSCORE_FULL
    run_daily(spark, layout, calendar, args.start, args.end, mode, args.early_close, args.outlets)
    print(f"wrote {layout.daily_csv}")


if __name__ == "__main__":
    main()
