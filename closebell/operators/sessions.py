"""Trading sessions: the day calendar, the market-close cutoff and the forward
as-of join from an instant to the session it can still inform.

The calendar has one row per date of a bounded range, so it is broadcast: its
size is fixed by the range, never by the data. With a dense calendar the as-of
join "first session on or after a date" is an equi-join on the date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebell.config import CALENDAR_END, CALENDAR_START, EXCHANGE, EXCHANGE_TZ, REGULAR_CLOSE
from closebell.functions.timestamps import cutoff_date, hhmm_to_minutes, local_date, local_minute_of_day

# A calendar longer than this is refused rather than broadcast.
MAX_CALENDAR_DAYS = 200 * 366


def _calendar_days(start: str, end: str) -> int:
    days = (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days + 1
    if days <= 0 or days > MAX_CALENDAR_DAYS:
        raise ValueError(f"calendar range {start}..{end} must span 1 to {MAX_CALENDAR_DAYS} days")
    return days


def trading_calendar(
    spark: SparkSession,
    closures: DataFrame,
    exchange: str = EXCHANGE,
    start: str = CALENDAR_START,
    end: str = CALENDAR_END,
    regular_close: str = REGULAR_CLOSE,
) -> DataFrame:
    """One row per date in ``[start, end]``: ``date``, ``is_session``,
    ``next_session`` (first session on or after the date, null past the last
    one) and ``close_minutes`` (local close, minutes after midnight; early
    closes from the closure table, else the regular close).

    A weekday is a session unless the exchange has a ``holiday`` or
    ``unscheduled`` row for it; ``early_close`` days are sessions. Repeated
    closure rows change nothing.
    """
    _calendar_days(start, end)
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("date")
    )
    mine = closures.filter(
        (F.col("exchange") == exchange) & F.col("closure_date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
    )
    closed = (
        mine.filter(F.col("kind").isin("holiday", "unscheduled"))
        .select(F.col("closure_date").alias("date"))
        .distinct()
        .withColumn("_closed", F.lit(True))
    )
    close_hour = F.split(F.col("local_close"), ":")
    early = (
        mine.filter((F.col("kind") == "early_close") & F.col("local_close").isNotNull())
        .select(
            F.col("closure_date").alias("date"),
            (close_hour.getItem(0).cast("int") * 60 + close_hour.getItem(1).cast("int")).alias("_early"),
        )
        .groupBy("date")
        .agg(F.min("_early").alias("_early"))
    )
    weekday = ~F.dayofweek("date").isin(1, 7)
    marked = (
        days.join(F.broadcast(closed), "date", "left")
        .join(F.broadcast(early), "date", "left")
        .select(
            "date",
            (weekday & F.col("_closed").isNull()).alias("is_session"),
            F.coalesce(F.col("_early"), F.lit(hhmm_to_minutes(regular_close))).alias("close_minutes"),
        )
    )
    # The whole calendar is one bounded window partition (at most MAX_CALENDAR_DAYS rows).
    onward = Window.orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return marked.withColumn("next_session", F.min(F.when(F.col("is_session"), F.col("date"))).over(onward)).select(
        "date", "is_session", "next_session", "close_minutes"
    )


def with_cutoff_date(
    df: DataFrame,
    ts_col: str = "event_time_utc",
    tz: str = EXCHANGE_TZ,
    close: str = REGULAR_CLOSE,
) -> DataFrame:
    """Add ``cutoff_date``: the local date before the close, the next calendar
    date at or after it. Early closes are ignored here."""
    return df.withColumn("cutoff_date", cutoff_date(F.col(ts_col), tz, hhmm_to_minutes(close)))


def attach_session(df: DataFrame, calendar: DataFrame, date_col: str = "cutoff_date") -> DataFrame:
    """Add ``session``, the first session on or after `date_col` (null when the
    calendar has none); no row is dropped or repeated."""
    lookup = calendar.select(F.col("date").alias("_cal_date"), F.col("next_session").alias("session"))
    return df.join(F.broadcast(lookup), F.col(date_col) == F.col("_cal_date"), "left").drop("_cal_date")


def assign_sessions(
    df: DataFrame,
    calendar: DataFrame,
    ts_col: str = "event_time_utc",
    tz: str = EXCHANGE_TZ,
    close: str = REGULAR_CLOSE,
) -> DataFrame:
    """Add ``session`` from the regular-close cutoff; rows without one are dropped."""
    with_cutoff = with_cutoff_date(df, ts_col, tz, close)
    return attach_session(with_cutoff, calendar).drop("cutoff_date").filter(F.col("session").isNotNull())


def assign_sessions_early_close(
    df: DataFrame,
    calendar: DataFrame,
    ts_col: str = "event_time_utc",
    tz: str = EXCHANGE_TZ,
) -> DataFrame:
    """Add ``session`` using each local date's own close: on an early-close day
    news from the early close onwards counts towards the next session. Rows
    without a session are dropped."""
    by_date = calendar.select(
        F.col("date").alias("_local_date"),
        F.col("close_minutes").alias("_close"),
    )
    local = df.withColumn("_local_date", local_date(F.col(ts_col), tz)).join(
        F.broadcast(by_date), "_local_date", "left"
    )
    close = F.coalesce(F.col("_close"), F.lit(hhmm_to_minutes(REGULAR_CLOSE)))
    after = local_minute_of_day(F.col(ts_col), tz) >= close
    with_cutoff = local.withColumn("cutoff_date", F.date_add(F.col("_local_date"), after.cast("int"))).drop(
        "_local_date", "_close"
    )
    return attach_session(with_cutoff, calendar).drop("cutoff_date").filter(F.col("session").isNotNull())


def calendar_sessions(calendar: DataFrame, start: str, end: str) -> DataFrame:
    """The sessions of the calendar between two dates, inclusive."""
    return calendar.filter(
        F.col("is_session") & F.col("date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
    ).select(F.col("date").alias("session"))
