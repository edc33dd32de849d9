"""Features over stretches of time other than one session: trailing weeks and
months, and the hours in which the exchange was closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.config import EXCHANGE_TZ, REGULAR_OPEN, STUDY_END, STUDY_START, TRAILING_SESSIONS
from closebell.functions.timestamps import hhmm_to_minutes, local_date, local_minute_of_day
from closebell.operators.sessions import calendar_sessions


def _mean(total: Column, count: Column) -> Column:
    return F.coalesce(F.try_divide(total, count), F.lit(0.0))


def trailing_session_features(
    articles: DataFrame,
    calendar: DataFrame,
    z_col: str = "sent_z_pit",
    lengths: tuple[int, ...] = TRAILING_SESSIONS,
    start: str = STUDY_START,
    end: str = STUDY_END,
) -> DataFrame:
    """For every session in range, the articles and their mean z-score over it and over
    the last sessions, itself included, for each of `lengths`.

    Articles are summed per session first, so that the moving windows run over one row per
    session of the calendar. Every article weighs the same in a mean. Sessions without news
    count towards a window's length.
    """
    sums = articles.groupBy("session").agg(F.count(F.lit(1)).alias("_n"), F.sum(z_col).alias("_z"))
    count, total = (F.coalesce(c, F.lit(0)) for c in ("_n", "_z"))
    columns = ["session", count.cast("long").alias("news_count"), _mean(total, count).alias("sent_mean")]
    for length in lengths:
        trailing = Window.orderBy("session").rowsBetween(1 - length, Window.currentRow)
        articles_in, z_in = F.sum(count).over(trailing), F.sum(total).over(trailing)
        columns += [articles_in.cast("long").alias(f"count_{length}"), _mean(z_in, articles_in).alias(f"mean_{length}")]
    return calendar_sessions(calendar, start, end).join(sums, "session", "left").select(columns).orderBy("session")


def closures_before_sessions(calendar: DataFrame, opens: str = REGULAR_OPEN, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Per session, when the exchange closed before it (null for the first) and when it opened."""

    def instant(date: Column, minutes: Column) -> Column:
        hour, minute = F.floor(minutes / 60).cast("int"), F.pmod(minutes, F.lit(60))
        return F.make_timestamp(F.year(date), F.month(date), F.day(date), hour, minute, F.lit(0), F.lit(tz))

    order = Window.orderBy("date")  # one row per session of the calendar
    sessions = calendar.filter("is_session").select(
        "date", F.lag("date").over(order).alias("_before"), F.lag("close_minutes").over(order).alias("_closed")
    )
    return sessions.select(
        F.col("date").alias("session"),
        instant(F.col("_before"), F.col("_closed")).alias("closed_from"),
        instant(F.col("date"), F.lit(hhmm_to_minutes(opens))).alias("closed_until"),
    )


def closure_news(
    articles: DataFrame,
    calendar: DataFrame,
    z_col: str = "sent_z",
    opens: str = REGULAR_OPEN,
    tz: str = EXCHANGE_TZ,
    start: str = STUDY_START,
    end: str = STUDY_END,
) -> DataFrame:
    """For every session in range, the articles that came while the exchange was closed before it.

    An article's own local date tells which closure it can belong to, so the join is one on
    dates and not on ranges. Articles at exactly 00:00:00 UTC are left out, since most of
    them give only a date.
    """
    minute = F.col("_minute")
    days = calendar.select(F.col("date").alias("_date"), "is_session", "close_minutes", "next_session")
    after = calendar.select(F.date_sub("date", 1).alias("_date"), F.col("next_session").alias("_after"))
    timed = articles.filter(F.unix_micros("event_time_utc") % 86_400_000_000 != 0).select(
        z_col, local_date(F.col("event_time_utc"), tz).alias("_date"), local_minute_of_day(F.col("event_time_utc"), tz).alias("_minute")
    )
    session = (
        F.when(~F.col("is_session") | (minute < hhmm_to_minutes(opens)), F.col("next_session"))
        .when(minute >= F.col("close_minutes"), F.col("_after"))
        .alias("session")
    )
    # both lookups have one row per day of the calendar
    placed = timed.join(F.broadcast(days.join(after, "_date", "left")), "_date").select(session, z_col)
    news = placed.groupBy("session").agg(F.count(F.lit(1)).alias("_n"), F.avg(z_col).alias("_mean"))
    return (
        closures_before_sessions(calendar, opens, tz)
        .filter(F.col("session").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
        .join(news, "session", "left")
        .select(
            "session", "closed_from", "closed_until",
            F.coalesce("_n", F.lit(0)).cast("long").alias("news_count"), F.coalesce("_mean", F.lit(0.0)).alias("sent_mean"),
        )
        .orderBy("session")
    )
