"""Timestamp parsing and calendar arithmetic that never depend on the session
time zone.

Instants are TIMESTAMP values; all date and time-of-day arithmetic goes through
epoch microseconds, so a cluster whose ``spark.sql.session.timeZone`` is not UTC
gets the same answers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_MINUTE = 60_000_000

# Accepted text forms of a publication time.
_DATE_DASH = r"^\d{4}-\d{2}-\d{2}\z"
_DATE_SLASH = r"^\d{4}/\d{2}/\d{2}\z"
_DATE_MONTH_NAME = r"^[A-Za-z]{3} \d{1,2}, \d{4}\z"
_DATE_TIME = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:?\d{2})?\z"


def _midnight_utc(d: Column) -> Column:
    return F.timestamp_micros(F.unix_date(d).cast("long") * F.lit(MICROS_PER_DAY))


def parse_utc_timestamp(s: Column) -> Column:
    """Parse a publication time to a UTC instant; anything else gives null.

    Forms: ``YYYY-MM-DD``, ``YYYY/MM/DD``, ``Mon D, YYYY`` (English month
    abbreviation), and ``YYYY-MM-DD`` + ``T`` or space + ``HH:MM:SS`` + an
    optional fraction + an optional zone ``Z``, ``±hh:mm`` or ``±hhmm``. A date
    alone is midnight UTC, no zone means UTC, fractions keep microseconds.
    Impossible dates (``2019-02-30``) give null.
    """
    date_only = (
        F.when(s.rlike(_DATE_DASH), F.try_to_date(s, "yyyy-MM-dd"))
        .when(s.rlike(_DATE_SLASH), F.try_to_date(s, "yyyy/MM/dd"))
        .when(s.rlike(_DATE_MONTH_NAME), F.try_to_date(s, "MMM d, yyyy"))
    )
    day = F.regexp_extract(s, _DATE_TIME, 1)
    clock = F.regexp_extract(s, _DATE_TIME, 2)
    fraction = F.rpad(F.substring(F.regexp_extract(s, _DATE_TIME, 3), 1, 6), 6, "0")
    zone = F.regexp_extract(s, _DATE_TIME, 4)
    offset = (
        F.when((zone == "") | (zone == "Z"), F.lit("+00:00"))
        .when(F.length(zone) == 5, F.concat(F.substring(zone, 1, 3), F.lit(":"), F.substring(zone, 4, 2)))
        .otherwise(zone)
    )
    canonical = F.concat(day, F.lit(" "), clock, F.lit("."), fraction, offset)
    date_time = F.when(
        s.rlike(_DATE_TIME),
        F.try_to_timestamp(canonical, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSXXX")),
    )
    return F.coalesce(_midnight_utc(date_only), date_time)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_year(ts: Column) -> Column:
    """The UTC calendar year of an instant."""
    return F.year(utc_date(ts))


def local_micros(ts: Column, tz: str) -> Column:
    """Wall-clock time in zone `tz` (daylight saving included) as epoch micros."""
    return F.unix_micros(F.from_utc_timestamp(ts, tz))


def local_date(ts: Column, tz: str) -> Column:
    """The calendar date of an instant in zone `tz`."""
    return F.date_from_unix_date(F.floor(local_micros(ts, tz) / F.lit(MICROS_PER_DAY)).cast("int"))


def local_minute_of_day(ts: Column, tz: str) -> Column:
    """Minutes since local midnight in zone `tz`, fractional."""
    micros = F.pmod(local_micros(ts, tz), F.lit(MICROS_PER_DAY))
    return micros / F.lit(MICROS_PER_MINUTE)


def hhmm_to_minutes(hhmm: str) -> int:
    hours, minutes = hhmm.split(":")
    return int(hours) * 60 + int(minutes)


def cutoff_date(ts: Column, tz: str, close_minutes: Column | int) -> Column:
    """The local date whose session an instant can still inform: the local date
    before the close, the next calendar date at or after it."""
    after_close = local_minute_of_day(ts, tz) >= close_minutes
    return F.date_add(local_date(ts, tz), after_close.cast("int"))


def date_range_micros(start: str, end: str) -> tuple[Column, Column]:
    """Inclusive instant bounds of a UTC date range: start 00:00:00 to end 23:59:59."""
    lo = _midnight_utc(F.to_date(F.lit(start)))
    hi = F.timestamp_micros(
        F.unix_date(F.to_date(F.lit(end))).cast("long") * F.lit(MICROS_PER_DAY)
        + F.lit(MICROS_PER_DAY - 1_000_000)
    )
    return lo, hi


def wall_clock_as_utc(ts_ntz: Column) -> Column:
    """Read a zone-less TIMESTAMP_NTZ as a UTC wall clock and return the instant."""
    return F.make_timestamp(
        F.year(ts_ntz),
        F.month(ts_ntz),
        F.dayofmonth(ts_ntz),
        F.hour(ts_ntz),
        F.minute(ts_ntz),
        F.date_part(F.lit("SECOND"), ts_ntz),
        F.lit("UTC"),
    )
