"""Exchange closure calendars.

A closure table has one row per closed or shortened local date:
``exchange, closure_date, kind ('holiday' | 'unscheduled' | 'early_close'),
local_close ('HH:MM' for early closes), label``. It comes from a delivered table
(`read_market_closures`) or from the public NYSE rules (`nyse_rule_closures`),
and `closebell.operators.sessions.trading_calendar` turns either into a day
calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closebell.config import EXCHANGE, NYSE_UNSCHEDULED_CLOSURES

CLOSURE_SCHEMA = T.StructType(
    [
        T.StructField("exchange", T.StringType(), True),
        T.StructField("closure_date", T.DateType(), True),
        T.StructField("kind", T.StringType(), True),
        T.StructField("local_close", T.StringType(), True),
        T.StructField("label", T.StringType(), True),
    ]
)


def read_market_closures(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CLOSURE_SCHEMA).parquet(path)


def _nth_weekday(year: Column, month: int, weekday: int, n: int) -> Column:
    """Date of the n-th `weekday` (1 = Sunday ... 7 = Saturday) of a month."""
    first = F.make_date(year, F.lit(month), F.lit(1))
    shift = F.pmod(F.lit(weekday) - F.dayofweek(first), F.lit(7))
    return F.date_add(first, shift + F.lit(7 * (n - 1)))


def _last_weekday(year: Column, month: int, weekday: int) -> Column:
    first_next = F.add_months(F.make_date(year, F.lit(month), F.lit(1)), 1)
    last = F.date_sub(first_next, 1)
    back = F.pmod(F.dayofweek(last) - F.lit(weekday), F.lit(7))
    return F.date_sub(last, back)


def _easter_sunday(year: Column) -> Column:
    """Gregorian Easter Sunday (anonymous Gregorian computus)."""
    y = year
    a = F.pmod(y, F.lit(19))
    b = F.floor(y / 100)
    c = F.pmod(y, F.lit(100))
    d = F.floor(b / 4)
    e = F.pmod(b, F.lit(4))
    f = F.floor((b + 8) / 25)
    g = F.floor((b - f + 1) / 3)
    h = F.pmod(19 * a + b - d - g + 15, F.lit(30))
    i = F.floor(c / 4)
    k = F.pmod(c, F.lit(4))
    el = F.pmod(32 + 2 * e + 2 * i - h - k, F.lit(7))
    m = F.floor((a + 11 * h + 22 * el) / 451)
    month = F.floor((h + el - 7 * m + 114) / 31)
    day = F.pmod(h + el - 7 * m + 114, F.lit(31)) + 1
    return F.make_date(y, month.cast("int"), day.cast("int"))


def _observed_sat_fri_sun_mon(d: Column) -> Column:
    dow = F.dayofweek(d)
    return F.when(dow == 7, F.date_sub(d, 1)).when(dow == 1, F.date_add(d, 1)).otherwise(d)


def nyse_rule_closures(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """Full-day NYSE closures from the public rules, as a closure table.

    Weekday holidays: New Year's Day (Sunday moves to Monday, Saturday is not
    observed), Martin Luther King Jr. Day and Presidents Day (third Mondays of
    January and February), Good Friday, Memorial Day (last Monday of May),
    Juneteenth from 2022, Independence Day and Christmas (Saturday moves to
    Friday, Sunday to Monday), Labor Day (first Monday of September) and
    Thanksgiving (fourth Thursday of November); plus the unscheduled closures.
    Early closes are not modelled. The table has a fixed size per year.
    """
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("y"))
    y = F.col("y")
    new_year = F.make_date(y, F.lit(1), F.lit(1))
    rules = [
        ("New Year's Day", F.when(F.dayofweek(new_year) == 1, F.date_add(new_year, 1)).when(F.dayofweek(new_year) != 7, new_year)),
        ("Martin Luther King Jr. Day", _nth_weekday(y, 1, 2, 3)),
        ("Presidents Day", _nth_weekday(y, 2, 2, 3)),
        ("Good Friday", F.date_sub(_easter_sunday(y), 2)),
        ("Memorial Day", _last_weekday(y, 5, 2)),
        ("Juneteenth", F.when(y >= 2022, _observed_sat_fri_sun_mon(F.make_date(y, F.lit(6), F.lit(19))))),
        ("Independence Day", _observed_sat_fri_sun_mon(F.make_date(y, F.lit(7), F.lit(4)))),
        ("Labor Day", _nth_weekday(y, 9, 2, 1)),
        ("Thanksgiving Day", _nth_weekday(y, 11, 5, 4)),
        ("Christmas Day", _observed_sat_fri_sun_mon(F.make_date(y, F.lit(12), F.lit(25)))),
    ]
    holidays = years.select(
        F.explode(F.array(*[F.struct(d.alias("closure_date"), F.lit(name).alias("label")) for name, d in rules])).alias("h")
    ).select(
        F.lit(EXCHANGE).alias("exchange"),
        F.col("h.closure_date").alias("closure_date"),
        F.lit("holiday").alias("kind"),
        F.lit(None).cast("string").alias("local_close"),
        F.col("h.label").alias("label"),
    ).filter(F.col("closure_date").isNotNull())
    unscheduled = spark.createDataFrame(
        [(EXCHANGE, d, "unscheduled", None, "Unscheduled closure") for d in NYSE_UNSCHEDULED_CLOSURES],
        "exchange string, closure_date string, kind string, local_close string, label string",
    ).withColumn("closure_date", F.to_date("closure_date"))
    in_range = (F.year("closure_date") >= first_year) & (F.year("closure_date") <= last_year)
    return holidays.unionByName(unscheduled).filter(in_range)
