"""Comparing a delivery's faulty rows with the archive's, before the two are merged.

A changed format makes ingest drop or misfile articles without an error. It shows as a fault
that a dataset's rows suddenly have much more often than before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.config import SOURCE_KEYS, SUSPECT_LEAST_ROWS, SUSPECT_SHARE
from closebell.functions.text import is_blank
from closebell.operators.clean import event_time_utc, publisher_name, subset_name, with_metadata


def fault_columns() -> dict[str, Column]:
    """By name, whether a feed row with its metadata has the fault."""
    return {
        "bad_time": event_time_utc().isNull(),
        "no_publisher": publisher_name(SOURCE_KEYS).isNull(),
        "no_text": is_blank(F.col("text")),
    }


def delivery_report(
    archive: DataFrame, delivery: DataFrame, share: float = SUSPECT_SHARE, least_rows: int = SUSPECT_LEAST_ROWS
) -> DataFrame:
    """Per subset and fault: the rows of both feeds, the share with the fault, and whether it is suspect.

    Suspect is a subset with at least `least_rows` delivered rows if its share is more than `share`
    above the archive's, or if the archive has no such subset. A share of no rows is null.
    """
    faults = fault_columns()

    def flags(feed: DataFrame, is_new: bool) -> DataFrame:
        found = [column.alias(name) for name, column in faults.items()]
        return with_metadata(feed).select(subset_name().alias("subset"), F.lit(is_new).alias("_new"), *found)

    new = F.col("_new")
    per_fault = [
        F.struct(
            F.lit(name).alias("fault"),
            F.count_if(F.col(name) & ~new).alias("_archived"),
            F.count_if(F.col(name) & new).alias("_delivered"),
        )
        for name in faults
    ]
    counted = (
        flags(archive, False)
        .unionByName(flags(delivery, True))
        .groupBy("subset")
        .agg(F.count_if(~new).alias("archive_rows"), F.count_if(new).alias("delivered_rows"), F.array(*per_fault).alias("_faults"))
        .select("subset", "archive_rows", "delivered_rows", F.inline("_faults"))
    )
    before, now = F.try_divide("_archived", "archive_rows"), F.try_divide("_delivered", "delivered_rows")
    suspect = (F.col("delivered_rows") >= least_rows) & ((F.col("archive_rows") == 0) | (now - before > share))
    return counted.select(
        "subset",
        "fault",
        "archive_rows",
        "delivered_rows",
        before.alias("archive_share"),
        now.alias("delivered_share"),
        F.coalesce(suspect, F.lit(False)).alias("suspect"),
    ).orderBy("subset", "fault")
