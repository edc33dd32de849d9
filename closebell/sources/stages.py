"""Stored stages: ``news_raw``, ``news_scored``, the quarantine, the daily CSV
and the coverage tables, as Parquet or CSV datasets under one folder.

``news_raw`` and ``news_scored`` are partitioned by ``event_year`` so that the
scoring job can commit one year slice at a time and later reads prune by year.
Both are versioned (`closebell.sources.versions`), so replacing one is a single
switch. ``news_raw`` also holds the feed rows that ingest rejected, in partitions
of their own. Writes go by column name, never by position.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closebell.functions.timestamps import utc_year
from closebell.sources.versions import current_version, new_folder, put_in_force

RAW_SCHEMA = T.StructType(
    [
        T.StructField("event_time_utc", T.TimestampType(), True),
        T.StructField("date_utc", T.StringType(), True),
        T.StructField("text", T.StringType(), True),
        T.StructField("extra_fields", T.StringType(), True),
        T.StructField("source", T.StringType(), True),
        T.StructField("subset", T.StringType(), True),
        T.StructField("event_year", T.IntegerType(), True),
        T.StructField("article_id", T.StringType(), True),
    ]
)

# What became of a feed row: stored, or the reason it was rejected. A rejected row
# keeps its text as delivered and has no key.
OUTCOME = "outcome"
STORED = "stored"
RAW_STORED_SCHEMA = T.StructType(RAW_SCHEMA.fields + [T.StructField(OUTCOME, T.StringType(), True)])

# Of stored tables, which are mostly text: about half the size that Spark's default gives.
COMPRESSION = "zstd"

# The feed as delivered, with what the last delivery did to each row.
ARCHIVE_SCHEMA = "date string, text string, extra_fields string, status string"

SCORED_SCHEMA = T.StructType(
    [
        T.StructField("article_id", T.StringType(), True),
        T.StructField("event_time_utc", T.TimestampType(), True),
        T.StructField("source", T.StringType(), True),
        T.StructField("subset", T.StringType(), True),
        T.StructField("sentiment_label", T.StringType(), True),
        T.StructField("sentiment_score", T.DoubleType(), True),
    ]
)
# news_scored is stored with its event year as the partition column.
SCORED_STORED_SCHEMA = T.StructType(SCORED_SCHEMA.fields + [T.StructField("event_year", T.IntegerType(), True)])

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("session", T.DateType(), True),
        T.StructField("news_count", T.LongType(), True),
        T.StructField("sent_mean", T.DoubleType(), True),
        T.StructField("sent_std", T.DoubleType(), True),
        T.StructField("sent_sum", T.DoubleType(), True),
    ]
)

class StageMissingError(RuntimeError):
    """A stage that an earlier step should have written holds no rows."""


class DuplicateKeyError(RuntimeError):
    """An append would store a second row for an article."""


@dataclass(frozen=True)
class StageLayout:
    """Folder names of every stage under one root folder."""

    root: str

    @property
    def news_raw(self) -> str:
        return f"{self.root}/news_raw"

    @property
    def news_scored(self) -> str:
        return f"{self.root}/news_scored"

    @property
    def archive(self) -> str:
        return f"{self.root}/feed_archive"

    @property
    def daily_csv(self) -> str:
        return f"{self.root}/daily_sentiment.csv"

    @property
    def weekly_coverage(self) -> str:
        return f"{self.root}/weekly_coverage"

    @property
    def coverage_stack(self) -> str:
        return f"{self.root}/coverage_stack"

    @property
    def raw_stream(self) -> str:
        return f"{self.root}/news_raw_stream"

    @property
    def scored_stream(self) -> str:
        return f"{self.root}/news_scored_stream"

    @property
    def frozen_stats(self) -> str:
        return f"{self.root}/frozen_source_stats"

    @property
    def live_sessions(self) -> str:
        return f"{self.root}/live_sessions"

    @property
    def news_bursts(self) -> str:
        return f"{self.root}/news_bursts"

    @property
    def source_sketches(self) -> str:
        return f"{self.root}/source_sketches"

    @property
    def outlets(self) -> str:
        return f"{self.root}/outlets"

    @property
    def agent_data(self) -> str:
        return f"{self.root}/agent_data"

    @property
    def fast_scorer(self) -> str:
        return f"{self.root}/fast_scorer"

    @property
    def checkpoints(self) -> str:
        return f"{self.root}/_checkpoints"


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when the stage at `path` has been written."""
    return current_version(spark, path) is not None


def read_table(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a versioned stage with its declared schema; an absent stage reads as empty."""
    version = current_version(spark, path)
    if version is None:
        return spark.createDataFrame([], schema).limit(0)  # known to be empty, so that joins with it cost nothing
    return spark.read.schema(schema).parquet(version.folder)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """The stored articles of news_raw; the rejected rows' partitions are not read."""
    return read_table(spark, path, RAW_STORED_SCHEMA).filter(F.col(OUTCOME) == STORED).select(*RAW_SCHEMA.fieldNames())


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    """The feed rows that the ingest of this news_raw rejected, as delivered, with the reason."""
    rejected = read_table(spark, path, RAW_STORED_SCHEMA).filter(F.col(OUTCOME) != STORED)
    return rejected.select(F.col("date_utc").alias("date"), "text", "extra_fields", F.col(OUTCOME).alias("reason"))


def read_scored(spark: SparkSession, path: str) -> DataFrame:
    """news_scored with its six columns (the partition column is dropped)."""
    return read_table(spark, path, SCORED_STORED_SCHEMA).select(*SCORED_SCHEMA.fieldNames())


def replace_table(df: DataFrame, path: str, partitions: list[str], notes: dict[str, Any] | None = None) -> None:
    """Write `df` as a new version of the table at `path` and put it in force.

    A write that fails leaves the table as it was, and `df` may read the table
    it replaces.
    """
    folder = new_folder(path)
    df.write.partitionBy(*partitions).parquet(folder, compression=COMPRESSION)
    put_in_force(df.sparkSession, path, folder, notes)


def _append(df: DataFrame, path: str, partitions: list[str]) -> None:
    """Add `df` to the version in force, or make it the first one."""
    version = current_version(df.sparkSession, path)
    if version is None:
        replace_table(df, path, partitions)
    else:
        df.write.mode("append").partitionBy(*partitions).parquet(version.folder, compression=COMPRESSION)


def write_raw(df: DataFrame, path: str, mode: str, notes: dict[str, Any] | None = None) -> None:
    """Write news_raw rows by name: ``overwrite`` replaces, ``append`` adds.

    Rows may carry their `OUTCOME`; without that column all are articles to store.
    """
    if OUTCOME not in df.columns:
        df = df.withColumn(OUTCOME, F.lit(STORED))
    rows = _conform(df, RAW_STORED_SCHEMA)
    if mode == "overwrite":
        replace_table(rows, path, [OUTCOME, "event_year"], notes)
    elif mode == "append":
        _append(rows, path, [OUTCOME, "event_year"])
    else:
        raise ValueError(f"unknown mode {mode!r}")


def append_scores(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    check_keys: bool = True,
    years: list[int] | None = None,
) -> int:
    """Append score rows to news_scored, at most one per article.

    With `check_keys`, a batch that repeats an article_id, or names one that is
    already stored, fails as a whole with `DuplicateKeyError` before anything
    is written. The batch is checkpointed first, so a model runs once per row
    even though the checks and the write read it several times. Returns the
    number of rows appended. `years` is for callers whose keys fix the event year:
    the key check then reads only those partitions instead of all stored keys.
    """
    rows = _conform(batch, SCORED_SCHEMA).withColumn("event_year", utc_year(F.col("event_time_utc")))
    rows = rows.checkpoint(eager=True)
    n = rows.count()
    if n == 0:
        return 0
    if check_keys:
        stored = read_table(spark, path, SCORED_STORED_SCHEMA)
        if years is not None:
            stored = stored.filter(F.col("event_year").isin(years))
        keys = rows.select("article_id", F.lit(1).alias("_batch")).unionByName(
            stored.select("article_id", F.lit(0).alias("_batch"))
        )
        clash = (
            keys.groupBy("article_id")
            .agg(F.count(F.lit(1)).alias("_n"), F.sum("_batch").alias("_in_batch"))
            .filter((F.col("_n") > 1) & (F.col("_in_batch") > 0))
            .limit(1)
            .count()
        )
        if clash:
            raise DuplicateKeyError("the batch repeats an article_id of itself or of news_scored; nothing was appended")
    _append(rows, path, ["event_year"])
    return n


def overwrite_scores(df: DataFrame, path: str) -> None:
    """Replace news_scored with `df` (used to prune orphans after a refresh); its notes stay."""
    rows = _conform(df, SCORED_SCHEMA).withColumn("event_year", utc_year(F.col("event_time_utc")))
    version = current_version(df.sparkSession, path)
    replace_table(rows, path, ["event_year"], version.notes if version else None)


def read_stage(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    columns: list[str],
    written_by: str,
    non_null: str | None = None,
) -> DataFrame:
    """Read only `columns` of a stored stage, failing when it holds no rows.

    An empty or missing stage raises `StageMissingError` naming the step that
    should have written it, instead of quietly giving no rows.
    """
    df = read_table(spark, path, schema)
    if non_null:
        df = df.filter(F.col(non_null).isNotNull())
    df = df.select(*columns)
    if df.isEmpty():
        raise StageMissingError(f"{path} holds no rows; run {written_by} first")
    return df


def export_daily_csv(daily: DataFrame, path: str) -> None:
    """Write the daily features as one CSV file with a header, ordered by
    session, replacing any earlier output at `path`.

    The daily table has at most one row per session of the calendar range, so a
    single writer task is bounded.
    """
    (
        _conform(daily, DAILY_SCHEMA)
        .repartition(1)  # a coalesce would pull the aggregation above it into the one task
        .sortWithinPartitions("session")
        .write.mode("overwrite")
        .option("header", "true")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def read_daily_csv(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(DAILY_SCHEMA)
        .option("header", "true")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
