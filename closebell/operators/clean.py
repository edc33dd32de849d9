"""Feed cleaning: metadata, event time, source, subset, text, validity, range and
the article key. Everything is a column expression except the key, which needs
one shuffle to number identical rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.config import MAX_TEXT_CHARS, METADATA_KEYS, SOURCE_KEYS, STUDY_END, STUDY_START
from closebell.functions.metadata import bind, json_string, json_truthy, parse_metadata
from closebell.functions.text import blank_to_null, normalize_text
from closebell.functions.timestamps import date_range_micros, parse_utc_timestamp, utc_year
from closebell.sources.feed import FEED_COLUMNS

META = "_meta"
UNKNOWN = "unknown"

REASON_BAD_TIME = "bad_time"
REASON_OUT_OF_RANGE = "out_of_range"

# Groups of row hashes in which repeats are looked for, a power of two: at most so many numbers are broadcast.
REPEAT_SLOTS = 2**20


def with_metadata(df: DataFrame, json_col: str = "extra_fields") -> DataFrame:
    """Add the parsed metadata struct once, for every later expression to share."""
    return df.withColumn(META, parse_metadata(F.col(json_col)))


def _field(key: str) -> Column:
    return F.col(f"{META}.fields.`{key}`")


def metadata_columns() -> list[Column]:
    """The parsed metadata as flat columns: is_object, the string value of each
    key (null for non-strings), and whether date_trading is truthy."""
    cols = [
        F.col(f"{META}.is_object").alias("is_object"),
        json_string(_field("date_trading")).alias("date_trading"),
        json_truthy(_field("date_trading")).alias("date_trading_truthy"),
    ]
    cols += [json_string(_field(k)).alias(k) for k in METADATA_KEYS if k != "date_trading"]
    return cols


def event_time_utc(date_col: str = "date") -> Column:
    """A truthy date_trading is parsed alone (a non-string gives null, with no
    fallback); otherwise the feed's own date is parsed."""
    date = F.col(date_col)

    def resolve(trading: Column) -> Column:
        chosen = F.when(json_truthy(trading), json_string(trading)).otherwise(date)
        return bind(chosen, parse_utc_timestamp)

    return bind(_field("date_trading"), resolve)


def publisher_name(keys: tuple[str, ...]) -> Column:
    """First non-blank string among the metadata keys, trimmed, or null. Case and inner spacing are kept."""
    return F.coalesce(*[blank_to_null(json_string(_field(k))) for k in keys])


def source_name() -> Column:
    """The publisher, else the dataset, else 'unknown'."""
    return F.coalesce(publisher_name(SOURCE_KEYS + ("dataset",)), F.lit(UNKNOWN))


def subset_name() -> Column:
    """The trimmed, non-blank string dataset, else 'unknown'."""
    return F.coalesce(blank_to_null(json_string(_field("dataset"))), F.lit(UNKNOWN))


def in_range(ts: Column, start: str = STUDY_START, end: str = STUDY_END) -> Column:
    """start 00:00:00 <= ts <= end 23:59:59 UTC; 23:59:59.5 on the end date is out."""
    lo, hi = date_range_micros(start, end)
    return (ts >= lo) & (ts <= hi)


def tag_feed(feed: DataFrame, start: str = STUDY_START, end: str = STUDY_END) -> DataFrame:
    """Feed rows with their metadata, event time and the reason ingest would drop
    them (null when stored)."""
    tagged = with_metadata(feed).withColumn("event_time_utc", event_time_utc())

    def why(ts: Column) -> Column:
        return F.when(ts.isNull(), F.lit(REASON_BAD_TIME)).when(~in_range(ts, start, end), F.lit(REASON_OUT_OF_RANGE))

    return tagged.withColumn("reject_reason", bind(F.col("event_time_utc"), why))


def raw_columns(max_chars: int = MAX_TEXT_CHARS) -> dict[str, Column]:
    """news_raw columns of a tagged feed row by name, without the key."""
    columns = {
        "event_time_utc": F.col("event_time_utc"),
        "date_utc": F.col("date"),
        "text": normalize_text(F.col("text"), max_chars),
        "extra_fields": F.col("extra_fields"),
        "source": source_name(),
        "subset": subset_name(),
        "event_year": utc_year(F.col("event_time_utc")),
    }
    return {name: column.alias(name) for name, column in columns.items()}


def content_hash(cols: tuple[str, ...] = FEED_COLUMNS) -> Column:
    """SHA-256 of a row's delivered content; nulls and empty strings differ."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)


def split_repeats(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The feed rows that certainly occur once, and the others: all repeated ones and a few more.

    Only hashes are shuffled to find them, never texts.
    """
    hashed = feed.select(*FEED_COLUMNS, F.xxhash64(*FEED_COLUMNS).alias("_hash"))
    # never null, unlike a remainder: no null check for the optimizer to move into the joins that make the feed
    slot = F.col("_hash").bitwiseAND(REPEAT_SLOTS - 1).alias("_slot")
    repeated = F.broadcast(hashed.groupBy("_hash").count().filter("count > 1").select(slot).distinct())
    rows = hashed.select(*FEED_COLUMNS, slot)
    return rows.join(repeated, "_slot", "left_anti").drop("_slot"), rows.join(repeated, "_slot", "left_semi").drop("_slot")


def with_article_key(
    feed: DataFrame, key_col: str = "article_id", copies_per_task: int = 100_000, spread: bool = True
) -> DataFrame:
    """Give every feed row a stable, unique key: its content hash plus its occurrence
    number among identical rows, ``<sha256>-<k>``.

    Identical rows are counted (one shuffle, with counts combined before it) and
    then written out again as copies 1 to k, so the result depends on the rows
    alone, not on their order or partitioning, even if that changes while the job
    runs. A row with more than `copies_per_task` copies is dealt over many tasks.

    The shuffle also deals the rows of a feed in few row groups over all tasks. Without
    `spread`, for a feed that lies in many tasks already, rows that occur once stay where
    they are, which saves the disk that their texts take in a shuffle.
    """
    if not spread:
        single, feed = split_repeats(feed)
    counted = feed.groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    most = F.lit(copies_per_task).cast("long")
    few = counted.filter(F.col("_copies") <= most).withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies")))
    blocks = F.sequence(F.lit(0).cast("long"), F.expr(f"(_copies - 1) div {copies_per_task}"))
    many = (
        counted.filter(F.col("_copies") > most)
        .withColumn("_block", F.explode(blocks))
        .repartition("_block", *FEED_COLUMNS)
        .withColumn(
            "_copy",
            F.explode(F.sequence(F.col("_block") * most + 1, F.least(F.col("_copies"), (F.col("_block") + 1) * most))),
        )
        .drop("_block")
    )
    key = F.concat(content_hash(), F.lit("-"), F.col("_copy").cast("string"))
    keyed = few.unionByName(many).withColumn(key_col, key).drop("_copies", "_copy")
    return keyed if spread else keyed.unionByName(single.withColumn(key_col, F.concat(content_hash(), F.lit("-1"))))
