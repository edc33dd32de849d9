"""Merging a later delivery of the feed into the archive of earlier ones.

An article's link (its address, or its forum post's id) names it across deliveries,
so a delivered row with a known link but other content is a correction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions.metadata import bind, json_string, parse_metadata
from closebell.operators.clean import content_hash
from closebell.sources.feed import FEED_COLUMNS
from closebell.sources.workspace import ensure_checkpoint_dir

# Metadata keys that can hold the link, tried in this order.
LINK_KEYS = ("url", "web_url", "post_id")

KEPT, CORRECTED, NEW = "kept", "corrected", "new"


def article_link(extra_fields: Column) -> Column:
    """The first non-empty string among the link keys, or null."""

    def first(parsed: Column) -> Column:
        fields = parsed.getField("fields")
        return F.coalesce(*[F.nullif(json_string(fields.getField(key)), F.lit("")) for key in LINK_KEYS])

    return bind(parse_metadata(extra_fields, LINK_KEYS), first)


def merge_delivery(archive: DataFrame, delivery: DataFrame) -> DataFrame:
    """The archive after a delivery: its feed columns and each row's ``status``.

    A delivered row that equals an archived one changes nothing. Of the others with one
    link, the version with the greatest text counts (then extra_fields, then date; null is
    lowest). It replaces the content of every archived row with that link (``corrected``) or,
    without any, is added as often as it was delivered (``new``). Rows without a link are
    added as well. All other archived rows are ``kept``.

    Only hashes and links of the archive are compared with the delivery, which is stored
    first; a small one is broadcast, so that the archive's texts are not shuffled.
    """
    ensure_checkpoint_dir(archive.sparkSession)
    # rows without a link get a key that matches nothing, and so don't meet in one task
    alone = F.concat(F.lit("\0"), content_hash())
    old = archive.select(*FEED_COLUMNS, F.coalesce(article_link(F.col("extra_fields")), alone).alias("_link"))
    arrived = delivery.select(
        *FEED_COLUMNS, content_hash().alias("_hash"), article_link(F.col("extra_fields")).alias("_link")
    ).checkpoint()
    resent = archive.select(content_hash().alias("_hash")).join(arrived.select("_hash").distinct(), "_hash", "left_semi").distinct()
    changed = arrived.join(resent, "_hash", "left_anti").drop("_hash").checkpoint()

    version = F.struct("text", "extra_fields", "date", "_copies")
    winners = (
        changed.filter(F.col("_link").isNotNull())
        .groupBy("_link", *FEED_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .groupBy("_link")
        .agg(F.max(version).alias("_version"))
        .checkpoint()
    )
    known = old.select("_link").join(winners.select("_link"), "_link", "left_semi").distinct()
    added = winners.join(known, "_link", "left_anti").select(
        *[F.col(f"_version.{c}").alias(c) for c in FEED_COLUMNS],
        F.explode(F.sequence(F.lit(1).cast("long"), "_version._copies")).alias("_copy"),
    )
    corrected = F.col("_version").isNotNull()
    stayed = old.join(winners, "_link", "left").select(
        *[F.when(corrected, F.col(f"_version.{c}")).otherwise(F.col(c)).alias(c) for c in FEED_COLUMNS],
        F.when(corrected, F.lit(CORRECTED)).otherwise(F.lit(KEPT)).alias("status"),
    )
    new = added.drop("_copy").unionByName(changed.filter(F.col("_link").isNull()).select(*FEED_COLUMNS))
    return stayed.unionByName(new.withColumn("status", F.lit(NEW)))
