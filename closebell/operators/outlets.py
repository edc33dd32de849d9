"""Outlets that appear under several spellings, and one name for each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.text import WHITESPACE_CLASS
from closebell.sources.workspace import ensure_checkpoint_dir


def outlet_register(articles: DataFrame) -> DataFrame:
    """Per source of `articles`: its outlet and its number of articles.

    Sources that differ only in case and white space are one outlet, named by the spelling with
    the most articles (among equals, the first by code points). Accents and punctuation tell outlets apart.
    """
    spelled_alike = F.regexp_replace(F.lower("source"), f"{WHITESPACE_CLASS}+", " ")
    ensure_checkpoint_dir(articles.sparkSession)
    # stored, since it is read twice and the articles should be read once
    sources = articles.groupBy("source").agg(F.count(F.lit(1)).alias("news_count")).withColumn("_key", spelled_alike).checkpoint()
    most_used = F.min(F.struct((-F.col("news_count")).alias("_less"), F.col("source").alias("outlet")))
    outlets = sources.groupBy("_key").agg(most_used.getField("outlet").alias("outlet"))
    return sources.join(outlets, "_key").select("source", "outlet", "news_count")


def with_outlets(scored: DataFrame, register: DataFrame) -> DataFrame:
    """`scored` with each source replaced by its outlet; a source that the register lacks stays."""
    names = register.select("source", F.col("outlet").alias("_outlet"))
    return scored.join(names, "source", "left").withColumn("source", F.coalesce("_outlet", "source")).drop("_outlet")
