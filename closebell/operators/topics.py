"""What each session's news was about, by the words that set it apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.config import SESSION_TOPICS, STUDY_END, STUDY_START
from closebell.operators.joins import stored_join


def text_terms(text: Column) -> Column:
    """The different runs of three or more letters in the lower-cased text; none for null."""
    return F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"(\p{L}{3,})"), F.lit(1)))


def session_topics(
    articles: DataFrame,
    z_col: str = "sent_z",
    topics: int = SESSION_TOPICS,
    start: str = STUDY_START,
    end: str = STUDY_END,
) -> DataFrame:
    """The terms of greatest weight per session in range, with the mean z-score of their articles.

    `articles` has ``session``, ``terms`` and the z-score. A term weighs its articles in the session
    times the logarithm of how rare it is among all articles, of any session. Equal weights go by code points.

    Articles are counted per session and term before anything is shuffled, so a term in every
    article gives no more than one row per session.
    """
    counted = (
        articles.select("session", z_col, F.explode("terms").alias("term"))
        .groupBy("session", "term")
        .agg(F.count(F.lit(1)).alias("news_count"), F.avg(z_col).alias("sent_mean"))
        .checkpoint()
    )
    everywhere = counted.groupBy("term").agg(F.sum("news_count").alias("_in_all"))
    in_range = counted.filter(F.col("session").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
    weight = F.round(F.col("news_count") * F.ln(F.lit(articles.count()) / F.col("_in_all")), 6)
    heaviest = Window.partitionBy("session").orderBy(F.desc("weight"), "term")
    return (
        stored_join(in_range, everywhere, ["term"])
        .withColumn("weight", weight)
        .withColumn("rank", F.row_number().over(heaviest))
        .filter(F.col("rank") <= topics)
        .select("session", "rank", "term", "news_count", "weight", "sent_mean")
        .orderBy("session", "rank")
    )
