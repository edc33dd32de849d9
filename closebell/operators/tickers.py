"""Sentiment per ticker symbol that articles mention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.config import STUDY_END, STUDY_START
from closebell.operators.features import session_statistics

# One to five letters after a dollar sign, with no word or dollar sign around them.
MENTION = r"(?<![\p{L}\p{N}_$])\$([A-Za-z]{1,5})(?![\p{L}\p{N}_])"


def mentioned_tickers(text: Column) -> Column:
    """The distinct tickers of a text, in upper case."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(MENTION), F.lit(1))
    return F.array_distinct(F.transform(found, F.upper))


def ticker_features(
    articles: DataFrame, z_col: str = "sent_z", start: str = STUDY_START, end: str = STUDY_END
) -> DataFrame:
    """Per session and ticker, statistics of the z-scores of the articles whose ``tickers`` hold it."""
    lo, hi = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    each = articles.filter(F.col("session").between(lo, hi)).select("session", F.explode("tickers").alias("ticker"), z_col)
    return each.groupBy("session", "ticker").agg(*session_statistics(z_col))
