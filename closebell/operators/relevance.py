"""The relevance filter: which stored rows are worth scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.config import FILTERED_SUBSETS, MARKET_KEYWORDS
from closebell.functions.keywords import contains_keyword


def is_relevant(
    subset: Column,
    text: Column,
    keywords: tuple[str, ...] = MARKET_KEYWORDS,
    filtered_subsets: tuple[str, ...] = FILTERED_SUBSETS,
) -> Column:
    """Rows of any other subset are kept; rows of a filtered subset (exact
    name) need a keyword in their lower-cased text."""
    outside = F.coalesce(~subset.isin(*filtered_subsets), F.lit(True))
    # only the texts that decide something are searched
    return outside | contains_keyword(F.when(~outside, text), keywords)


def relevant_rows(
    raw: DataFrame,
    keywords: tuple[str, ...] = MARKET_KEYWORDS,
    filtered_subsets: tuple[str, ...] = FILTERED_SUBSETS,
) -> DataFrame:
    return raw.filter(is_relevant(F.col("subset"), F.col("text"), keywords, filtered_subsets))
