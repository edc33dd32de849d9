"""How later news changes features that were published before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.config import STUDY_END, STUDY_START
from closebell.operators.features import source_zscore


def restated_sessions(articles: DataFrame, start: str = STUDY_START, end: str = STUDY_END) -> DataFrame:
    """Compare each session's features without and with the articles marked ``is_late``.

    ``mean_before`` uses the other articles and their source statistics, ``mean_after`` all
    articles and theirs. ``mean_restated`` takes the other articles with the new statistics:
    what lies between it and the first is due to the statistics, and the rest to added
    articles. Without articles a count is 0 and a mean null.
    """
    early = ~F.col("is_late")
    # a late article has no score in the first build, and so doesn't touch its statistics
    first = articles.withColumn("_early_score", F.when(early, F.col("sentiment_score")))
    both = source_zscore(source_zscore(first, score_col="_early_score", out_col="_z_before"), out_col="_z_after")
    compared = both.groupBy("session").agg(
        F.count_if(early).alias("count_before"),
        F.count(F.lit(1)).alias("count_after"),
        F.avg(F.when(early, F.col("_z_before"))).alias("mean_before"),
        F.avg(F.when(early, F.col("_z_after"))).alias("mean_restated"),
        F.avg("_z_after").alias("mean_after"),
    )
    return compared.filter(F.col("session").between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).orderBy("session")
