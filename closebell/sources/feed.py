"""The raw news feed: three string columns read with a declared schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType(
    [
        T.StructField("date", T.StringType(), True),
        T.StructField("text", T.StringType(), True),
        T.StructField("extra_fields", T.StringType(), True),
    ]
)
FEED_COLUMNS = tuple(FEED_SCHEMA.fieldNames())


def read_feed(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read one or more Parquet paths or globs as one feed.

    The schema is declared, never inferred, and nothing is parsed or dropped:
    several folders give their UNION ALL, repeats included.
    """
    if isinstance(paths, str):
        paths = [paths]
    return spark.read.schema(FEED_SCHEMA).parquet(*paths)


def conform_feed(df: DataFrame) -> DataFrame:
    """Project any frame with the feed columns onto the declared feed schema."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA.fields])


def feed_row_count(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row, ``row_count``: every feed row, or null when the feed is empty or
    cannot be read (an unknown total, not zero)."""
    schema = "row_count bigint"
    try:
        n = read_feed(spark, paths).count()
    except Exception:
        n = None
    return spark.createDataFrame([(n if n else None,)], schema)
