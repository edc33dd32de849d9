"""Running totals over a whole ordered table, without one task that sees it all."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.sources.workspace import ensure_checkpoint_dir


def with_running_total(
    rows: DataFrame, order_by: list[str], value: str, name: str, within: list[str] | None = None
) -> DataFrame:
    """Add `name`: the sum of `value` over the rows before, in the order of `order_by`.

    With `within`, each of these (few) groups has a total of its own. The rows
    are stored, range-partitioned and stored in order; each range is summed by itself, and
    the totals of earlier ranges, one row per range and group, are added.
    Rows that tie in `order_by` follow each other in any order. Null values
    count as zero.
    """
    within = within or []
    ensure_checkpoint_dir(rows.sparkSession)
    ranged = (
        rows.checkpoint()  # choosing the ranges reads the rows once more
        .repartitionByRange(*within, *order_by)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_value", F.coalesce(F.col(value).cast("long"), F.lit(0)))
        .checkpoint()
    )
    sums = ranged.groupBy("_range", *within).agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy(*within).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("_range", *within, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    before = Window.partitionBy("_range", *within).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("_before", F.coalesce(F.sum("_value").over(before), F.lit(0)))
        .join(starts, ["_range", *within])
        .withColumn(name, F.col("_start") + F.col("_before"))
        .select(*rows.columns, name)
    )
