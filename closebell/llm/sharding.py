"""Sharding rows into near-equal sizes while groups stay together.

Longest processing time first: groups, the largest first, go to the least loaded
shard, found through a heap. No task sees all groups: each partition of them
fills many bundles that way, and the bundles, whose number is bounded, are then
dealt to the shards in the same manner.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.llm.running_totals import with_running_total
from closebell.sources.workspace import ensure_checkpoint_dir

# Most bundles that reach the driver.
MAX_BUNDLES = 65_536


def least_loaded(sizes: Iterable[int], places: int) -> Iterator[int]:
    """For sizes in falling order: the place with the least load so far (ties: the lowest)."""
    heap = [(0, place) for place in range(places)]
    for size in sizes:
        load, place = heap[0]
        heapq.heapreplace(heap, (load + size, place))
        yield place


def assign_shards(rows: DataFrame, group: str, size: str, shards: int, order_by: list[str]) -> DataFrame:
    """Add `shard` (0 to shards - 1) and `slot` (from 0 within the shard, by `order_by`).

    Rows with the same `group` share a shard; null is one group. A null `size`
    counts as zero. Shards differ by about one bundle, unless one group alone is
    larger than an equal share. Columns named shard or slot are replaced.
    """
    rows = rows.drop("shard", "slot")
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_BUNDLES // shards)
    bundles = MAX_BUNDLES // parts

    def bundle(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        heap = [(0, place) for place in range(bundles)]
        for frame in frames:
            places = []
            for n in frame["_size"].tolist():
                load, place = heap[0]
                heapq.heapreplace(heap, (load + n, place))
                places.append(place)
            yield frame.assign(_bundle=places)

    groups = rows.groupBy(F.col(group).alias("_group")).agg(F.coalesce(F.sum(size), F.lit(0)).cast("long").alias("_size"))
    kind = rows.schema[group].dataType.simpleString()
    bundled = (
        groups.repartition(parts, "_group")
        .withColumn("_part", F.spark_partition_id())
        .sortWithinPartitions(F.desc("_size"), "_group")
        .mapInPandas(bundle, f"_group {kind}, _size long, _part int, _bundle int")
        .checkpoint()
    )
    loads = bundled.groupBy("_part", "_bundle").agg(F.sum("_size").alias("_size")).collect()
    loads.sort(key=lambda r: (-r["_size"], r["_part"], r["_bundle"]))
    dealt = [
        (r["_part"], r["_bundle"], shard)
        for r, shard in zip(loads, least_loaded((r["_size"] for r in loads), shards), strict=True)
    ]
    places = spark.createDataFrame(dealt, "_part int, _bundle int, shard int")
    shard_of = bundled.join(F.broadcast(places), ["_part", "_bundle"]).select("_group", "shard")
    placed = rows.join(shard_of, F.col(group).eqNullSafe(F.col("_group"))).drop("_group").withColumn("_one", F.lit(1))
    return with_running_total(placed, order_by, "_one", "slot", within=["shard"]).drop("_one")
