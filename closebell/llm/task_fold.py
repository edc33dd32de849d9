"""Folding a table of any size into one small state, such as a matrix."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.sources.workspace import ensure_checkpoint_dir

FAN_IN = 16
_STATE = pa.schema([("part", pa.int64()), ("state", pa.binary())])


def fold_tasks(
    rows: DataFrame, per_task: Callable[[Iterator[pa.RecordBatch]], Any], merge: Callable[[Iterable[Any]], Any]
) -> Any | None:
    """Reduce every partition of `rows` with `per_task`, then the states with `merge`, 16 at a time.

    Both functions run in tasks, and only the last state reaches the caller. A state must
    stay small whatever the number of rows. `per_task` returns None for a partition
    without anything to add; None comes back when all do.
    """

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = per_task(batches)
        if state is not None:
            part = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pydict({"part": [part], "state": [pickle.dumps(state)]}, _STATE)

    def join(states: pa.Table) -> pa.Table:
        ordered = states.sort_by("part")
        merged = merge(pickle.loads(s) for s in ordered["state"].to_pylist())
        return pa.Table.from_pydict({"part": [ordered["part"][0].as_py() // FAN_IN], "state": [pickle.dumps(merged)]}, _STATE)

    ensure_checkpoint_dir(rows.sparkSession)
    states = rows.mapInArrow(reduce, "part long, state binary").checkpoint()
    while states.count() > 1:
        states = states.groupBy(F.floor(F.col("part") / FAN_IN)).applyInArrow(join, "part long, state binary").checkpoint()
    last = states.first()
    return None if last is None else pickle.loads(last["state"])
