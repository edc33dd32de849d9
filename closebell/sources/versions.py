"""Tables whose whole content can be replaced without a moment in which they can't be read.

A table is a folder of version folders, each an ordinary Parquet dataset. Small
files under ``_versions`` say which one is in force: the highest number counts.
Such a file is written in full under another name and then renamed, so a run that
stops at any point leaves either the old version in force or the new one. Old
versions stay until someone deletes them, so a reader that began before a
switch can finish.

A version can carry notes, such as which deliveries it holds; they take effect
together with its rows.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Version:
    number: int
    folder: str
    notes: dict[str, Any] = field(default_factory=dict)


def _file_system(spark: SparkSession, path: str):
    """Hadoop's path class and the file system that holds `path`."""
    to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return to_path, to_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def current_version(spark: SparkSession, path: str) -> Version | None:
    """The version of the table at `path` that is in force; None for a table without rows yet."""
    to_path, fs = _file_system(spark, path)
    log = to_path(f"{path}/_versions")
    if not fs.exists(log):
        return None
    names = [status.getPath().getName() for status in fs.listStatus(log)]
    committed = sorted(name for name in names if not name.startswith((".", "_")))
    if not committed:
        return None
    stream = fs.open(to_path(f"{path}/_versions/{committed[-1]}"))
    try:
        entry = json.loads(bytes(stream.readAllBytes()).decode())
    finally:
        stream.close()
    return Version(int(committed[-1].split("-")[0]), f"{path}/{entry['folder']}", entry["notes"])


def new_folder(path: str) -> str:
    """Where to write the rows of a version that is not in force yet."""
    return f"{path}/rows-{uuid.uuid4().hex[:12]}"


def put_in_force(spark: SparkSession, path: str, folder: str, notes: dict[str, Any] | None = None) -> None:
    """Switch the table at `path` to the rows in `folder`, which must lie inside it and be complete."""
    if not folder.startswith(f"{path}/"):
        raise ValueError(f"{folder} is not inside {path}")
    before = current_version(spark, path)
    number = before.number + 1 if before else 1
    name = f"{number:08d}-{uuid.uuid4().hex[:12]}"
    to_path, fs = _file_system(spark, path)
    draft = to_path(f"{path}/_versions/_{name}")
    stream = fs.create(draft)
    stream.write(json.dumps({"folder": folder[len(path) + 1 :], "notes": notes or {}}).encode())
    stream.close()
    if not fs.rename(draft, to_path(f"{path}/_versions/{name}")):
        raise OSError(f"{path} still has its old rows; the new ones are in {folder}")
