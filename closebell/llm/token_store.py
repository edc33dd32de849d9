"""Token ids in ORC files, for readers that fetch documents by id or by stripe.

ORC keeps the ids with integer run-length encoding, and an index of every
10,000 rows plus Bloom filters on the document id, so that a reader can skip
stripes and row groups. Files and the rows in them ascend by document id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.llm.texts import small_batches
from closebell.llm.token_ids import text_encoder

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.row.index.stride": "10000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}
# Encoding takes most of the time here, and nothing else in the task needs memory: about 200 MB.
CACHED_WORDS = 1_000_000


def write_token_ids(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode `docs` (doc_id, text), append `end_id` to each and write them to the new folder `path`.

    A null or empty text holds `end_id` alone. Documents without id come first;
    repeated documents are all kept.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer_file, CACHED_WORDS), int(end_id).to_bytes(4, "little")
        for batch in small_batches(batches, "text"):
            ids = [x + end for x in encoder.encode(batch["text"].to_pylist())]
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], lists], ["doc_id", "ids"])

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id")
    (
        ordered.sortWithinPartitions("doc_id")
        .mapInArrow(encode, "doc_id long, ids array<int>")
        .write.options(**ORC_OPTIONS)
        .orc(path)
    )


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: doc_id and ids (array of int). Filters on doc_id skip stripes."""
    return spark.read.schema("doc_id long, ids array<int>").orc(path)


def ids_digest(stored: DataFrame) -> DataFrame:
    """Per stored document: doc_id, n_tokens and the CRC-32 of its ids as little-endian 32-bit integers."""
    return stored.select("doc_id", "ids").mapInArrow(_digest, "doc_id long, n_tokens long, ids_crc32 long")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import zlib

    for batch in batches:
        lists = batch["ids"]
        ends = lists.offsets.to_numpy()
        flat = lists.values.to_numpy().astype("<u4", copy=False)
        crc = [zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(np.diff(ends).astype(np.int64)), pa.array(crc, pa.int64())],
            ["doc_id", "n_tokens", "ids_crc32"],
        )
