"""Packing documents into training sequences of a fixed length.

Bounded-space online best fit: pieces arrive in blocks, and each goes to the
open sequence that it fills best. The open sequences are found through a bitset
with one bit per amount of free space. There is a fixed number of them; when one
more would be opened, the fullest closes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.llm.texts import small_batches
from closebell.llm.token_ids import text_encoder

PIECES = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """Encode `docs` (doc_id, text) and cut what is longer than `capacity` tokens.

    Each document's ids end with `end_id`, so a null or empty text has one token.
    A document of more than `capacity` tokens becomes pieces of `capacity`, the
    first of which may be shorter. Returns doc_id, piece (from 0), start (tokens
    of the document before it), length and ids (little-endian unsigned 32 bits).
    """
    end = int(end_id).to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        for batch in small_batches(batches, "text"):
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist()), strict=True):
                ids += end
                total = len(ids) // 4
                starts = [0, *range((total - 1) % capacity + 1, total, capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], total], strict=True)):
                    rows.append((doc_id, piece, a, b - a, ids[4 * a : 4 * b]))
            names = ["doc_id", "piece", "start", "length", "ids"]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, open_sequences: int = 16_384, block_rows: int = 32_768
) -> DataFrame:
    """Add `sequence_id` and `offset` to each row of `pieces`, which has a `length` column.

    Rows are dealt to tasks by a hash of all their columns, in the order of that
    hash, so that every task sees the same mix of lengths and a repeated task
    gives the same result. A task holds one block of rows and the free space of
    its open sequences. Within a sequence the offsets leave no gap. A length over
    `capacity` is an error; a null length counts as zero. Columns with the names of
    the added ones are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    order = F.xxhash64(*[F.col(c) for c in pieces.columns])
    dealt = pieces.withColumn("_order", order).repartition("_order").sortWithinPartitions("_order").drop("_order")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.mapInArrow(_packer(capacity, open_sequences, block_rows), f"{schema}, sequence_id long, offset long")


def _packer(capacity: int, open_sequences: int, block_rows: int) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << 36
        room_bits, opened, made = 0, 0, 0
        by_room: dict[int, list[int]] = defaultdict(list)
        for block in _blocks(batches, block_rows):
            lengths = np.array([n or 0 for n in block["length"].to_pylist()], np.int64)
            if len(lengths) and lengths.max() > capacity:
                raise ValueError(f"a piece has {lengths.max()} tokens; a sequence holds {capacity}")
            sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
            for row in np.argsort(-lengths, kind="stable").tolist():
                length = int(lengths[row])
                fits = room_bits >> length
                if fits:
                    room = length + (fits & -fits).bit_length() - 1
                    number = by_room[room].pop()
                else:
                    if opened == open_sequences:
                        fullest = (room_bits & -room_bits).bit_length() - 1
                        by_room[fullest].pop()
                        room_bits ^= (not by_room[fullest]) << fullest
                        opened -= 1
                    room, number = capacity, made
                    made, opened = made + 1, opened + 1
                if room_bits >> room & 1 and not by_room[room]:
                    room_bits ^= 1 << room
                sequence[row], offset[row] = first_id + number, capacity - room
                if room > length:
                    by_room[room - length].append(number)
                    room_bits |= 1 << (room - length)
                else:
                    opened -= 1
            yield from block.append_column("sequence_id", pa.array(sequence)).append_column(
                "offset", pa.array(offset)
            ).to_batches()

    return pack


def _blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def packed_sequences(placed: DataFrame) -> DataFrame:
    """Join the `ids` of packed pieces into one row per sequence: sequence_id and ids (binary)."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(pieces, F.lit(b""), lambda done, piece: F.concat(done, piece["ids"]))
    return placed.groupBy("sequence_id").agg(joined.alias("ids"))
