"""Removal of passages that occurred before, in any document.

A window is a number of consecutive words. All windows that hold the same words also
hold the same anchor: the short run of words with the smallest hash. So every text is
cut into segments, the neighbouring windows around one place of an anchor, and the segments of each
anchor are compared with each other alone:

* Of segments with equal words, all but the first are repeated as a whole.
* The different segments of an anchor are its reference shard. In their order, each one is
  streamed through a suffix automaton of those before it; where a match is as long as a
  window, the window is repeated.

Shards are dealt by a shuffle and not broadcast, since together they grow with the corpus.
An anchor can be so common that its segments don't fit one task. Then its windows
are dealt by all their words, so that only equal ones meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.llm.range_hash import mixed, range_hashes
from closebell.llm.running_totals import with_running_total
from closebell.llm.suffix_automaton import SuffixAutomaton
from closebell.llm.texts import small_batches
from closebell.sources.workspace import fresh_workspace

ANCHOR_WORDS = 5
# Words that are worked on at once; cutting a text there changes no result.
BLOCK_WORDS = 1 << 18
BLOCK_BYTES = 1 << 20
# An anchor with more segments is common: it has no shard of its own.
SHARD_SEGMENTS = 4_000
# Anchors with this share of all segments are known to every task before the shuffle.
COMMON_SHARE = 1 / 2000

SEGMENT = "anchor long, content long, key long, start int, windows int, known boolean"
SPAN = "key long, start int, windows int"
SPAN_COLUMNS = ["key", "start", "windows"]

_WHITE = np.zeros(256, bool)
_WHITE[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = True
_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in a column of texts, and the number of words before each text and in all."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    if offsets[0] == offsets[-1]:
        return np.empty(0, np.uint64), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    bounds = offsets - offsets[0]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~_WHITE[data]
    fresh = np.zeros(len(data) + 1, bool)  # nothing goes on from one text into the next
    fresh[bounds] = True
    before = np.append(False, inside[:-1])
    starts = np.flatnonzero(inside & (~before | fresh))
    ends = np.flatnonzero(before & (~inside | fresh))
    hashes = []
    at = 0
    while at < len(starts):
        end = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK_BYTES)))
        block = _BYTE_VALUES[data[starts[at] : ends[end - 1]]]
        hashes.append(range_hashes(block, starts[at:end] - starts[at], ends[at:end] - starts[at]))
        at = end
    return np.concatenate(hashes) if hashes else np.empty(0, np.uint64), np.searchsorted(starts, bounds)


def _first_least(values: np.ndarray, span: int) -> np.ndarray:
    """Where the smallest of each value and the span - 1 after it is first, in a few steps that double."""
    places, done = np.arange(len(values)), 1
    while done < span:
        step = min(done, span - done)
        later = values[step:] < values[:-step]
        values = np.where(later, values[step:], values[:-step])
        places = np.where(later, places[step:], places[:-step])
        done += step
    return places


def _segments(texts: pa.Array, keys: np.ndarray, window: int, common: np.ndarray) -> Iterator[dict[str, np.ndarray]]:
    words, firsts = _words(texts)
    text_of = np.repeat(np.arange(len(texts)), np.diff(firsts))
    grams = min(ANCHOR_WORDS, window)
    for low in range(0, len(words) - window + 1, BLOCK_WORDS):
        block = words[low : low + BLOCK_WORDS + window - 1]
        owner = text_of[low : low + len(block)]
        places = np.arange(len(block) - window + 1)
        hashes = range_hashes(block, np.arange(len(block) - grams + 1), np.arange(grams, len(block) + 1))
        origins = _first_least(hashes, window - grams + 1)
        whole = np.flatnonzero(owner[: len(places)] == owner[window - 1 :])  # windows within one text
        places, owner, origins = places[whole], owner[whole], origins[whole]
        anchors = hashes[origins]
        if not len(places):
            continue
        shared = np.isin(anchors, common)
        anchors[shared] = range_hashes(block, places[shared], places[shared] + window, seed=1)
        # windows around one place of an anchor are all different
        begins = np.append(True, origins[1:] != origins[:-1]) | shared
        at = np.flatnonzero(begins)
        windows = np.diff(np.append(at, len(places)))
        yield {
            "anchor": anchors[at],
            "content": range_hashes(block, places[at], places[at] + windows + window - 1, seed=2),
            "key": keys[owner[at]],
            "start": places[at] + low - firsts[owner[at]],
            "windows": windows,
        }


def segments(docs: DataFrame, window: int, common: list[int]) -> DataFrame:
    """Cut all texts of `docs` (key, text) into segments.

    Repeats within a batch of texts are `known` already. They get an anchor of their own, so
    that copies of a popular text don't all meet in one task.
    """
    skipped = np.array(common, np.int64).view(np.uint64)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", BLOCK_BYTES):
            for found in _segments(batch["text"], batch["key"].to_numpy(), window, skipped):
                order = np.lexsort([found[name] for name in ("start", "key", "content", "anchor")])
                anchor, content = found["anchor"][order], found["content"][order]
                again = (anchor[1:] == anchor[:-1]) & (content[1:] == content[:-1])
                known = np.zeros(len(order), bool)
                known[order[1:][again]] = True
                place = found["key"].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + found["start"].astype(np.uint64)
                found["anchor"] = np.where(known, mixed(place), found["anchor"])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(found["anchor"].view(np.int64)),
                        pa.array(found["content"].view(np.int64)),
                        pa.array(found["key"]),
                        pa.array(found["start"].astype(np.int32)),
                        pa.array(found["windows"].astype(np.int32)),
                        pa.array(known),
                    ],
                    ["anchor", "content", "key", "start", "windows", "known"],
                )

    return docs.mapInArrow(cut, SEGMENT)


def common_anchors(found: DataFrame, least: int) -> list[int]:
    """Anchors that hold more than `COMMON_SHARE` of all segments, and `least` or more: 2,000 at most.

    Every task reports the anchors that are common in it, so no full count is shuffled. An
    anchor that is common over all is common in some task, and others can't report enough.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b["anchor"].to_numpy() for b in batches]
        if parts:
            anchors, times = np.unique(np.concatenate(parts), return_counts=True)
            often = times * 2 > max(times.sum() * COMMON_SHARE, 2)
            named = pa.array([None, *anchors[often].tolist()], pa.int64())
            yield pa.RecordBatch.from_arrays([named, pa.array([times.sum(), *times[often]], pa.int64())], ["anchor", "times"])

    counts = found.filter("not known").select("anchor").mapInArrow(count, "anchor long, times long").groupBy("anchor").agg(
        F.sum("times").alias("times")
    ).checkpoint()
    total = counts.filter("anchor is null").first()
    if total is None:
        return []
    least = max(least, total["times"] * COMMON_SHARE / 2)
    return [r["anchor"] for r in counts.filter(F.col("anchor").isNotNull() & (F.col("times") >= least)).collect()]


def _compared(found: DataFrame, shard_segments: int) -> DataFrame:
    """The segments that matter: those `repeated` as a whole, and the first of each kind where an anchor has several.

    An anchor with more than `shard_segments` segments is `common`.
    """
    anchor = Window.partitionBy("anchor", "known")
    equal = Window.partitionBy("anchor", "known", "content").orderBy("key", "start")
    return (
        found.withColumn("common", F.count("key").over(anchor) > shard_segments)
        .withColumn("differ", F.min("content").over(anchor) != F.max("content").over(anchor))
        .withColumn("repeated", F.col("known") | (F.row_number().over(equal) > 1))
        .filter("repeated or differ")
        .select("key", "start", "windows", "anchor", "common", "repeated")
    )


def _shard_texts(docs: DataFrame, compared: DataFrame, window: int) -> DataFrame:
    """The words of the segments in `compared` that aren't repeated as a whole.

    Those of a common anchor come window by window, with two hashes of all the words instead.
    """
    places = F.collect_list(F.struct("start", "windows", "anchor", "common"))
    wanted = compared.filter("not repeated").groupBy("key").agg(places.alias("wanted"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in small_batches(batches, "text", BLOCK_BYTES):
            rows = []
            for key, text, places in zip(*(batch[c].to_pylist() for c in ("key", "text", "wanted")), strict=True):
                words = text.encode().split() if places else []
                for place in places or ():
                    start, windows = place["start"], place["windows"]
                    if not place["common"]:
                        rows.append((place["anchor"], None, key, start, windows, b" ".join(words[start : start + windows + window - 1])))
                        continue
                    for first in range(start, start + windows):
                        digest = xxhash.xxh3_128_digest(b" ".join(words[first : first + window]))
                        halves = (int.from_bytes(half, "little", signed=True) for half in (digest[:8], digest[8:]))
                        rows.append((*halves, key, first, 1, None))
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                ["anchor", "content", "key", "start", "windows", "words"],
            )

    schema = "anchor long, content long, key long, start int, windows int, words binary"
    # all columns and rows of `docs` go in, so that one shuffle of them serves the last step too
    return docs.join(wanted, "key", "left").mapInArrow(fetch, schema)


def _matched(texts: DataFrame, window: int) -> DataFrame:
    """Windows of the segments in `texts` that an earlier segment of the same anchor contains."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(b[c].to_pylist() for c in ("anchor", "key", "start", "words")), strict=True))
        spans = []
        for _, shard in groupby(rows, key=lambda row: row[0]):
            automaton = SuffixAutomaton()
            for _, key, start, text in shard:
                words = text.split()
                ends = [i for i, length in enumerate(automaton.match(words), 1) if length >= window]
                for end in ends:
                    first = start + end - window
                    if spans and spans[-1][0] == key and sum(spans[-1][1:]) == first:
                        spans[-1][2] += 1
                    else:
                        spans.append([key, first, 1])
                if len(ends) <= len(words) - window:  # else nothing in it is new
                    automaton.add(words)
            if len(spans) > 10_000:
                yield _span_batch(spans)
                spans = []
        yield _span_batch(spans)

    ordered = texts.select("anchor", "key", "start", "words").repartition("anchor").sortWithinPartitions("anchor", "key", "start")
    return ordered.mapInArrow(match, SPAN)


def _span_batch(spans: list[list[int]]) -> pa.RecordBatch:
    columns = zip(*spans, strict=True) if spans else [[]] * 3
    types = [pa.int64(), pa.int32(), pa.int32()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["key", "start", "windows"]
    )


def _keyed(docs: DataFrame) -> DataFrame:
    """`docs` with a unique `key` in the order of the ids: the ids themselves if they are unique."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    if rows.groupBy("doc_id").count().filter("count > 1 or doc_id is null").isEmpty():
        return rows.select(F.coalesce("doc_id", F.lit(0).cast("long")).alias("key"), "doc_id", "text")
    ordered = rows.withColumns({"last": F.col("doc_id").isNull(), "one": F.lit(1)})
    numbered = with_running_total(ordered, ["last", "doc_id", "text"], "one", "key")
    return numbered.select(F.coalesce("key", F.lit(0).cast("long")).alias("key"), "doc_id", "text").checkpoint()


def remove_repeated_passages(docs: DataFrame, window: int = 20, shard_segments: int = SHARD_SEGMENTS) -> DataFrame:
    """Remove every word of `docs` (doc_id, text) that lies in a window whose words also start earlier.

    Earlier means in a row with a smaller id, or before it in the same text. Windows are judged on
    the input, not on what is left. Words are what ASCII white space separates. Returns doc_id,
    n_words, n_removed and `text`, the kept words joined by blanks. A null text has none.
    Rows that share an id are taken in the order of their texts; rows without id come last.
    """
    spark, keyed = docs.sparkSession, _keyed(docs)
    texts_only = keyed.select("key", "text")
    common = common_anchors(segments(texts_only, window, []), shard_segments)
    path = fresh_workspace(spark, "repeated-passages")
    _compared(segments(texts_only, window, common), shard_segments).write.parquet(path)
    compared = spark.read.parquet(path)
    texts = _shard_texts(keyed, compared, window)
    repeated = compared.filter("repeated").select(SPAN_COLUMNS).unionByName(_matched(texts.filter("words is not null"), window))
    if not compared.filter("common and not repeated").isEmpty():
        single = texts.filter("words is null").withColumn("known", F.lit(False))
        repeated = repeated.unionByName(_compared(single, shard_segments).filter("repeated").select(SPAN_COLUMNS))
    spans = repeated.groupBy("key").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", BLOCK_BYTES):
            counts, removed, kept = [], [], []
            for text, places in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
                words = text.encode().split()
                counts.append(len(words))
                if places:
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, [p["start"] for p in places], 1)
                    np.add.at(change, [p["start"] + p["windows"] + window - 1 for p in places], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words).decode())
            numbers = [pa.array(n, pa.int64()) for n in (counts, removed)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *numbers, pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "text"]
            )

    return keyed.join(spans, "key", "left").mapInArrow(remove, "doc_id long, n_words long, n_removed long, text string")
