"""Near-duplicate documents by SimHash and a generalised pigeonhole search.

Two 64-bit fingerprints are linked when at most `max_distance` bits differ. The
bits are split into parts, correlated bits together. With m parts and thresholds
that sum to max_distance - m + 1, any linked pair is within its threshold on at
least one part. The thresholds are unequal: dynamic programming picks those with
the fewest expected probes and candidates, measured on the fingerprints. Each
fingerprint then probes, per part, all values within the threshold; an equi-join
finds the candidates, and the full distance decides.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebell.llm.components import connected_components
from closebell.llm.texts import slices, small_batches
from closebell.sources.workspace import ensure_checkpoint_dir

BITS = 64
HASH_SEED = 42
# Fingerprints that are compared with all others to estimate candidate counts.
REFERENCES = 128
# What a probe (a row that is shuffled) costs, in comparisons of two fingerprints.
PROBE_COST = 10

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_PLACE = 256 * np.arange(8)


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The SimHash of a text as an unsigned 64-bit integer.

    A-Z are lower-cased, and words are what ASCII white space separates. Shingles
    (repeats included) are hashed with XXH64; a bit is set if it is set in more
    than half of the hashes. With fewer words than a shingle has, all of them
    form one; without words the fingerprint is zero.
    """
    import xxhash

    counts, total, last = np.zeros((8, 256), np.int64), 0, []
    digest = xxhash.xxh64_intdigest
    for part in slices(text or ""):
        words = last + part.encode("utf-8", "surrogatepass").lower().split()
        if len(words) < shingle_words:
            last = words
            continue
        last = words[len(words) - shingle_words + 1 :]
        ends = np.cumsum([len(w) + 1 for w in words])
        starts = [0, *ends[: len(words) - shingle_words].tolist()]
        joined = b" ".join(words)
        stops = (ends[shingle_words - 1 :] - 1).tolist()
        hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts, stops, strict=True)), "<u8", len(stops))
        counts += np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_PLACE).ravel(), minlength=2048).reshape(8, 256)
        total += len(stops)
    if not total:
        return digest(b" ".join(last), HASH_SEED) if last else 0
    ones = (counts @ _BITS_OF_BYTE).ravel()
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id and `print`, the fingerprint as a signed 64-bit integer.

    An id is a whole number, or a struct where several values tell rows apart.
    """
    kind = docs.schema["doc_id"].dataType
    id_type = kind.simpleString() if isinstance(kind, StructType) else "long"

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            prints = np.array([fingerprint(t, shingle_words) for t in batch["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "print"])

    rows = docs.select(F.col("doc_id").cast(id_type), F.col("text").cast("string"))
    return rows.mapInArrow(hashed, f"doc_id {id_type}, print long")


def bit_correlation(prints: DataFrame) -> np.ndarray:
    """The 64 x 64 correlation of the bits over all rows of `prints`; only sums reach the driver."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            values = np.ascontiguousarray(batch["print"].to_numpy()).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(values, axis=1, bitorder="little").astype(np.float32)
            bits = np.hstack([bits, np.ones((len(bits), 1), np.float32)])
            total += bits.T @ bits
        cells = np.arange(total.size, dtype=np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel())], ["cell", "n"])

    summed = np.zeros((BITS + 1) ** 2)
    for row in prints.select("print").mapInArrow(products, "cell int, n double").groupBy("cell").sum("n").collect():
        summed[row[0]] = row[1]
    summed = summed.reshape(BITS + 1, BITS + 1)
    count = max(summed[-1, -1], 1)
    mean = summed[-1, :-1] / count
    covariance = summed[:-1, :-1] / count - np.outer(mean, mean)
    spread = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    return covariance / np.outer(spread, spread)


def correlated_parts(correlation: np.ndarray, parts: int) -> list[int]:
    """Split the bits into `parts` masks of near-equal size, strongly correlated bits together."""
    strength = np.abs(correlation) - np.eye(BITS)
    free, masks = set(range(BITS)), []
    for size in (len(x) for x in np.array_split(np.arange(BITS), parts)):
        rest = sorted(free)
        chosen = [rest[int(strength[np.ix_(rest, rest)].max(axis=1).argmax())]]
        free.remove(chosen[0])
        while len(chosen) < size:
            rest = sorted(free)
            chosen.append(rest[int(strength[np.ix_(rest, chosen)].sum(axis=1).argmax())])
            free.remove(chosen[-1])
        masks.append(sum(1 << b for b in chosen))
    return masks


def _near_counts(prints: DataFrame, masks: list[int], max_distance: int) -> np.ndarray:
    """Per mask and distance up to max_distance: the mean number of fingerprints that near to a reference."""
    references = np.array(
        [r[0] for r in prints.orderBy(F.xxhash64("print"), "print").limit(REFERENCES).select("print").collect()], np.int64
    ).view(np.uint64)
    keep = np.array(masks, np.uint64)

    def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(keep), BITS + 1), np.int64)
        for batch in batches:
            values = batch["print"].to_numpy().view(np.uint64)
            for reference in references:
                differing = values ^ reference
                for i, mask in enumerate(keep):
                    total[i] += np.bincount(np.bitwise_count(differing & mask), minlength=BITS + 1)
        cells = np.arange(total.size, dtype=np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel())], ["cell", "n"])

    counts = np.zeros(len(masks) * (BITS + 1))
    for row in prints.select("print").mapInArrow(distances, "cell int, n long").groupBy("cell").sum("n").collect():
        counts[row[0]] = row[1]
    return counts.reshape(len(masks), -1)[:, : max_distance + 1].cumsum(axis=1) / max(len(references), 1)


def thresholds(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Choose one threshold per part, from -1 (the part is unused), that sum to `total` at least cost.

    `costs[i][t]` is the cost of threshold t on part i; -1 costs nothing.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        longer: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t in range(-1, len(part)):
                found = (cost + (part[t] if t >= 0 else 0.0), [*chosen, t])
                if spent + t not in longer or found < longer[spent + t]:
                    longer[spent + t] = found
        best = longer
    return best[total]


def pigeonhole_plan(prints: DataFrame, max_distance: int) -> list[tuple[int, int]]:
    """The cheapest (mask, threshold) list whose probes find every pair within `max_distance`."""
    correlation = bit_correlation(prints)
    options = [correlated_parts(correlation, m) for m in range(min(2, max_distance + 1), max_distance + 2)]
    near = iter(_near_counts(prints, [mask for masks in options for mask in masks], max_distance))
    plans = []
    for masks in options:
        costs = []
        for mask in masks:
            found, width = next(near), mask.bit_count()
            probes = np.cumsum([comb(width, t) for t in range(max_distance + 1)])
            costs.append((PROBE_COST * probes + found).tolist())
        cost, chosen = thresholds(costs, max_distance - len(masks) + 1)
        plans.append((cost, [(mask, t) for mask, t in zip(masks, chosen, strict=True) if t >= 0]))
    return min(plans)[1]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(mask: int, most: int) -> list[int]:
    bits = [1 << b for b in range(BITS) if mask >> b & 1]
    return [sum(c) for n in range(most + 1) for c in itertools.combinations(bits, n)]


def near_pairs(prints: DataFrame, max_distance: int = 4) -> DataFrame:
    """All pairs of distinct fingerprints in `prints` (column `print`) that differ in 1 to `max_distance` bits: a < b."""
    plan = pigeonhole_plan(prints, max_distance)

    def keys(flips_of):
        return F.explode(
            F.array(
                *[
                    F.struct(F.lit(part).alias("part"), (F.col("print").bitwiseAND(_signed(mask)).bitwiseXOR(_signed(flip))).alias("value"))
                    for part, (mask, most) in enumerate(plan)
                    for flip in flips_of(mask, most)
                ]
            )
        )

    probes = prints.select(F.col("print").alias("a"), keys(_flips).alias("key")).select("a", "key.*")
    stored = prints.select(F.col("print").alias("b"), keys(lambda mask, most: [0]).alias("key")).select("b", "key.*")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return probes.join(stored, ["part", "value"]).filter((F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Group `docs` (doc_id, text) whose fingerprints are linked, directly or through others.

    Returns a row per input row: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id in the group (null if none has an id).
    Texts without words, null ones too, share the fingerprint zero. Equal
    fingerprints are searched once, whatever their number.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    hashed = fingerprints(docs, shingle_words).checkpoint()
    classes = hashed.groupBy("print").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(near_pairs(classes.select("print"), max_distance))
    rooted = classes.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "root", F.coalesce("root", "print")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = rooted.join(smallest, "root").select("print", "component_id")
    return hashed.join(labels, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
