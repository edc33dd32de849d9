"""Language identification for whole texts, mixed-language ones included.

The script of a word narrows its candidate languages. Letter trigrams score the
word for each of them. A Viterbi pass over the words of a text, in which a change
of language costs a fixed penalty, then labels spans; the language with the most
letters is the text's.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.llm.texts import slices, small_batches

UNDETERMINED = "und"
# Training texts per language, about.
SAMPLE_PER_LANGUAGE = 2000
# Hash buckets of the trigram table.
BUCKETS = 1 << 17
# Log-likelihood that a change of language must win back.
SWITCH_PENALTY = 12.0
# Share of a language's letters that makes a script one of its own.
SCRIPT_SHARE = 0.01
EXCLUDED = -1e6

# First and last code points of scripts; letters elsewhere count as script 0.
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFC)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "gurmukhi": [(0xA00, 0xA7F)],
    "gujarati": [(0xA80, 0xAFF)],
    "tamil": [(0xB80, 0xBFF)],
    "telugu": [(0xC00, 0xC7F)],
    "kannada": [(0xC80, 0xCFF)],
    "malayalam": [(0xD00, 0xD7F)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "ethiopic": [(0x1200, 0x137F)],
    "khmer": [(0x1780, 0x17FF)],
    "kana": [(0x3040, 0x30FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)],
}


@functools.cache
def _characters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per code point: its lower-case form, or a blank if it is no letter or mark; its script; whether it is a letter."""
    plain = 0x20000
    lower = np.full(0x110000, 32, np.uint32)
    letter = np.zeros(0x110000, bool)
    for code in range(plain):
        kind = unicodedata.category(chr(code))[0]
        letter[code] = kind == "L"
        if kind in "LM":
            small = chr(code).lower()
            lower[code] = ord(small) if len(small) == 1 else code
    lower[plain:0x40000] = np.arange(plain, 0x40000)
    letter[plain:0x40000] = True
    script = np.zeros(0x110000, np.uint8)
    for number, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            script[first : last + 1] = number
    return lower, script, letter


@dataclass
class Words:
    """The words of a text: where they start and end, their scripts, and the trigrams from each start to end."""

    start: np.ndarray
    end: np.ndarray
    script: np.ndarray
    grams: np.ndarray


def words_of(text: str) -> Words:
    """Runs of letters and marks with a letter in them. The trigram at a place holds it and the two before, blanks at the word's edges."""
    lower, script, is_letter = _characters()
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    small = np.concatenate([lower[codes], np.full(1, 32, np.uint32)])
    letter = small != 32
    edges = np.flatnonzero(np.diff(letter, prepend=False))
    start, end = edges[0::2], edges[1::2]
    letters = np.concatenate([[0], np.cumsum(is_letter[codes])])
    spoken = letters[end] > letters[start]  # an emoji can leave a mark behind
    start, end = start[spoken], end[spoken]
    before = np.concatenate([np.full(1, 32, np.uint32), small[:-1]])
    earlier = np.concatenate([np.full(1, 32, np.uint32), before[:-1]])
    earlier[before == 32] = 32
    mixed = (earlier * np.uint32(0x9E3779B1)) ^ (before * np.uint32(0x85EBCA77)) ^ (small * np.uint32(0xC2B2AE3D))
    mixed ^= mixed >> np.uint32(15)
    return Words(start, end, script[codes[start]] if len(start) else np.empty(0, np.uint8), (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(15))


@dataclass
class LanguageModel:
    """What is learned: languages, log-likelihood per trigram bucket, and which languages a script can hold."""

    languages: list[str]
    likelihood: np.ndarray
    scripts: np.ndarray

    def word_scores(self, words: Words) -> np.ndarray:
        """Log-likelihood of each word in each language, less the mean; none for languages without its script.

        A word in a script that no language was seen in says nothing.
        """
        if not len(words.start):
            return np.zeros((0, len(self.languages)), np.float32)
        bounds = np.stack([words.start, words.end + 1], axis=1).ravel()
        grams = np.concatenate([self.likelihood[words.grams], np.zeros((1, len(self.languages)), np.float32)])
        return np.add.reduceat(grams, bounds, axis=0)[::2] + self.scripts[words.script]


def train(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from `labelled` (text, lang); rows with a null in text or lang are left out.

    Of each language about `sample_per_language` different texts are used, or all if it
    has fewer rows; a hash of the text picks them. Trigrams are counted by Spark;
    the driver gets the counts per hash bucket.
    """
    known = labelled.select("text", "lang").filter("text is not null and lang is not null")
    # one row per language, as the model has
    counts = known.groupBy("lang").agg(F.count("*").alias("rows"))
    picked = known.join(F.broadcast(counts), "lang").filter(F.pmod(F.xxhash64("text"), "rows") < sample_per_language)
    sample = picked.dropDuplicates(["text", "lang"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            texts, langs = batch["text"].to_pylist(), np.array(batch["lang"].to_pylist(), object)
            for lang in set(langs):
                words = words_of(" ".join(t for t, x in zip(texts, langs, strict=True) if x == lang))
                inside = np.zeros(len(words.grams) + 1, np.int64)
                np.add.at(inside, words.start, 1)
                np.add.at(inside, words.end + 1, -1)
                grams = np.bincount(words.grams[inside[:-1].cumsum() > 0], minlength=BUCKETS)
                letters = np.bincount(words.script, weights=words.end - words.start, minlength=len(SCRIPTS) + 1)
                cells = np.concatenate([grams, letters.astype(np.int64)])
                used = np.flatnonzero(cells)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(cells[used])],
                    ["lang", "cell", "n"],
                )

    counted = sample.select("text", "lang").mapInArrow(count, "lang string, cell int, n long")
    sums = counted.groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sums["lang"].unique())
    table = np.zeros((len(languages), BUCKETS + len(SCRIPTS) + 1))
    table[np.searchsorted(languages, sums["lang"]), sums["cell"]] = sums["n"]
    grams, letters = table[:, :BUCKETS] + 0.5, table[:, BUCKETS:]
    likelihood = np.log(grams / grams.sum(axis=1, keepdims=True))
    own = letters >= SCRIPT_SHARE * letters.sum(axis=1, keepdims=True).clip(1)
    return LanguageModel(
        languages,
        (likelihood - likelihood.mean(axis=0)).T.astype(np.float32) if languages else np.zeros((BUCKETS, 0), np.float32),
        np.where(own | ~own.any(axis=0), 0, EXCLUDED).T.astype(np.float32),
    )


def best_paths(scores: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """The best language per word of several texts, whose words follow each other in `scores`.

    The texts advance together, one word a step, the longest first.
    """
    labels = np.zeros(len(scores), np.int64)
    order = np.argsort(-counts, kind="stable")
    first = (np.cumsum(counts) - counts)[order]
    running = np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)), side="left")
    came_from = np.empty(scores.shape, np.int32)
    stay = np.arange(scores.shape[1], dtype=np.int32)
    total = np.zeros((len(counts), scores.shape[1]))
    for step, active in enumerate(running.tolist()):
        now = total[:active]
        if step:
            best = now.argmax(axis=1)
            switched = now[np.arange(active), best][:, None] - penalty
            change = switched > now
            came_from[first[:active] + step] = np.where(change, best[:, None], stay)
            np.maximum(now, switched, out=now)
        now += scores[first[:active] + step]
    current = total.argmax(axis=1)
    for step in range(len(running) - 1, -1, -1):
        at = first[: running[step]] + step
        labels[at] = current[: running[step]]
        if step:
            current[: running[step]] = came_from[at, labels[at]]
    return labels


def identify(docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Label each row of `docs`, which has a `text` column and keeps its others.

    Adds lang_pred, score (the share of letters in lang_pred) and spans (lang, start,
    end in characters); columns of these names are replaced. A null text, one
    without letters, or a model without languages gives `und`, score 0 and no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = shared.value
        for batch in small_batches(batches, "text"):
            scores, counts, places = [], [], []
            for text in batch["text"].to_pylist():
                at, starts, ends = 0, [], []
                for part in slices(text or ""):
                    words = words_of(part)
                    scores.append(learned.word_scores(words))
                    starts.append(words.start + at)
                    ends.append(words.end + at)
                    at += len(part)
                places.append((np.concatenate(starts), np.concatenate(ends)))
                counts.append(len(places[-1][0]))
            if learned.languages:
                path = best_paths(np.concatenate(scores), np.array(counts), switch_penalty)
            else:
                path = np.zeros(sum(counts), np.int64)
            paths = np.split(path, np.cumsum(counts)[:-1])
            rows = [_summary(learned.languages, path, *place) for path, place in zip(paths, places, strict=True)]
            found = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), ADDED.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], [*batch.schema.names, *ADDED])

    rows = docs.drop(*ADDED)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    added = "lang_pred string, score double, spans array<struct<lang: string, start: int, end: int>>"
    return rows.mapInArrow(label, f"{schema}, {added}")


ADDED = {
    "lang_pred": pa.string(),
    "score": pa.float64(),
    "spans": pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int32()), ("end", pa.int32())])),
}


def _summary(languages: list[str], path: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[str, float, list[dict]]:
    if not len(path) or not languages:
        return UNDETERMINED, 0.0, []
    letters = np.bincount(path, weights=end - start, minlength=len(languages))
    first = np.flatnonzero(np.diff(path, prepend=-1))
    last = np.append(first[1:], len(path)) - 1
    spans = [
        {"lang": languages[p], "start": a, "end": b}
        for p, a, b in zip(path[first].tolist(), start[first].tolist(), end[last].tolist(), strict=True)
    ]
    best = int(letters.argmax())
    return languages[best], float(letters[best] / letters.sum()), spans
