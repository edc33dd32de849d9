"""Alignment of two tokenizers' tokens over the same bytes, and how often their tokens meet.

Both token sequences of a text cut the same bytes. Where cuts coincide, the text falls
into groups that neither tokenizer crosses. They are found by divide and conquer: a
common cut near the middle splits the problem in two, and a part without one is a group.

Neither tokenizer makes a token that goes on from a visible character into a blank or a
line break, so texts are divided there first and each word is aligned once per worker.
"""

from __future__ import annotations

import functools
import json
import os
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.llm.texts import small_batches
from closebell.sources.workspace import ensure_checkpoint_dir

# From a blank or line break to just before the next one that follows a visible character.
WORD = re.compile(r"[ \n]\s*\S*(?:[^\S \n]\s*\S*)*")
WORDS_AT_ONCE = 100_000
# A second tokenizer's id takes the lower half of a pair's number.
PAIR_BITS = 32
# Pairs of tokens in a table that is sent to every executor: about 200 MB there.
BROADCAST_PAIRS = 4_000_000

ALIGNED = "doc_id long, row long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, uses array<long>"


def common_cuts(ends_a: Sequence[int], ends_b: Sequence[int]) -> list[tuple[int, int]]:
    """The places of tokens in both sequences after which both end together, in order.

    `ends_a` and `ends_b` ascend and have the same last value.
    """
    cuts = []
    parts = [(0, len(ends_a), 0, len(ends_b))] if ends_a else []
    while parts:
        a, a_end, b, b_end = parts.pop()
        if a_end - a > 1 and b_end - b > 1:
            place = (a + a_end - 1) // 2
            other = bisect_left(ends_b, ends_a[place], b, b_end - 1)
            if ends_b[other] != ends_a[place]:
                place, other = _cut_near(place, ends_a, ends_b, a, a_end - 1, b, b_end - 1)
            if place is not None:
                parts.append((place + 1, a_end, other + 1, b_end))
                parts.append((a, place + 1, b, other + 1))
                continue
        cuts.append((a_end, b_end))
    return cuts


def _cut_near(middle: int, ends_a, ends_b, a: int, a_last: int, b: int, b_last: int) -> tuple[int | None, int | None]:
    """The common end next to `middle` in `ends_a[a:a_last]` and `ends_b[b:b_last]`."""
    for away in range(1, a_last - a):
        for place in (middle - away, middle + away):
            if a <= place < a_last:
                other = bisect_left(ends_b, ends_a[place], b, b_last)
                if other < b_last and ends_b[other] == ends_a[place]:
                    return place, other
    return None, None


def byte_level_bytes(tokenizer_file: str) -> list[bytes]:
    """The bytes of each token of a byte-level vocabulary, by id.

    Such files write a byte as the character of its number if that is printable, and the
    others, in order, as the characters from 256 on.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = json.load(file)
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    tokens = {i: bytes(map(byte_of.__getitem__, token)) for token, i in content["model"]["vocab"].items()}
    special = {t["id"]: t["content"].encode() for t in content["added_tokens"]}
    return [special.get(i, tokens.get(i, b"")) for i in range(max(tokens | special) + 1)]


def piece_bytes(model) -> list[bytes]:
    """The bytes of each SentencePiece piece, by id."""
    pieces = [(i, model.id_to_piece(i)) for i in range(model.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]


class AlignedWords:
    """Words with their aligned tokens, each worked out once.

    `max_words` bounds the cache, which starts anew when it is full.
    """

    def __init__(self, byte_level_file: str, piece_file: str, max_words: int = 300_000):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        # Tasks already fill all cores.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.first = Tokenizer.from_file(byte_level_file)
        self.first.encode_special_tokens = True  # their strings in a text are ordinary text
        self.second = SentencePieceProcessor(model_file=piece_file)
        self.bytes_a, self.bytes_b = byte_level_bytes(byte_level_file), piece_bytes(self.second)
        self.lengths_a, self.lengths_b = (np.array(list(map(len, x)), np.int64) for x in (self.bytes_a, self.bytes_b))
        self.names = [list(map(str, range(len(x)))) for x in (self.bytes_a, self.bytes_b)]
        self.max_words = max_words
        self._clear()

    def _clear(self) -> None:
        self.numbers: dict[str, int] = {}
        self.groups: list[str | None] = []  # None: the tokens don't give the word's bytes
        self.sizes = np.empty((0, 4), np.int64)  # tokens of both kinds, groups, first pair
        self.pairs = np.empty(0, np.int64)

    def learn(self, words: Iterable[str]) -> None:
        """Align those of `words` that aren't known yet, all at once."""
        if len(self.numbers) > self.max_words:
            self._clear()
        new = [word for word in set(words) if word not in self.numbers]
        if not new:
            return
        ids_a = [e.ids for e in self.first.encode_batch_fast(new, add_special_tokens=False)]
        # no piece goes across a line break: the two pieces for the one in front and its blank can go
        ids_b = [ids[2:] for ids in self.second.encode([f"\n{word}" for word in new], num_threads=1)]
        text_a = b"".join(map(self.bytes_a.__getitem__, chain.from_iterable(ids_a)))
        text_b = b"".join(map(self.bytes_b.__getitem__, chain.from_iterable(ids_b)))
        if not text_a == text_b == "".join(new).encode():
            new, ids_a, ids_b = self._unchanged(new, ids_a, ids_b)
        self._add(new, ids_a, ids_b)

    def _unchanged(self, words: list[str], ids_a: list[list[int]], ids_b: list[list[int]]) -> tuple[tuple, tuple, tuple]:
        """Leave out the words of which a tokenizer changes the bytes, and note them without groups."""
        kept = []
        for word, a, b in zip(words, ids_a, ids_b, strict=True):
            if b"".join(map(self.bytes_a.__getitem__, a)) == word.encode() == b"".join(map(self.bytes_b.__getitem__, b)):
                kept.append((word, a, b))
            else:
                self.numbers[word] = len(self.groups)
                self.groups.append(None)
                self.sizes = np.vstack([self.sizes, [[0, 0, 0, len(self.pairs)]]])
        return tuple(zip(*kept, strict=True)) if kept else ((), (), ())

    def _add(self, words: Sequence[str], ids_a: Sequence[list[int]], ids_b: Sequence[list[int]]) -> None:
        flat_a, flat_b = list(chain.from_iterable(ids_a)), list(chain.from_iterable(ids_b))
        ends_a, ends_b = np.cumsum(self.lengths_a[flat_a]), np.cumsum(self.lengths_b[flat_b])
        cuts = common_cuts(ends_a.tolist(), ends_b.tolist())
        names_a, names_b, groups, i, j = self.names[0], self.names[1], [], 0, 0
        texts_a, texts_b = [names_a[x] for x in flat_a], [names_b[x] for x in flat_b]
        for i_end, j_end in cuts:
            groups.append(f"{','.join(texts_a[i:i_end])}|{','.join(texts_b[j:j_end])}")
            i, j = i_end, j_end
        tokens_a, tokens_b = (np.fromiter(map(len, ids), np.int64, len(words)) for ids in (ids_a, ids_b))
        last = np.searchsorted(np.array([i for i, _ in cuts], np.int64), np.cumsum(tokens_a)) + 1
        of_word = np.diff(last, prepend=0)
        start = len(self.groups)
        self.numbers.update(zip(words, range(start, start + len(words)), strict=True))
        self.groups += [";".join(groups[end - n : end]) for end, n in zip(last.tolist(), of_word.tolist(), strict=True)]
        # between two neighbouring ends of any kind lies one pair of overlapping tokens
        every = np.union1d(ends_a, ends_b)
        pairs = np.array(flat_a, np.int64)[np.searchsorted(ends_a, every)] << PAIR_BITS
        pairs |= np.array(flat_b, np.int64)[np.searchsorted(ends_b, every)]
        overlaps = tokens_a + tokens_b - of_word
        first = len(self.pairs) + np.cumsum(overlaps) - overlaps
        self.sizes = np.vstack([self.sizes, np.column_stack([tokens_a, tokens_b, of_word, first])])
        self.pairs = np.append(self.pairs, pairs)

    def align(self, text: str | None, words: list[str] | None = None) -> tuple[int, int, int, str, np.ndarray, np.ndarray]:
        """Tokens of both kinds, groups, their text, and the distinct pairs with their uses, of a blank and `text`.

        `words` are those of the text, where the caller has them.
        """
        totals, groups, pairs, uses = np.zeros(3, np.int64), [], [], []
        for some in [words] if words else _some_words(f" {text}") if text else ():
            try:
                numbers = np.array(itemgetter(*some, some[0])(self.numbers)[:-1])
            except KeyError:
                self.learn(some)
                numbers = np.array(itemgetter(*some, some[0])(self.numbers)[:-1])
            texts = list(map(self.groups.__getitem__, numbers.tolist()))
            if None in texts:
                return 0, 0, 0, "", np.empty(0, np.int64), np.empty(0, np.int64)
            groups += texts
            totals += self.sizes[numbers, :3].sum(axis=0)
            distinct, times = np.unique(numbers, return_counts=True)
            # overlaps of two sequences that share `groups` cuts
            lengths = self.sizes[distinct, 0] + self.sizes[distinct, 1] - self.sizes[distinct, 2]
            starts = np.repeat(self.sizes[distinct, 3] - np.cumsum(lengths) + lengths, lengths)
            pairs.append(self.pairs[starts + np.arange(len(starts))])
            uses.append(np.repeat(times, lengths))
        if not pairs:
            return 0, 0, 0, "", np.empty(0, np.int64), np.empty(0, np.int64)
        distinct, place = np.unique(np.concatenate(pairs), return_inverse=True)
        counts = np.bincount(place, np.concatenate(uses), len(distinct)).astype(np.int64)
        return *totals.tolist(), ";".join(groups), distinct, counts


def _some_words(text: str) -> Iterator[list[str]]:
    if len(text) < 8 * WORDS_AT_ONCE:
        yield WORD.findall(text)
        return
    words = []
    for found in WORD.finditer(text):
        words.append(found[0])
        if len(words) == WORDS_AT_ONCE:
            yield words
            words = []
    if words:
        yield words


@functools.cache
def aligned_words(byte_level_file: str, piece_file: str) -> AlignedWords:
    """One table of words per Python worker, so that it serves all tasks."""
    return AlignedWords(byte_level_file, piece_file)


def align_documents(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Align the tokens of each row of `docs` (doc_id, text), with a blank before the text.

    Returns doc_id, a unique `row` number, the tokens of both kinds (n_a, n_b), n_groups, the
    `groups` (as `a1,a2|b1;a3|b2,b3`), and the distinct `pairs` of overlapping tokens with their
    `uses`. A text that is null or empty, or that either tokenizer changes, has no tokens.
    Rows with equal ids and texts each give one.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, row = aligned_words(byte_level_file, piece_file), TaskContext.get().partitionId() << 36
        for batch in small_batches(batches, "text"):
            texts = batch["text"].to_pylist()
            split = [WORD.findall(f" {t}") if t and len(t) < 8 * WORDS_AT_ONCE else None for t in texts]
            words.learn(chain.from_iterable(filter(None, split)))
            found = [words.align(text, parts) for text, parts in zip(texts, split, strict=True)]
            n_a, n_b, n_groups, groups, pairs, uses = zip(*found, strict=True)
            ends = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(np.arange(row, row + len(found))),
                    *(pa.array(n, pa.int64()) for n in (n_a, n_b, n_groups)),
                    pa.array(groups, pa.string()),
                    *(pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x))) for x in (pairs, uses)),
                ],
                ["doc_id", "row", "n_a", "n_b", "n_groups", "groups", "pairs", "uses"],
            )
            row += len(found)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(align, ALIGNED)


def pair_documents(aligned: DataFrame) -> DataFrame:
    """Per pair of overlapping tokens: the number of `documents` with it, and whether that is the first token's `best`."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("pair").alias("documents"))
    counts = counts.withColumn("a", F.shiftright("pair", PAIR_BITS)).checkpoint()
    highest = counts.groupBy("a").agg(F.max("documents").alias("highest"))
    return counts.join(highest, "a").select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best"))


def with_pair_counts(aligned: DataFrame, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """Add to stored rows of `align_documents` the sums over all their links: `count_sum`, the documents
    that have the link's pair, and `n_best`, links whose pair is the best of its first token.

    The table of pairs is broadcast up to `broadcast_pairs` rows; a larger one is joined by a shuffle.
    """
    ensure_checkpoint_dir(aligned.sparkSession)
    counts = pair_documents(aligned).checkpoint()
    if counts.count() <= broadcast_pairs:
        counts = F.broadcast(counts)
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "uses")).alias("link"))
    sums = (
        links.select("row", F.col("link.pairs").alias("pair"), F.col("link.uses").alias("uses"))
        .join(counts, "pair")
        .groupBy("row")
        .agg(F.sum(F.col("uses") * F.col("documents")).alias("count_sum"), F.sum(F.when(F.col("best"), F.col("uses"))).alias("n_best"))
    )
    added = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("count_sum", "n_best")]
    kept = [c for c in aligned.columns if c not in ("pairs", "uses", "count_sum", "n_best")]
    return aligned.select(kept).join(sums, "row", "left").select(*kept, *added)
