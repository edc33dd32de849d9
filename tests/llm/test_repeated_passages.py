"""Removal of repeated passages against brute force, on texts made up here."""

import random

import pytest

from closebell.llm import repeated_passages
from closebell.llm.repeated_passages import common_anchors, remove_repeated_passages, segments
from closebell.llm.suffix_automaton import SuffixAutomaton
from closebell.session import ship_package

SCHEMA = "doc_id long, text string, spans string, key string"


def by_hand(texts, window):
    """Texts in order, each with the words left after removing windows that also start earlier."""
    seen, left = set(), []
    for text in texts:
        words = (text or "").encode().split()
        covered = set()
        for start in range(len(words) - window + 1):
            run = tuple(words[start : start + window])
            if run in seen:
                covered |= set(range(start, start + window))
            seen.add(run)
        kept = [w.decode() for i, w in enumerate(words) if i not in covered]
        left.append((len(words), len(covered), " ".join(kept)))
    return left


def made_up_texts(seed, count):
    """Texts that copy passages from each other, among them one very popular line and some that repeat themselves."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzé"  # short words match by chance often
    popular, texts = " ".join(rng.choice(letters) for _ in range(12)), []
    for _ in range(count):
        parts = [" ".join(rng.choice(letters) for _ in range(rng.randint(0, 30)))]
        if rng.random() < 0.6:
            parts.append(popular)
        if texts and rng.random() < 0.6:
            words = rng.choice(texts).split()
            at = rng.randint(0, max(0, len(words) - 5))
            parts.append(" ".join(words[at : at + rng.randint(3, 40)]))
        if rng.random() < 0.1:
            parts.append("x y z " * rng.randint(2, 15))
        rng.shuffle(parts)
        texts.append(rng.choice([" ", "\n", "\t \v"]).join(parts))
    return texts


@pytest.mark.parametrize("window,shard_segments", [(8, 10_000), (8, 4), (5, 4), (1, 10_000)])
def test_equals_brute_force(spark, window, shard_segments):
    ship_package(spark)
    texts = made_up_texts(window, 300) + [None, "", "  \n", "one"]
    texts += texts[:20]  # whole copies
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], SCHEMA).repartition(5)
    found = remove_repeated_passages(docs, window, shard_segments).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == by_hand(texts, window)


def test_small_blocks_and_common_anchors_change_nothing(spark, monkeypatch):
    texts = made_up_texts(3, 400)
    docs = spark.createDataFrame(list(enumerate(texts)), "key long, text string").coalesce(1)
    whole = segments(docs, 8, [])
    anchors = common_anchors(whole, 20)
    assert 0 < len(anchors) <= 2000
    monkeypatch.setattr(repeated_passages, "common_anchors", lambda *a: anchors)
    left = remove_repeated_passages(docs.withColumnRenamed("key", "doc_id"), 8).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in left] == by_hand(texts, 8)


def test_repeated_and_missing_ids(spark):
    line = "a b c d e f g h"
    rows = [(5, line), (5, f"0 {line}"), (None, line), (None, None), (2, f"{line} z"), (9, line), (9, line)]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), 6).collect()
    left = sorted((r.doc_id is None, r.doc_id or 0, r.text) for r in found)
    assert left == [(False, 2, f"{line} z"), (False, 5, ""), (False, 5, "0"), (False, 9, ""), (False, 9, ""), (True, 0, ""), (True, 0, "")]


def test_empty_table_and_very_long_text(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(empty).count() == 0
    once = " ".join(map(str, range(150_000)))
    found = remove_repeated_passages(spark.createDataFrame([(1, f"{once} {once}")], "doc_id long, text string")).first()
    assert (found.n_words, found.n_removed, found.text) == (300_000, 150_000, once)


def test_matching_statistics():
    rng = random.Random(1)
    automaton, added = SuffixAutomaton(), []
    for _ in range(60):
        words = [rng.choice("ab") if rng.random() < 0.9 else "c" for _ in range(rng.randint(0, 15))]
        runs = {tuple(a[i:j]) for a in added for i in range(len(a)) for j in range(i + 1, len(a) + 1)}
        longest = [max((n for n in range(end + 1) if n == 0 or tuple(words[end - n : end]) in runs)) for end in range(1, len(words) + 1)]
        assert list(automaton.match(words)) == longest
        automaton.add(words)
        added.append(words)
