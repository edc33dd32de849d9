"""Alignment of two tokenizers against their plain output, on texts made up here."""

from collections import Counter

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from closebell.llm import alignment
from closebell.llm.jobs import tokenizer_file
from closebell.session import ship_package

TEXTS = [
    None, "", " ", "   ", "plain words", "two  blanks\n\n and\tlines \r\n x;\r\n", "ends with blanks  ", "\n", "\tx", "naïve 日本語 \U0001f600 ﬁ",
    "a b　c  d", "<|endoftext|> <s> <0x41>", "has ▁ inside", "tokenization tokenization", "\x00 \x1c y", "word " * 3000,
    "tokenization tokenization",
]


def test_common_cuts():
    assert alignment.common_cuts([1, 3, 4, 9], [2, 3, 9]) == [(2, 2), (4, 3)]
    assert alignment.common_cuts([5], [1, 2, 5]) == [(1, 3)]
    assert alignment.common_cuts([1, 2, 3], [1, 2, 3]) == [(1, 1), (2, 2), (3, 3)]
    assert alignment.common_cuts([], []) == []
    odd, even = list(range(1, 200, 2)) + [200], list(range(2, 201, 2))
    assert alignment.common_cuts(odd, even) == [(101, 100)]


def by_hand(text, first, second, bytes_a, bytes_b):
    """Groups and links of a text from its tokens' byte ranges."""
    if not text:
        return [], []
    ranges = []
    for ids, table in ((first.encode(f" {text}", add_special_tokens=False).ids, bytes_a), (second.encode(text), bytes_b)):
        at, found = 0, []
        for i in ids:
            found.append((i, at, at + len(table[i])))
            at += len(table[i])
        if b"".join(table[i] for i in ids) != f" {text}".encode():
            return [], []
        ranges.append(found)
    shared = sorted({e for *_, e in ranges[0]} & {e for *_, e in ranges[1]})
    groups = [
        "|".join(",".join(str(i) for i, s, e in found if low <= s and e <= high) for found in ranges)
        for low, high in zip([0, *shared], shared, strict=False)
    ]
    return groups, [(a, b) for a, s, e in ranges[0] for b, t, f in ranges[1] if s < f and t < e]


def test_documents_align_like_their_plain_tokens(spark):
    ship_package(spark)
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    tables = alignment.byte_level_bytes(files[0]), alignment.piece_bytes(second)
    wanted = [by_hand(text if text is None or len(text) < 1000 else text[:400], first, second, *tables) for text in TEXTS]
    texts = [text if text is None or len(text) < 1000 else text[:400] for text in TEXTS]
    rows = [(i, t, "clash", 0) for i, t in enumerate(texts)] + [(3, "plain words", "", 0), (None, "plain words", "", 0)]
    wanted += [wanted[4]] * 2
    stored = alignment.align_documents(spark.createDataFrame(rows, "doc_id long, text string, groups string, n_a int"), *files).checkpoint()
    joins = [alignment.with_pair_counts(stored, limit).collect() for limit in (4_000_000, 0)]
    assert sorted(map(str, joins[0])) == sorted(map(str, joins[1]))
    documents = Counter(pair for _, links in wanted for pair in set(links))
    best = {a: max(n for (x, _), n in documents.items() if x == a) for a, _ in documents}
    expected = sorted(
        (";".join(groups), len(groups), sum(documents[k] for k in links), sum(documents[k] == best[k[0]] for k in links))
        for groups, links in wanted
    )
    assert sorted((r.groups, r.n_groups, r.count_sum, r.n_best) for r in joins[0]) == expected
    for r in stored.withColumn("links", F.aggregate("uses", F.lit(0).cast("long"), lambda x, y: x + y)).collect():
        assert r.links == r.n_a + r.n_b - r.n_groups


def test_long_texts_and_small_caches_change_nothing(monkeypatch):
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    text = " ".join(f"w{i % 700} tokenization\n" for i in range(2000))
    whole = alignment.AlignedWords(*files).align(text)
    monkeypatch.setattr(alignment, "WORDS_AT_ONCE", 100)
    cut = alignment.AlignedWords(*files, max_words=50).align(text)
    assert whole[:4] == cut[:4] and (whole[4] == cut[4]).all() and (whole[5] == cut[5]).all()


def test_empty_table(spark):
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    none = alignment.align_documents(spark.createDataFrame([], "doc_id long, text string"), *files).checkpoint()
    assert alignment.with_pair_counts(none).count() == 0
