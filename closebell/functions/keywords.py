"""Keyword relevance as one regular expression.

Arrow searches a text for all keywords at once, in time proportional to its length,
where Spark's own expression tries one keyword after the other at every position.
The searches are marked as nondeterministic, which they aren't: the optimizer would
otherwise copy them, with the cleaning of the texts, into filters further down.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from closebell.config import MARKET_KEYWORDS

_JAVA_SPECIALS = set("\\^$.|?*+()[]{}")


def _java_literal(word: str) -> str:
    return "".join("\\" + ch if ch in _JAVA_SPECIALS else ch for ch in word)


def essential_keywords(keywords: tuple[str, ...]) -> list[str]:
    """Drop keywords that contain another keyword: under substring matching
    they can never decide a match ("bull market" matches only where "market"
    does)."""
    unique = sorted(set(keywords))
    return [k for k in unique if not any(o != k and o in k for o in unique)]


def _trie_pattern(words: list[str]) -> str:
    """A regex matching any of `words`, factored by common prefixes, so the
    engine rejects most positions after one character."""
    if "" in words:
        # A shorter word ends here; longer ones sharing the prefix are redundant.
        return ""
    groups: dict[str, list[str]] = {}
    for w in words:
        groups.setdefault(w[0], []).append(w[1:])
    branches = [_java_literal(ch) + _trie_pattern(rest) for ch, rest in sorted(groups.items())]
    return branches[0] if len(branches) == 1 else "(?:" + "|".join(branches) + ")"


def keyword_pattern(keywords: tuple[str, ...] = MARKET_KEYWORDS) -> str:
    """A regex that matches any keyword as a literal substring."""
    if not keywords:
        raise ValueError("at least one keyword is needed")
    return _trie_pattern(essential_keywords(keywords))


def contains_keyword(text: Column, keywords: tuple[str, ...] = MARKET_KEYWORDS) -> Column:
    """True when the lower-cased text contains any keyword; no word boundaries."""
    pattern = keyword_pattern(keywords)

    @F.arrow_udf("boolean")
    def is_found(texts: pa.Array) -> pa.Array:
        import pyarrow.compute as pc

        values = [None if v is None else v.decode(errors="replace").lower() for v in texts.cast(pa.binary()).to_pylist()]
        return pc.match_substring_regex(pa.array(values, pa.string()), pattern)

    return F.coalesce(is_found.asNondeterministic()(text), F.lit(False))


def keywords_in(text: Column, keywords: tuple[str, ...] = MARKET_KEYWORDS) -> Column:
    """The places in `keywords` (from 1) of those that the lower-cased text contains; none for a null text.

    One search for all keywords finds the texts that are worth one search for each.
    """
    pattern = keyword_pattern(keywords)

    @F.arrow_udf("array<int>")
    def list_found(texts: pa.Array) -> pa.Array:
        import pyarrow.compute as pc

        values = [(v or b"").decode(errors="replace").lower() for v in texts.cast(pa.binary()).to_pylist()]
        promising = pc.match_substring_regex(pa.array(values, pa.string()), pattern).to_pylist()
        found = ([i for i, k in enumerate(keywords, start=1) if k in v] if p else [] for v, p in zip(values, promising, strict=True))
        return pa.array(list(found), pa.list_(pa.int32()))

    return list_found.asNondeterministic()(text)
