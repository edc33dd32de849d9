"""Sentiment label handling and the lexicon classifier as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from closebell.config import LEXICON_NEGATIVE, LEXICON_POSITIVE
from closebell.functions.metadata import bind

# A word boundary for the lexicon: no letter, digit or underscore (any script)
# directly before or after the word.
_WORD_CHAR = r"[\p{L}\p{N}_]"


def whole_word_pattern(words: tuple[str, ...]) -> str:
    # one set of first letters comes first, as the engine is slow to look around at every character
    first = "[" + "".join(sorted({w[0] for w in words})) + "]"
    rest = "|".join(f"(?<={w[0]}){w[1:]}" for w in words)
    return f"{first}(?<!{_WORD_CHAR}{first})(?:{rest})(?!{_WORD_CHAR})"


def count_whole_words(lowered: Column, words: tuple[str, ...]) -> Column:
    """Occurrences of any of `words` as whole words in a lower-cased text."""
    return F.size(F.regexp_extract_all(lowered, F.lit(whole_word_pattern(words)), F.lit(0))).cast("long")


def lexicon_prediction(
    text: Column,
    positive: tuple[str, ...] = LEXICON_POSITIVE,
    negative: tuple[str, ...] = LEXICON_NEGATIVE,
) -> Column:
    """``struct<label string, score double>`` from word counts p and n:
    positive if p > n, negative if n > p, else neutral; the confidence is
    (max(p, n) + 1) / (p + n + 2). The text is lower-cased and searched once."""

    def count(lowered: Column) -> Column:
        return F.struct(count_whole_words(lowered, positive).alias("p"), count_whole_words(lowered, negative).alias("n"))

    def predict(counts: Column) -> Column:
        p, n = counts.getField("p"), counts.getField("n")
        label = F.when(p > n, F.lit("positive")).when(n > p, F.lit("negative")).otherwise(F.lit("neutral"))
        confidence = (F.greatest(p, n) + F.lit(1)).cast("double") / (p + n + F.lit(2)).cast("double")
        return F.struct(label.alias("label"), confidence.alias("score"))

    return bind(bind(F.lower(F.coalesce(text, F.lit(""))), count), predict)


def signed_score(label: Column, confidence: Column) -> Column:
    """+confidence for a label containing 'pos', -confidence for one containing
    'neg' (checked second), 0.0 otherwise, a null label included."""
    lowered = F.lower(F.coalesce(label, F.lit("")))
    return (
        F.when(lowered.contains("pos"), confidence.cast("double"))
        .when(lowered.contains("neg"), -confidence.cast("double"))
        .otherwise(F.lit(0.0))
    )
