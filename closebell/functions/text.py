"""White space and text clean-up as column expressions."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from closebell.config import MAX_TEXT_CHARS

# The 29 white-space characters of Python's str.split(): U+0009-U+000D,
# U+001C-U+001F, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028,
# U+2029, U+202F, U+205F and U+3000, as a Java regex character class.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (all 29 characters, not only U+0020)."""
    return F.regexp_replace(col, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def blank_to_null(col: Column) -> Column:
    """Strip white space; an empty result becomes null."""
    stripped = strip_ws(col)
    return F.when(stripped != "", stripped)


def normalize_text(col: Column, max_chars: int = MAX_TEXT_CHARS) -> Column:
    """Classifier input: null becomes "", white-space runs become one space, the
    ends are trimmed, then the text is cut to `max_chars` code points.

    The cut happens after the trim, so the result may end in a space. Python's split
    knows the same 29 characters and is much faster than Spark's own expressions. It
    is marked as nondeterministic, which it isn't, so that the optimizer makes no copies.
    """

    @F.arrow_udf("string")
    def normalize(texts: pa.Array) -> pa.Array:
        values = texts.cast(pa.binary()).to_pylist()
        return pa.array([" ".join(v.decode(errors="replace").split())[:max_chars] for v in values], pa.string())

    return normalize.asNondeterministic()(F.coalesce(col, F.lit("")))


def is_blank(col: Column) -> Column:
    """True for a null text and for one of white space alone; looks no further than the first other character."""
    return ~F.coalesce(col, F.lit("")).rlike(f"[^{WHITESPACE_CLASS[1:]}")
