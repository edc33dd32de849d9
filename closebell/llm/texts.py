"""Helpers for operators that read whole texts in Python tasks."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa

# Where a text may be cut without touching a word: after a character that is
# not white space and before a blank or line break.
WORD_END = re.compile(r"\S(?=[ \t\n\r])")


def slices(text: str, size: int = 1 << 21) -> Iterator[str]:
    """Cut a very long text after words, about every `size` characters."""
    at = 0
    while len(text) - at > size:
        end = WORD_END.search(text, at + size)
        if end is None:
            break
        yield text[at : end.end()]
        at = end.end()
    yield text[at:] if at else text


def small_batches(batches: Iterator[pa.RecordBatch], column: str, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that `column` holds about `size` bytes in each (one row at least)."""
    for batch in batches:
        start, held = 0, 0
        for row, value in enumerate(batch.column(column)):
            held += len(value.as_buffer() or b"") if value.is_valid else 0
            if held >= size:
                yield batch.slice(start, row + 1 - start)
                start, held = row + 1, 0
        if start < batch.num_rows:
            yield batch.slice(start)
