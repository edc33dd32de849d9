"""Token ids of whole texts with the tokenizers library, by way of a word cache.

The pre-tokenizers in use (byte-level and word-level BPE) never make a token
that goes on from a visible character into white space. So a text can be cut
there, each word with the white space before it encoded once, and the ids joined:
the result is what the library gives for the whole text, several times faster.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from array import array

from closebell.llm.texts import slices

WORD = re.compile(r"[ \t\n\r]*[^ \t\n\r]+|[ \t\n\r]+")
# Rarer white space, about which libraries differ; such texts are encoded whole.
RARE_SPACE = re.compile(r"[\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


class TextEncoder:
    """Encodes texts into little-endian unsigned 32-bit token ids.

    A special token written in a text gives its own id, as the library does by default. `max_words` bounds the
    cache; when it is full, only the words of the current texts stay.
    """

    def __init__(self, tokenizer_file: str, max_words: int = 400_000):
        from tokenizers import Tokenizer

        # Tasks already fill all cores; the library's own threads would mostly wait for each other.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.max_words = max_words
        self.words: dict[str, bytes] = {}
        alone, spaced = self._library(["a", " a\n a "])
        self.split = str.split if spaced == 2 * alone else WORD.findall  # white space may leave no ids

    def _library(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in encoded]

    def _words(self, text: str) -> list[str]:
        # No rare space is printable, and that is much faster to ask than to search.
        rare = not text.replace("\n", " ").isprintable() and RARE_SPACE.search(text)
        return [text] if rare else self.split(text)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as bytes; a null or empty text has none."""
        parts = [list(slices(t or "")) for t in texts]
        encoded = iter(self._encode_short([p for ps in parts for p in ps]))
        return [b"".join(itertools.islice(encoded, len(ps))) for ps in parts]

    def _encode_short(self, texts: list[str]) -> list[bytes]:
        split = [self._words(t) for t in texts]
        needed = set().union(*split)
        if len(self.words) > self.max_words:
            self.words = {word: self.words[word] for word in needed & self.words.keys()}
        new = list(needed.difference(self.words))
        self.words.update(zip(new, self._library(new), strict=True))
        return [b"".join(map(self.words.__getitem__, words)) for words in split]


@functools.cache
def text_encoder(tokenizer_file: str, max_words: int = 400_000) -> TextEncoder:
    """One encoder per Python worker and file, so that its cache serves all tasks."""
    return TextEncoder(tokenizer_file, max_words)
