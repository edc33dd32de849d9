"""Matching statistics of word sequences against all substrings of earlier ones."""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence


class SuffixAutomaton:
    """The smallest automaton that accepts every run of words of the sequences added to it."""

    def __init__(self):
        self.steps: list[dict[Hashable, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]

    def _state(self, length: int, steps: dict[Hashable, int], link: int) -> int:
        self.lengths.append(length)
        self.steps.append(steps)
        self.links.append(link)
        return len(self.links) - 1

    def add(self, words: Sequence[Hashable]) -> None:
        last = 0
        for word in words:
            last = self._extend(last, word)

    def _extend(self, last: int, word: Hashable) -> int:
        steps, links, lengths = self.steps, self.links, self.lengths
        known = steps[last].get(word)
        if known is not None:  # an earlier sequence goes on like this one
            return known if lengths[known] == lengths[last] + 1 else self._split(last, word, known)
        new = self._state(lengths[last] + 1, {}, 0)
        while last >= 0 and word not in steps[last]:
            steps[last][word] = new
            last = links[last]
        if last >= 0:
            known = steps[last][word]
            links[new] = known if lengths[known] == lengths[last] + 1 else self._split(last, word, known)
        return new

    def _split(self, last: int, word: Hashable, known: int) -> int:
        """Give the runs of `known` that end a shorter context a state of their own."""
        copy = self._state(self.lengths[last] + 1, self.steps[known].copy(), self.links[known])
        self.links[known] = copy
        while last >= 0 and self.steps[last].get(word) == known:
            self.steps[last][word] = copy
            last = self.links[last]
        return copy

    def match(self, words: Sequence[Hashable]) -> Iterator[int]:
        """For each word, the length of the longest run ending there that an added sequence contains."""
        steps, links, lengths = self.steps, self.links, self.lengths
        state = length = 0
        for word in words:
            while state and word not in steps[state]:
                state = links[state]
                length = lengths[state]
            if word in steps[state]:
                state = steps[state][word]
                length += 1
            yield length
