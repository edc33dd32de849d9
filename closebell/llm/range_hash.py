"""64-bit hashes of many ranges of a sequence at once."""

from __future__ import annotations

import functools

import numpy as np

_MASK = (1 << 64) - 1


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit numbers over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@functools.cache
def _powers(base: int, bits: int) -> np.ndarray:
    """The first 2**bits powers of an odd number modulo 2**64."""
    powers = np.ones(1, np.uint64)
    for done in range(bits):
        powers = np.concatenate([powers, powers * np.uint64(pow(base, 1 << done, 1 << 64))])
    return powers


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """A hash of each `values[start:end]`; equal ranges have equal hashes wherever they lie.

    `values` are well-spread unsigned 64-bit numbers. A range's polynomial is the
    difference of two running sums, moved back to its start.
    """
    base = (0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019 * 2 * seed) & _MASK | 1
    bits = max(len(values), 1).bit_length()
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(base, bits)[: len(values)], out=sums[1:])
    back = _powers(pow(base, -1, 1 << 64), bits)
    return mixed((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))
