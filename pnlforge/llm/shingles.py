"""Hashes of words and word shingles, computed on whole texts at once."""

from __future__ import annotations

import numpy as np

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.array([b + 33 if 65 <= b <= 90 else b + 1 for b in range(256)], dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, size: int) -> np.ndarray:
    """``base`` to the power 0, 1, ... modulo 2**64, kept for the longest text so far."""
    known = _powers.get(base)
    if known is None or len(known) < size:
        steps = np.full(max(size, 1 << 14), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:size]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word between ASCII white space, A-Z read as a-z, in order."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate(([True], _SPACE[raw], [True]))))
    if not len(edges):
        return np.zeros(0, dtype=np.uint64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_LOWER[raw] * powers(_MULTIPLIER, len(raw)), dtype=np.uint64)))
    starts, ends = edges[::2], edges[1::2]
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(raw) + 1)[starts])


def shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words, by place; a shorter text is one run, an empty one none."""
    words = word_hashes(text)
    size = min(size, len(words))
    if not size:
        return words
    total = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for at in range(size):
        total = mix(total + words[at:len(words) - size + 1 + at])
    return total
