"""Sets of hashed word shingles, computed for many texts at once."""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_DRAWS = np.random.default_rng(5)
_BYTE = _DRAWS.integers(0, 1 << 64, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_PLACE = np.uint64(0x9E3779B97F4A7C15)  # spreads positions over 64 bits: 2**64 / golden ratio
_ORDER = _DRAWS.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word (a run without white space) and the ``n + 1`` offsets of each text's words."""
    letter = ~_SPACE[data]
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    edge = at[:-1][np.diff(at) > 0]
    first[edge] = letter[edge]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    place = np.arange(len(data), dtype=np.uint64)
    place -= np.repeat(np.append(0, starts).astype(np.uint64), np.diff(np.concatenate([[0], starts, [len(data)]])))
    # each (byte, place in its word) is mixed alone, so that their sum names the word
    parts = np.where(letter, _mixed(_BYTE[data] + place * _PLACE), np.uint64(0))
    return _mixed(np.add.reduceat(parts, starts)), np.searchsorted(starts, at)


def shingle_sets(data: np.ndarray, at: np.ndarray, size: int = 5) -> list[np.ndarray]:
    """Each text's distinct ``size``-word shingles as ascending hashes.

    A text with fewer words has its whole word sequence as one shingle; without words the set is empty.
    """
    words, bounds = word_hashes(data, at)
    joined = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for k in range(size):
        joined += words[k : len(words) - size + 1 + k] * _ORDER[k]
    joined = _mixed(joined)
    found = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= size:
            found.append(np.unique(joined[a : b - size + 1]))
        else:
            short = (words[a:b] * _ORDER[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            found.append(_mixed(np.full(min(b - a, 1), short, np.uint64)))
    return found
