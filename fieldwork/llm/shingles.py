"""Sets of word shingles, hashed for whole batches of texts at once."""

from __future__ import annotations

import numpy as np

from fieldwork.llm.spans import mixed, span_hashes

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256)
_LOWER[ord("A") : ord("Z") + 1] += 32
_VALUES = mixed(_LOWER.astype(np.uint64) + np.uint64(1))
_FOLD = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the ``size``-word shingles of every text, and each text's bounds in them.

    ``data`` holds the texts' UTF-8 bytes, ``offsets`` their bounds. Words are what stands
    between blanks and the control characters from tab to carriage return; A-Z are
    lower-cased. A text with fewer words is one shingle, a text without words has none.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) & ~cut
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero((~inside | cut)[1:] & inside[:-1]) + 1
    words = span_hashes(_VALUES[data], starts, ends)
    first = np.searchsorted(starts, offsets)
    counts = np.diff(first)
    at = np.arange(len(words))
    at = at[at + size <= np.repeat(first[1:], counts)]
    found = np.full(len(at), size, np.uint64)
    for k in range(size):
        found = found * _FOLD + words[at + k]
    found = mixed(found)
    sizes = np.maximum(counts - size + 1, 0)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        single = counts[short].astype(np.uint64)
        for k in range(size - 1):
            more = counts[short] > k
            single[more] = single[more] * _FOLD + words[first[short[more]] + k]
        found = np.insert(found, np.cumsum(sizes)[short], mixed(single))
        sizes[short] = 1
    return found, np.concatenate([[0], np.cumsum(sizes)])
