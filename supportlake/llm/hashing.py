"""Vectorised 64-bit hashing of words and word shingles, shared by the operators on texts."""

from __future__ import annotations

import numpy as np
import xxhash

_POSITION = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                      0x85EBCA77C2B2AE63], dtype=np.uint64)
SHINGLE_WORDS = len(_POSITION)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (multiply and xor-shift)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_shingles(text: bytes | None) -> np.ndarray:
    """Sorted distinct hashes of a text's five-word shingles.

    Letters A-Z are lower-cased and words are runs without ASCII white space
    (what ``bytes.lower`` and ``bytes.split`` do). A text of one to four words
    has its whole sequence as its only shingle; one without words has none.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total += hashes[i:len(hashes) - width + 1 + i] * _POSITION[i]
    return np.unique(mix(total))
