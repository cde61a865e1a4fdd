"""Hashes of words and of runs of words, for one text at a time inside a task."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

FACTOR = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` consecutive words, given the hashes of the words."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    # runs of 1, 2, 4, ... words; those that make up n are chained
    run, width, found, done = words, 1, None, 0
    factor = FACTOR
    with np.errstate(over="ignore"):
        while True:
            if n & width:
                tail = run[done:] if done else run
                found = tail if found is None else found[:len(tail)] * factor + tail[:len(found)]
                done += width
            if done == n:
                break
            run = run[:-width] * factor + run[width:]
            width, factor = 2 * width, factor * factor
        found = found[:len(words) - n + 1]
        found = (found ^ (found >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return found ^ (found >> np.uint64(29))


def shingle_set(text: bytes | None, n: int) -> np.ndarray:
    """The sorted distinct hashes of a text's ``n``-word shingles.

    A-Z count as a-z, and words are divided by ASCII white space. A shorter text is
    one shingle, and a text without words has none.
    """
    words = word_hashes((text or b"").lower().split())
    return np.unique(run_hashes(words, min(n, len(words)))) if len(words) else words
