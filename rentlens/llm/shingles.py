"""Word shingles of a text as 64-bit hashes, for tasks that compare texts by their sets of shingles."""

from __future__ import annotations

import numpy as np
import xxhash

_ODD = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly: a bijection whose output bits each depend on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word, in text order.

    Words are runs of characters other than the ASCII white space; A-Z are
    lower-cased, other letters stay as they are. Null and blank texts have none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """The distinct shingles of ``width`` consecutive words, as sorted hashes.

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words has an empty set.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    span = min(width, len(words))
    count = len(words) - span + 1
    hashes = np.full(count, span, np.uint64)
    for i in range(span):
        hashes = mix(hashes * np.uint64(_ODD) + words[i:i + count])
    return np.unique(hashes)
