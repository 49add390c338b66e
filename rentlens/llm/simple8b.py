"""Simple-8b: runs of small integers packed into 64-bit words.

The top four bits of a word select how many equally wide values its other 60
bits hold. Values of more than 20 bits escape: their place in the words holds 0
and they are stored beside them with their position.
"""

from __future__ import annotations

import numpy as np

#: Bits per value by selector; a word holds 60 // bits values.
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20])
COUNTS = 60 // WIDTHS


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, positions of escaped values, escaped values)."""
    return encode_all([values])[0]


def encode_all(arrays: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``encode`` of each array. All are laid in a row, with room for a whole word of zeros after each."""
    sizes = np.array([len(values) for values in arrays])
    ends = np.cumsum(sizes + COUNTS[0])
    firsts = ends - sizes - COUNTS[0]
    plain = np.zeros(ends[-1] + COUNTS[0], np.uint64)
    for values, first in zip(arrays, firsts):
        plain[first:first + len(values)] = values
    escaped = np.flatnonzero(plain >> np.uint64(WIDTHS[-1]))
    beside = plain[escaped]
    plain[escaped] = 0
    narrow = plain.astype(np.int32)
    selectors = np.full(ends[-1], len(WIDTHS) - 1, np.uint8)
    for selector in range(len(WIDTHS) - 2, -1, -1):
        count = COUNTS[selector]
        too_wide = np.concatenate([np.zeros(1, np.int32), np.cumsum(narrow >= 1 << WIDTHS[selector], dtype=np.int32)])
        selectors[too_wide[count:count + ends[-1]] == too_wide[:ends[-1]]] = selector
    starts, counts, steps = [], [0], COUNTS[selectors].tolist()
    for at, end in zip(firsts.tolist(), (firsts + sizes).tolist()):
        while at < end:
            starts.append(at)
            at += steps[at]
        counts.append(len(starts))
    starts = np.array(starts, np.int64)
    chosen = selectors[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(chosen):
        places, slots = chosen == selector, np.arange(COUNTS[selector])
        held = plain[starts[places][:, None] + slots] << (slots * WIDTHS[selector]).astype(np.uint64)
        words[places] |= np.bitwise_or.reduce(held, axis=1)
    places = np.searchsorted(escaped, np.append(firsts, ends[-1])).tolist()
    return [(words[counts[i]:counts[i + 1]], escaped[places[i]:places[i + 1]] - first, beside[places[i]:places[i + 1]])
            for i, first in enumerate(firsts)]


def decode(words: np.ndarray, count: int, positions: np.ndarray, escaped: np.ndarray) -> np.ndarray:
    """The first ``count`` values of ``words``, with escaped ones put back."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[selectors])
    values = np.zeros(ends[-1] if len(ends) else 0, np.uint64)
    for selector in np.unique(selectors):
        places, slots = selectors == selector, np.arange(COUNTS[selector])
        mask = np.uint64((1 << int(WIDTHS[selector])) - 1)
        held = (words[places][:, None] >> (slots * WIDTHS[selector]).astype(np.uint64)) & mask
        values[(ends[places] - COUNTS[selector])[:, None] + slots] = held
    values = values[:count]
    values[positions] = escaped
    return values
