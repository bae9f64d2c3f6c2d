"""Vectorised word splitting and hashing over UTF-8 text buffers.

A word is a run of ASCII letters and digits and of characters beyond ASCII; A-Z
count as a-z.  In UTF-8 every byte of a character beyond ASCII is at least 0x80, so
words can be found on bytes alone.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from floodframe.llm.common import STEP_BYTES

_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTES = np.arange(256)
_LETTER = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
_UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
#: Each byte of a word in lower case, 0 for bytes outside words.
FOLDED = np.where(_LETTER, _BYTES, np.where(_UPPER, _BYTES + 32, 0)).astype(np.uint8)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=4)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash multiplier modulo 2**64 and their inverses."""
    inverse = pow(_MULTIPLIER, -1, 1 << 64)
    out = []
    for base in (_MULTIPLIER, inverse):
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        out.append(np.multiply.accumulate(factors))
    return out[0], out[1]


def _hash_step(folded: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    forward, back = powers(1 << max(int(folded.size).bit_length(), 20))
    sums = np.empty(folded.size + 1, np.uint64)
    sums[0] = 0
    np.cumsum(folded * forward[: folded.size], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * back[starts])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit hash of every word, and each row's first word number.

    Long buffers are taken in steps that end between words, so that temporary arrays
    stay small however long a text is.
    """
    edge = np.zeros(data.size + 1, bool)
    edge[offsets] = True
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    first = 0
    while first < data.size:
        last = min(first + STEP_BYTES, data.size)
        while last < data.size:  # move on to a byte outside words or to a row's start
            ahead = slice(last, last + STEP_BYTES)
            stops = np.flatnonzero((FOLDED[data[ahead]] == 0) | edge[ahead][: data[ahead].size])
            if stops.size:
                last += int(stops[0])
                break
            last = min(last + STEP_BYTES, data.size)
        folded = FOLDED[data[first:last]]
        inside = np.zeros(folded.size + 2, bool)
        inside[1:-1] = folded != 0
        cut = edge[first: last + 1]
        starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        found.append((starts + first, ends + first, _hash_step(folded, starts, ends)))
        first = last
    if not found:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(0, np.uint64), np.zeros(offsets.size, np.int64)
    starts, ends, hashes = (np.concatenate(part) for part in zip(*found, strict=True))
    return starts, ends, hashes, np.searchsorted(starts, offsets)
