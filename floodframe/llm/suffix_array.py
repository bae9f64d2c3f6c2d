"""Suffix arrays of byte strings by induced sorting, in whole-array steps.

Suffixes are classified as smaller or larger than their successor.  The stretches between
leftmost smaller ones are named by their order, and the string of names is sorted by the
same function.  That orders the leftmost smaller suffixes, which induce the order of all
others, bucket by bucket.  A step handles all suffixes of a bucket whose order is known, so
the work stays linear and runs in numpy.
"""

from __future__ import annotations

import math

import numpy as np

from floodframe.llm.words import mixed, powers

#: Names beyond this number are written as two digits.
_LETTERS = 512


def window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes at every place that has so many."""
    if data.size < size:
        return np.zeros(0, np.uint64)
    forward, back = powers(1 << max(int(data.size).bit_length(), 20))
    sums = np.zeros(data.size + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * forward[: data.size], out=sums[1:])
    return mixed((sums[size:] - sums[:-size]) * back[: data.size - size + 1])


def span_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the values from each start to its stop."""
    forward, back = powers(1 << max(int(data.size).bit_length(), 20))
    sums = np.zeros(data.size + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * forward[: data.size], out=sums[1:])
    return mixed((sums[stops] - sums[starts]) * back[starts])


def _smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the end mark (0) is."""
    place = np.arange(text.size, dtype=np.int32)
    differs = np.append(text[:-1] != text[1:], True)
    # Equal neighbours share the type of the place where their run ends.
    end = np.minimum.accumulate(np.where(differs, place, np.int32(text.size))[::-1])[::-1]
    return np.append(text[:-1] < text[1:], True)[end]


def _spread(chars: np.ndarray, letters: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stable order by character, each one's rank among equals, and the counts."""
    order = np.argsort(chars, kind="stable")
    counts = np.bincount(chars, minlength=letters)
    first = np.cumsum(counts) - counts
    return order, np.arange(chars.size) - first[chars[order]], counts


def _induced(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones in order within buckets."""
    counts = np.bincount(text)
    letters = counts.size
    ends = np.cumsum(counts)
    heads, tails = ends - counts, ends.copy()
    found = np.full(text.size, -1, np.int32)
    by_char = np.argsort(text[seeds], kind="stable")
    seeds = seeds[by_char]
    edges = np.searchsorted(text[seeds], np.arange(letters + 1))
    used = np.flatnonzero(counts)

    def place(suffixes: np.ndarray) -> None:
        before = suffixes[suffixes > 0] - 1
        before = before[~smaller[before]]
        if before.size:
            order, rank, n = _spread(text[before], letters)
            before = before[order]
            found[heads[text[before]] + rank] = before
            heads[:] += n

    for char in used.tolist():  # larger suffixes, from the smallest up
        at = ends[char] - counts[char]
        while at < heads[char]:
            at, part = heads[char], found[at: heads[char]]
            place(part)
        place(seeds[edges[char]: edges[char + 1]])

    for char in used[::-1].tolist():  # smaller suffixes, from the largest down
        at, larger = ends[char], heads[char]
        while True:
            if at > tails[char]:
                part, at = found[tails[char]: at][::-1], tails[char]
            elif larger is not None:
                part, larger = found[ends[char] - counts[char]: larger][::-1], None
            else:
                break
            before = part[part > 0] - 1
            before = before[smaller[before]]
            if before.size:
                order, rank, n = _spread(text[before], letters)
                before = before[order]
                found[tails[text[before]] - 1 - rank] = before
                tails -= n
        if char == 0:
            found[0] = text.size - 1
    return found


def _names(text: np.ndarray, leftmost: np.ndarray, rough: np.ndarray) -> np.ndarray:
    """The rank of each stretch from one leftmost smaller suffix to the next, equal ones alike.

    ``rough`` holds all suffixes, with the leftmost smaller ones in the order of their stretches.
    """
    number = np.full(text.size, -1, np.int32)
    number[leftmost] = np.arange(leftmost.size)
    own = number[rough]
    own = own[own >= 0]
    size = np.append(np.diff(leftmost) + 1, 1)
    content = span_hashes(text, leftmost, leftmost + size)
    new = (content[own][1:] != content[own][:-1]) | (size[own][1:] != size[own][:-1])
    names = np.empty(leftmost.size, np.int64)
    names[own] = np.concatenate([[0], np.cumsum(new)])
    return names


def _sorted_suffixes(text: np.ndarray) -> np.ndarray:
    """Places of all suffixes in order; ``text`` ends with its only 0."""
    smaller = _smaller(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if leftmost.size > 1:
        names = _names(text, leftmost, _induced(text, smaller, leftmost))
        kinds = int(names.max()) + 1
        if kinds == names.size:
            order = np.argsort(names)
        else:
            # Two digits a name keep the buckets few, as long as the string still gets shorter.
            digits = 2 if kinds > _LETTERS and 2 * names.size + 1 < text.size else 1
            base = math.isqrt(kinds - 1) + 1 if digits == 2 else kinds
            reduced = np.zeros(digits * names.size + 1, np.int16 if base < 1 << 15 else np.int32)
            reduced[:-1:digits] = names // base + 1 if digits == 2 else names + 1
            if digits == 2:
                reduced[1:-1:2] = names % base + 1
            order = _sorted_suffixes(reduced)[1:]
            order = order[order % digits == 0] // digits
        leftmost = leftmost[order]
    return _induced(text, smaller, leftmost)


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Places of all suffixes of the bytes ``data``, in order."""
    return _sorted_suffixes(np.append(data.astype(np.int16) + np.int16(1), np.int16(0)))[1:]  # the end mark is below all bytes


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each place, how many bytes its suffix shares with the one before it in ``order``.

    If the bytes in front of both suffixes are equal too, the value is one less than at the
    place before.  Only the other places are compared, eight bytes at a time.
    """
    size = data.size
    previous = np.full(size, -1, np.int64)
    previous[order[1:]] = order[:-1]
    place = np.arange(size)
    follows = (previous > 0) & (place > 0)
    follows[follows] = data[place[follows] - 1] == data[previous[follows] - 1]
    words = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(8, np.uint8)), 8)
    words = np.ascontiguousarray(words).view("<u8").ravel()
    own = np.flatnonzero(~follows & (previous >= 0))
    other, shared, still = previous[own], np.zeros(own.size, np.int64), np.arange(own.size)
    while still.size:
        a, b = own[still] + shared[still], other[still] + shared[still]
        differ = words[a] ^ words[b]
        low = differ & (~differ + np.uint64(1))  # the lowest bit that differs lies in the first such byte
        same = np.where(differ == 0, 8, np.frexp(low.astype(np.float64))[1].clip(1) - 1 >> 3)
        left = size - np.maximum(a, b)
        shared[still] += np.minimum(same, left)
        still = still[(same == 8) & (left > 8)]
    ends = np.zeros(size, np.int64)
    ends[own] = own + shared
    last = np.maximum.accumulate(np.where(follows, 0, place))
    return ends[last].clip(place) - place


def repeated_windows(data: np.ndarray, edges: np.ndarray, size: int) -> np.ndarray:
    """Whether the ``size`` bytes at each place occur at another place.

    ``data`` holds several strings, the first places of which are ``edges[:-1]``; bytes that
    run over the end of a string count as no window.  Suffixes that share ``size`` bytes are
    neighbours in the suffix array.
    """
    if data.size < size:
        return np.zeros(data.size, bool)
    whole = np.repeat(edges[1:], np.diff(edges)) - np.arange(data.size) >= size
    order = suffix_array(data)
    group = np.cumsum(common_prefixes(data, order)[order] < size)
    windows = np.bincount(group, weights=whole[order])
    repeated = np.empty(data.size, bool)
    repeated[order] = windows[group] > 1
    return repeated & whole
