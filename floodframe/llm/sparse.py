"""Sparse incidence matrices as compressed rows, and their products."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Products of entries that are held at once.
_MOST_TERMS = 4 << 20


@dataclass(frozen=True)
class Rows:
    """A matrix of zeros and ones: ``columns[starts[i]: starts[i + 1]]`` are the ones of row i."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    @property
    def height(self) -> int:
        return self.starts.size - 1

    def transposed(self) -> Rows:
        rows = np.repeat(np.arange(self.height), np.diff(self.starts))
        starts = np.zeros(self.width + 1, np.int64)
        np.cumsum(np.bincount(self.columns, minlength=self.width), out=starts[1:])
        return Rows(starts, rows[np.argsort(self.columns, kind="stable")], self.height)


def ranges(firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``firsts[i]``, ``firsts[i] + 1``, ... for each i in turn, ``sizes[i]`` of them."""
    ends = np.cumsum(sizes)
    return np.repeat(firsts - ends + sizes, sizes) + np.arange(ends[-1] if ends.size else 0)


def product(left: Rows, right: Rows) -> Rows:
    """Where left times right is not zero.

    Gustavson's way: row i of the result joins the rows of ``right`` that row i of ``left``
    names.  Rows are taken in blocks whose terms fit in memory; a single row may exceed that.
    """
    terms = np.zeros(left.columns.size + 1, np.int64)
    np.cumsum(np.diff(right.starts)[left.columns], out=terms[1:])
    before = terms[left.starts]
    sizes, columns, first = [np.zeros(1, np.int64)], [np.zeros(0, np.int64)], 0
    while first < left.height:
        last = max(int(np.searchsorted(before, before[first] + _MOST_TERMS, side="right")) - 1, first + 1)
        named = left.columns[left.starts[first]: left.starts[last]]
        rows = np.repeat(np.arange(last - first), np.diff(before[first: last + 1]))
        keys = rows * right.width + right.columns[ranges(right.starts[named], np.diff(right.starts)[named])]
        keys.sort()
        keys = keys[np.diff(keys, prepend=-1) > 0]
        sizes.append(np.bincount(keys // right.width, minlength=last - first))
        columns.append(keys % right.width)
        first = last
    return Rows(np.cumsum(np.concatenate(sizes)), np.concatenate(columns), right.width)
