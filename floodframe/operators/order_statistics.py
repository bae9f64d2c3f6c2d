"""Moments and exact values at given ranks of many columns, in a fixed number of scans and without sorting.

Radix selection: doubles are turned into 64-bit keys of the same order, and each scan counts,
for every rank still sought, the next bits of the keys that begin as the rank's does.  The
counts say which bits come next.  Each task counts whole columns at once and passes on one
row for each group of bits that occurs, never a row for each value.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

#: Bits of a key that each scan counts: 64 in all.
SCAN_BITS = (13, 13, 13, 13, 12)
_ALL_BUT_SIGN = np.int64(2 ** 63 - 1)
_SIGN = np.uint64(2 ** 63)


def _numbers(column: pa.Array) -> np.ndarray:
    """The values of a column without nulls, NaN and negative zeros."""
    values = column.drop_null().to_numpy(zero_copy_only=False)
    return values[~np.isnan(values)] + 0.0


def _as_doubles(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    return df.select(*[value.cast("double").alias(f"v{i}") for i, value in enumerate(columns.values())])


def _keys(values: np.ndarray) -> np.ndarray:
    """Unsigned integers in the order of the doubles."""
    bits = values.view(np.int64)
    return (bits ^ ((bits >> 63) & _ALL_BUT_SIGN)).view(np.uint64) ^ _SIGN


def _value(key: int) -> float:
    bits = np.array([key], np.uint64) ^ _SIGN
    signed = bits.view(np.int64)
    return float((signed ^ ((signed >> 63) & _ALL_BUT_SIGN)).view(np.float64)[0])


def _next_bits(values: DataFrame, starts: list[tuple[int, int]], done: int, bits: int) -> list[np.ndarray]:
    """How often which next bits occur, for each start: a column and the first ``done`` bits."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(starts), 1 << bits), np.int64)
        for batch in batches:
            keys: dict[int, np.ndarray] = {}
            for i, (column, start) in enumerate(starts):
                if column not in keys:
                    keys = {column: _keys(_numbers(batch.column(column)))}
                own = keys[column]
                if done:
                    own = own[own >> np.uint64(64 - done) == start]
                own = (own >> np.uint64(64 - done - bits)) & np.uint64((1 << bits) - 1)
                counts[i] += np.bincount(own.astype(np.int64), minlength=1 << bits)
        start, group = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(start.astype(np.int32)), pa.array(group.astype(np.int32)),
                                          pa.array(counts[start, group])], ["start", "bits", "n"])

    rows = values.mapInArrow(count, "start int, bits int, n long").groupBy("start", "bits").agg(F.sum("n").alias("n"))
    table = rows.toArrow()  # as many rows as there are groups of bits, at most
    found = np.zeros((len(starts), 1 << bits), np.int64)
    found[table["start"].to_numpy(), table["bits"].to_numpy()] = table["n"].to_numpy()
    return list(found)


def values_at_column_ranks(df: DataFrame, columns: dict[str, Column],
                           ranks: Callable[[int], list[int]]) -> dict[str, list[float]]:
    """For each numeric column, its values at ``ranks(n)`` (from 0), n being its number of values.

    Null and NaN are no values, and a negative zero is zero.
    """
    values = _as_doubles(df, columns)
    wanted: list[list[int]] = []
    # For each rank sought: its column, the bits known so far, and its rank among keys that begin so.
    sought: dict[tuple[int, int], tuple[int, int]] = {}
    done = 0
    for bits in SCAN_BITS:
        starts = sorted({(column, known) for (column, _), (known, _) in sought.items()} if done
                        else {(i, 0) for i in range(len(columns))})
        found = _next_bits(values, starts, done, bits)
        if not done:
            wanted = [ranks(int(counts.sum())) for counts in found]
            sought = {(i, rank): (0, rank) for i, own in enumerate(wanted) for rank in own}
        number = {start: i for i, start in enumerate(starts)}
        for (column, rank), (known, left) in sought.items():
            up_to = np.cumsum(found[number[column, known]])
            group = int(np.searchsorted(up_to, left, side="right"))
            sought[column, rank] = (known << bits | group, left - int(up_to[group - 1] if group else 0))
        done += bits
    return {name: [_value(sought[i, rank][0]) for rank in wanted[i]] for i, name in enumerate(columns)}


def column_moments(df: DataFrame, columns: dict[str, Column]) -> dict[str, tuple[int, float, float, float, float]]:
    """Number, mean, sum of squared distances from the mean, least and largest value of each column.

    One scan gives the means, another the distances.  Columns without values have NaN.
    """
    values = _as_doubles(df, columns)

    def totals(of_column: Callable[[int, np.ndarray], tuple[float, float, float]]) -> dict[int, Row]:
        def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own = [_numbers(column) for column in batch.columns]
                with np.errstate(all="ignore"):  # infinities give infinities or NaN
                    rows = [(i, part.size, *of_column(i, part)) for i, part in enumerate(own) if part.size]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(part) for part in zip(*rows, strict=True)],
                                                     ["place", "n", "total", "low", "high"])
        rows = values.mapInArrow(total, "place long, n long, total double, low double, high double")
        return {row.place: row for row in rows.groupBy("place").agg(
            F.sum("n").alias("n"), F.sum("total").alias("total"), F.min("low").alias("low"),
            F.max("high").alias("high")).collect()}

    first = totals(lambda i, own: (own.sum(), own.min(), own.max()))
    means = [first[i].total / first[i].n if i in first else np.nan for i in range(len(columns))]
    second = totals(lambda i, own: (((own - means[i]) ** 2).sum(), 0.0, 0.0))
    return {name: (first[i].n, means[i], second[i].total, first[i].low, first[i].high) if i in first
            else (0, *[np.nan] * 4) for i, name in enumerate(columns)}
