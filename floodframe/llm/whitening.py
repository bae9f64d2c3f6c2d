"""Principal components of vectors, each scaled to unit variance.

Golub-Kahan-Lanczos bidiagonalisation of the centred rows X.  Each step reads the rows once
and multiplies them by a vector, and the result by the transposed rows.  Left vectors have as
many entries as there are rows and are never stored: each is X times a short vector, which
suffices to keep every new one orthogonal to all earlier ones.  The singular values of the
small bidiagonal matrix are the deviations along the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Relative size below which a number counts as rounding error.
_TINY = 1e-13
#: A component with less than this share of the largest deviation has no variance of its own.
_FLAT = 1e-10


@dataclass(frozen=True)
class Whitening:
    """Means and leading components of vectors, the largest variance first."""

    count: int
    sums: np.ndarray         # of each dimension
    components: np.ndarray   # a unit vector in each row
    variances: np.ndarray    # along each component
    total: float             # variance of all dimensions together

    def centred(self, rows: np.ndarray) -> np.ndarray:
        # Whole numbers are subtracted without rounding.
        return (rows * float(self.count) - self.sums) / self.count

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ (self.components / np.sqrt(self.variances)[:, None]).T


def usable(vector: Column, limit: float = 2.0 ** 40) -> Column:
    """Whether a vector is not null and holds only numbers of size below ``limit``."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit)), F.lit(False))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _summed(rows: DataFrame, of_rows: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum, over all blocks of rows, of the numbers that each block gives."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = of_rows(_matrix(batch.column("vector")))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total)],
                                             ["place", "value"])

    found = rows.select("vector").mapInArrow(add, "place int, value double").groupBy("place").agg(
        F.sum("value").alias("value")).collect()
    return np.array([row.value for row in sorted(found)])


def _orthogonal(vector: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """What is left of a vector without its part along orthonormal others."""
    if others:
        basis = np.array(others)
        for _ in range(2):
            vector = vector - basis.T @ (basis @ vector)
    return vector


def fit_whitening(rows: DataFrame, most: int = 8) -> Whitening | None:
    """Up to ``most`` leading components of column ``vector``, whose arrays all have one length and no nulls.

    Components along which the rows do not vary are left out; there may be none.  Steps go on
    until the components no longer change and what variance is left unexplained is
    less than theirs, so that equal variances are all found.  None if there are no rows.
    Each step reads the rows once; write them to a table first.
    """
    dims = rows.select(F.posexplode("vector").alias("place", "x")).groupBy("place").agg(
        F.count("x").alias("n"), F.sum("x").alias("sum")).collect()
    if not dims:
        return None
    count, sums = dims[0].n, np.array([row["sum"] for row in sorted(dims)], np.float64)
    plain = Whitening(count, sums, np.zeros((0, sums.size)), np.zeros(0), 0.0)

    def both_products(vector: np.ndarray) -> tuple[np.ndarray, float]:
        """X'Xv and the squared length of Xv."""
        def of_rows(block: np.ndarray) -> np.ndarray:
            block = plain.centred(block)
            left = block @ vector
            return np.append(left @ block, left @ left)
        found = _summed(rows, of_rows)
        return found[:-1], float(found[-1])

    spread = float(_summed(rows, lambda block: np.array([(plain.centred(block) ** 2).sum()]))[0])
    random = np.random.default_rng(0)
    rights: list[np.ndarray] = []      # v, orthonormal
    lefts: list[np.ndarray] = []       # w, where Xw is the left vector u
    back: list[np.ndarray] = []        # X'u
    diagonal, above = [], []
    right = random.standard_normal(sums.size)
    right /= np.linalg.norm(right)
    values, turned = np.zeros(0), np.zeros((0, 0))
    while spread > 0 and len(rights) < sums.size:
        left = right - sum((float(z @ right) * w for z, w in zip(back, lefts, strict=True)), np.zeros(sums.size))
        for _ in range(3):  # once more while rounding has left a part along earlier vectors
            product, square = both_products(left)
            along = [float(w @ product) for w in lefts]
            if max(map(abs, along), default=0.0) <= _TINY * square ** 0.5 * spread ** 0.5 / 10:
                break
            left = left - sum(part * w for part, w in zip(along, lefts, strict=True))
        length = square ** 0.5
        rights.append(right)
        if length <= _TINY * 10 * spread ** 0.5:  # the rows do not vary in this direction
            length, left, product = 0.0, np.zeros(sums.size), np.zeros(sums.size)
        else:
            left, product = left / length, product / length
        lefts.append(left)
        back.append(product)
        diagonal.append(length)
        right = _orthogonal(product, rights)
        rest = float(np.linalg.norm(right))
        if rest <= _TINY * 10 * spread ** 0.5:  # start anew beside what has been found
            rest, right = 0.0, _orthogonal(random.standard_normal(sums.size), rights)
        right = right / max(np.linalg.norm(right), 1e-300)
        small = np.diag(diagonal) + np.diag(above, 1)
        above.append(rest)
        turns, values, turned = np.linalg.svd(small)
        wanted = min(most, sums.size)
        unseen = spread - float((values ** 2).sum())
        settled = rest * np.abs(turns[-1, :wanted]).max() <= _TINY * values[0]
        if settled and (unseen <= _TINY * spread or len(values) >= wanted and unseen < values[wanted - 1] ** 2):
            break
    kept = int((values[:most] > _FLAT * values.max(initial=0)).sum())
    components = turned[:kept] @ np.array(rights) if kept else plain.components
    return Whitening(count, sums, components, values[:kept] ** 2 / count, spread / count)


def identity_error(rows: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened rows is from the identity, at its worst entry."""
    size = len(model.variances)

    def of_rows(block: np.ndarray) -> np.ndarray:
        block = model.whitened(block)
        return np.concatenate([block.sum(0), (block.T @ block).ravel()])

    if not size:
        return 0.0
    found = _summed(rows, of_rows) / model.count
    covariance = found[size:].reshape(size, size) - np.outer(found[:size], found[:size])
    return float(np.abs(covariance - np.eye(size)).max())


def whiten(rows: DataFrame, model: Whitening, key: str) -> DataFrame:
    """Columns ``key``, ``vector`` and ``whitened``: the row's place along each component, in deviations."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(model.variances)
        for batch in batches:
            found = model.whitened(_matrix(batch.column("vector"))).ravel() if batch.num_rows else np.zeros(0)
            offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * size
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, found)],
                                             [key, "vector", "whitened"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(key, "vector").mapInArrow(place, f"`{key}` {kind}, vector array<double>, whitened array<double>")


def squared_deviation(vector: Column, model: Whitening) -> Column:
    """The sum of (n x - S)**2 over the dimensions of whole numbers x, S being their sum over n rows.

    Exact, and null where it exceeds a long.
    """
    sums = F.array(*(F.lit(int(one)) for one in model.sums))
    apart = F.zip_with(vector, sums, lambda x, total: F.lit(model.count) * x.cast("long") - total)
    return F.aggregate(apart, F.lit(0).cast("long"), lambda so_far, x: F.try_add(so_far, F.try_multiply(x, x)))
