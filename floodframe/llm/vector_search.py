"""Approximate nearest neighbours by inner product, over balanced posting lists.

Vectors get one more component that makes all of them equally long, which turns the
largest inner product into the smallest distance.  Centroids come from a bounded
sample.  Each vector goes to the list of its nearest centroid, and near a border to
other lists as well; a graph over the centroids finds them.  A query reads the lists whose
centroids are not much farther than the nearest one, and the more of them the more lists
there are.  Lists that hold too few candidates do not count as near, and queries that
still lack neighbours are compared with every row.  Long lists are split into blocks that are searched apart, so a list's size
never reaches one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floodframe.llm.common import runs
from floodframe.session import materialized


@dataclass(frozen=True)
class SearchSettings:
    """Sizes of the index; the defaults hold a mean recall above 0.9, on vectors without clusters too."""

    list_vectors: int = 1000     # vectors that a list should hold
    most_lists: int = 4096       # centroids, all in memory
    sample_per_list: int = 40    # vectors that a centroid is fitted on
    border: float = 1.05         # a list within so many times the nearest distance gets a copy
    most_copies: int = 3
    reach: float = 1.6           # lists within so many times the distance of the nearest ones are read
    least_probes: int = 24       # lists that a query may read however few there are
    probe_growth: float = 1.3    # it may read so many times the number of lists to the power 2/3
    block_vectors: int = 4096    # vectors of a list that one task compares at once

    def probes(self, lists: int) -> int:
        """Lists that a query may read: without clusters, its neighbours spread over ever more of them."""
        return min(lists, max(self.least_probes, math.ceil(self.probe_growth * lists ** (2 / 3))))


class CentroidGraph:
    """Centroids joined to their nearest others, searched from the best ones outwards."""

    def __init__(self, centroids: np.ndarray, neighbours: int = 16, pool: int = 32):
        self.centroids = centroids.astype(np.float32)
        self.pool = min(pool, len(centroids))
        near = []
        for first in range(0, len(centroids), 512):
            part = self.centroids[first: first + 512]
            squares = (part ** 2).sum(1)[:, None] + (self.centroids ** 2).sum(1) - 2 * part @ self.centroids.T
            near.append(np.argsort(squares, axis=1, kind="stable")[:, 1: neighbours + 1])
        # One link to the next centroid keeps every centroid within reach of every other.
        ring = (np.arange(len(centroids)) + 1) % len(centroids)
        self.links = np.concatenate([np.concatenate(near), ring[:, None]], axis=1)
        self.entries = np.linspace(0, len(centroids) - 1, self.pool).astype(np.int64)

    def _distances(self, vectors: np.ndarray, lists: np.ndarray) -> np.ndarray:
        return ((self.centroids[lists] - vectors[:, None, :]) ** 2).sum(axis=2)

    def nearest(self, vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` nearest lists found for each vector, and their distances."""
        lists, distances = [], []
        for first in range(0, len(vectors), 256):
            found = self._search(vectors[first: first + 256].astype(np.float32))
            lists.append(found[0][:, :count])
            distances.append(np.sqrt(found[1][:, :count]))
        return np.concatenate(lists), np.concatenate(distances)

    def ranked(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All lists for each vector, nearest first, and their distances."""
        squares = (vectors ** 2).sum(axis=1)[:, None] + (self.centroids ** 2).sum(axis=1) - 2 * vectors @ self.centroids.T
        order = np.argsort(squares, axis=1, kind="stable")
        return order, np.sqrt(np.maximum(np.take_along_axis(squares, order, axis=1), 0))

    def _search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(vectors))
        pool = np.repeat(self.entries[None, :], len(vectors), axis=0)
        far = self._distances(vectors, pool)
        done = np.zeros(pool.shape, bool)
        while True:
            best = np.where(done, np.inf, far).argmin(axis=1)
            active = ~done[rows, best]
            if not active.any():
                break
            done[rows, best] = True
            new = self.links[pool[rows, best]]
            reached = self._distances(vectors, new)
            known = (new[:, :, None] == pool[:, None, :]).any(axis=2) | ~active[:, None]
            known[:, -1] |= (new[:, :-1] == new[:, -1:]).any(axis=1)
            reached[known] = np.inf
            pool = np.concatenate([pool, new], axis=1)
            far = np.concatenate([far, reached], axis=1)
            done = np.concatenate([done, np.isinf(reached)], axis=1)
            order = np.argsort(far, axis=1, kind="stable")[:, : self.pool]
            pool, far, done = (np.take_along_axis(part, order, axis=1) for part in (pool, far, done))
        order = np.argsort(far, axis=1, kind="stable")
        return np.take_along_axis(pool, order, axis=1), np.take_along_axis(far, order, axis=1)


def _fitted(sample: np.ndarray, lists: int, rounds: int = 10) -> np.ndarray:
    """K-means centres of the distinct vectors of a sample."""
    sample = np.unique(sample, axis=0)
    lists = min(lists, len(sample))
    centres = sample[np.random.default_rng(5).permutation(len(sample))[:lists]]
    for _ in range(rounds):
        squares = (centres ** 2).sum(1)
        own = np.concatenate([(squares - 2 * sample[at: at + 4096] @ centres.T).argmin(axis=1)
                              for at in range(0, len(sample), 4096)])
        counts = np.bincount(own, minlength=lists)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def _matrix(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(vectors), -1)


def _lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors in units of the longest, with one more component that makes all of them that long."""
    vectors = vectors / longest
    rest = np.sqrt(np.maximum(1 - (vectors ** 2).sum(axis=1), 0))
    return np.concatenate([vectors, rest[:, None]], axis=1)


def _probed(lists: np.ndarray, distances: np.ndarray, sizes: np.ndarray, enough: int,
            settings: SearchSettings) -> np.ndarray:
    """Which of all lists, nearest first, each query reads.

    Distances are measured against the last of the nearest lists that hold ``enough`` ids
    together, since a few copies with a centroid of their own lie at no distance at all.
    """
    held = np.cumsum(sizes[lists], axis=1)
    needed = np.minimum((held < enough).sum(axis=1), lists.shape[1] - 1)[:, None]
    nth = np.arange(lists.shape[1])
    near = distances <= settings.reach * np.take_along_axis(distances, needed, axis=1) + 1e-6
    return (nth <= needed) | near & (nth < settings.probes(lists.shape[1]))


def _listed(batches: Iterator[pa.RecordBatch], graph: CentroidGraph, longest: float, settings: SearchSettings,
            sizes: np.ndarray | None = None, enough: int = 0) -> Iterator[pa.RecordBatch]:
    """Rows with the lists that they belong to or, given the lists' ``sizes``, read as queries."""
    step = 10_000 if sizes is None else 256  # a query is compared with all centroids
    for batch in (batch.slice(at, step) for batch in batches for at in range(0, batch.num_rows, step)):
        vectors = _matrix(batch.column("vector"))
        if sizes is not None:  # only a query's direction matters
            norms = np.sqrt((vectors ** 2).sum(axis=1))
            placed = np.concatenate([vectors / norms[:, None], np.zeros((len(vectors), 1))], axis=1)
            lists, distances = graph.ranked(placed)
            taken = _probed(lists, distances, sizes, enough, settings)
        else:
            lists, distances = graph.nearest(_lengthened(vectors, longest), settings.most_copies)
            taken = distances <= settings.border * distances[:, :1] + 1e-6
        row, nth = np.nonzero(taken)
        yield pa.RecordBatch.from_arrays(
            [*(column.take(pa.array(row)) for column in batch.columns), pa.array(lists[row, nth])],
            names=[*batch.schema.names, "list"])


def _best(batches: Iterator[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    """The best candidates of one block for each of its queries."""
    for unit in runs(batches, "unit"):
        asks = unit.column("query").to_numpy(zero_copy_only=False).astype(bool)
        if not asks.any() or asks.all():
            continue
        ids, vectors = unit.column("vec_id").to_numpy(), _matrix(unit.column("vector"))
        order = np.argsort(ids[~asks], kind="stable")
        own, candidates = ids[~asks][order], vectors[~asks][order]
        queries, names = vectors[asks], ids[asks]
        columns, firsts = np.arange(len(own)), np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
        repeats = np.diff(firsts, append=len(own))
        for first in range(0, len(queries), 256):
            part, name = queries[first: first + 256], names[first: first + 256]
            digits, scale = np.frexp(part @ candidates.T)
            near = np.ldexp(np.round(digits, 12), scale)  # equal vectors must tie
            near[name[:, None] == own[None, :]] = -np.inf
            if len(firsts) < len(own):  # an id counts once, by its best row
                best = np.repeat(np.maximum.reduceat(near, firsts, axis=1), repeats, axis=1)
                place = np.minimum.reduceat(np.where(near == best, columns, len(own)), firsts, axis=1)
                near[np.repeat(place, repeats, axis=1) != columns] = -np.inf
            top = np.argsort(-near, axis=1, kind="stable")[:, :count]
            row, nth = np.nonzero(np.isfinite(np.take_along_axis(near, top, axis=1)))
            found = top[row, nth]
            yield pa.RecordBatch.from_arrays(
                [pa.array(name[row]), pa.array(own[found]), pa.array((part[row] * candidates[found]).sum(axis=1))],
                names=["query_id", "vec_id", "score"])


def usable(vector: Column) -> Column:
    """Whether a vector is not null or zero and holds finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = 20,
                       settings: SearchSettings | None = None) -> DataFrame:
    """The ``count`` rows found nearest to every query row, by inner product.

    ``vectors`` has ``vec_id`` (an integer) and ``vector`` (an array of floats); ``is_query``
    marks the queries.  Every row is a candidate, but for rows with the query's own id.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id.
    Unusable vectors, null ids and vectors of another than the most common length take no
    part.  Repeated rows count once.  A table without usable vectors gives no rows.
    """
    settings = settings or SearchSettings()
    good = vectors.where(usable(F.col("vector")) & F.col("vec_id").isNotNull())
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    common = good.groupBy(F.size("vector").alias("size")).agg(
        F.count("*").alias("n"), F.max(norm).alias("longest")).orderBy(F.desc("n"), "size").first()
    result = "query_id long, rank int, vec_id long, score double"
    if common is None:
        return vectors.sparkSession.createDataFrame([], result)
    good = good.where(F.size("vector") == common["size"]).select(F.col("vec_id").cast("long"), "vector")
    lists = min(settings.most_lists, math.ceil(common["n"] / settings.list_vectors))
    wanted = lists * settings.sample_per_list
    chosen = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < (2 * wanted / common["n"]) * (1 << 30)
    sample = good.where(chosen).limit(2 * wanted).select("vector").toArrow()["vector"].combine_chunks()
    if not len(sample):
        sample = good.limit(1).select("vector").toArrow()["vector"].combine_chunks()
    graph = CentroidGraph(_fitted(_lengthened(_matrix(sample), common["longest"]), lists))

    element = vectors.schema["vector"].dataType.simpleString()
    def listed(rows: DataFrame, *held: np.ndarray | int) -> DataFrame:
        return rows.mapInArrow(lambda batches: _listed(batches, graph, common["longest"], settings, *held),
                               f"vec_id long, vector {element}, list long")

    postings = materialized(listed(good), "postings")
    blocks = materialized(postings.groupBy("list").agg(
        F.ceil(F.count("*") / settings.block_vectors).cast("int").alias("blocks"),
        F.approx_count_distinct("vec_id").alias("ids")), "blocks")  # one row per centroid
    members = postings.join(F.broadcast(blocks), "list").withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    sizes = np.zeros(len(graph.centroids), np.int64)
    for row in blocks.collect():
        sizes[row["list"]] = row["ids"]

    def best(asked: DataFrame) -> DataFrame:
        asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        units = members.withColumn("query", F.lit(False)).unionByName(asked.withColumn("query", F.lit(True))).select(
            F.xxhash64("list", "block").alias("unit"), "query", "vec_id", "vector")
        found = units.repartition("unit").sortWithinPartitions("unit").mapInArrow(
            lambda batches: _best(batches, count), "query_id long, vec_id long, score double")
        ranks = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).select(
            "query_id", F.row_number().over(ranks).alias("rank"), "vec_id", "score").where(F.col("rank") <= count)

    queries = good.where(is_query)
    # An id can be in several lists, and one of the ids is the query's own.
    enough = 2 * settings.most_copies * (count + 1)
    near = materialized(best(listed(queries, sizes, enough).join(F.broadcast(blocks), "list")), "neighbours")
    full = near.where(F.col("rank") == count).select(F.col("query_id").alias("vec_id"))
    short = materialized(queries.join(full, "vec_id", "left_anti").distinct(), "short-queries")
    if short.isEmpty():
        return near
    return near.join(full.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").select(
        *near.columns).unionByName(best(short.crossJoin(F.broadcast(blocks))))
