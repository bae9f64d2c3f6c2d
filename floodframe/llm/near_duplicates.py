"""Near-duplicate documents: Jaccard join on word 5-grams with MinHash bands.

Documents with the same words form one class, which the join handles once.  Classes
that agree in a band of MinHash values meet in a bucket, where their full n-gram sets
are compared.  Large buckets are split into blocks, compared block by block, so no task
holds a whole bucket.  A bucket gives counts of links and one edge per class, never
pairs; the edges are then contracted to groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodframe.llm.common import runs, steps, text_buffer, text_key
from floodframe.llm.words import mixed, words
from floodframe.session import materialized

NGRAM = 5
THRESHOLD = 0.8
#: Classes of a bucket that are compared at once.
BLOCK = 512
_COLUMNS = 1 << 14


def choose_bands(threshold: float = THRESHOLD, recall: float = 0.999,
                 most_hashes: int = 128) -> tuple[int, int]:
    """(bands, rows): the most selective bands that still find a pair at ``threshold``
    with probability ``recall``, within ``most_hashes`` hash functions."""
    best = (math.ceil(math.log(1 - recall) / math.log(1 - threshold)), 1)
    for rows in range(2, 17):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold ** rows))
        if bands * rows <= most_hashes:
            best = (bands, rows)
    return best


def _ngrams(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word 5-grams and each row's first one; a shorter text is one n-gram."""
    counts = np.diff(first)
    ends = np.repeat(first[1:], counts)
    at = np.arange(hashes.size)
    padded = np.concatenate([hashes, np.zeros(NGRAM, np.uint64)])
    joined = np.zeros(hashes.size, np.uint64)
    for shift in range(NGRAM):
        part = padded[shift: shift + hashes.size]
        part = np.where(at + shift < ends, part, np.uint64(0))
        joined = (joined + part) * np.uint64(0x9E3779B97F4A7C15)
        joined ^= joined >> np.uint64(29)
    valid = (at + NGRAM <= ends) | (at == np.repeat(first[:-1], counts))
    kept = np.cumsum(np.concatenate([[0], valid]))
    return mixed(joined[valid]), kept[first]


def _class_keys(hashes: np.ndarray, first: np.ndarray) -> list[bytes | None]:
    """A 128-bit hash of each row's word sequence; None for rows without words."""
    counts = np.diff(first)
    full = counts > 0
    place = (np.arange(hashes.size) - np.repeat(first[:-1], counts)).astype(np.uint64)
    keys = np.zeros((counts.size, 2), np.uint64)
    for half, salt in enumerate((0x1234567, 0xABCDEF1)):
        terms = mixed(hashes + mixed(place + np.uint64(salt)))
        if full.any():
            keys[full, half] = np.add.reduceat(terms, first[:-1][full])
    return [row.tobytes() if some else None for row, some in zip(keys, full, strict=True)]


def _signatures(batches: Iterator[pa.RecordBatch], bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    factors = np.random.default_rng(7).integers(0, 1 << 31, bands * rows, np.uint32) * np.uint32(2) + np.uint32(1)
    for batch in batches:
        for part in steps(batch):
            _, _, hashes, first = words(*text_buffer(part.column("text")))
            ngrams, starts = _ngrams(hashes, first)
            full = np.diff(starts) > 0
            found = np.zeros((part.num_rows, bands), np.uint64)
            low = (ngrams >> np.uint64(32)).astype(np.uint32)
            for band in range(bands) if full.any() else ():
                joined = np.full(int(full.sum()), band + 1, np.uint64)
                for factor in factors[band * rows: (band + 1) * rows]:
                    least = np.minimum.reduceat(low * factor, starts[:-1][full])
                    joined = mixed(joined ^ least.astype(np.uint64))
                found[full, band] = joined | np.uint64(1)  # 0 stands for no bucket
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(part.num_rows + 1) * bands, pa.int32()),
                pa.array(found.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("key"),
                 pa.array(_class_keys(hashes, first), pa.binary()), lists],
                names=["doc_id", "key", "words", "bands"])


def _ngram_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in steps(batch):
            _, _, hashes, first = words(*text_buffer(part.column("text")))
            ngrams, starts = _ngrams(hashes, first)
            sets = [np.unique(ngrams[a:b]).tobytes() for a, b in zip(starts[:-1], starts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column("words"), part.column("n"), part.column("buckets"), pa.array(sets, pa.binary())],
                names=["words", "n", "buckets", "ngrams"])


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets with each other."""
    row = np.repeat(np.arange(len(sets)), [part.size for part in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, row = values[order], row[order]
    new = np.concatenate([[True], values[1:] != values[:-1]])
    column = np.cumsum(new) - 1
    common = np.bincount(column)[column] > 1
    row = row[common]
    column = np.unique(column[common], return_inverse=True)[1]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if row.size else 0, _COLUMNS):
        some = slice(*np.searchsorted(column, [start, start + _COLUMNS]))
        holds = np.zeros((len(sets), int(column[some][-1]) - start + 1), np.float32)
        holds[row[some], column[some] - start] = 1
        total += holds @ holds.T
    return total


def _linked(unit: pa.RecordBatch, threshold: float) -> pa.RecordBatch | None:
    """Links among the classes of one block pair, each counted in one bucket alone."""
    sets = [np.frombuffer(part.as_buffer(), np.uint64) for part in unit.column("ngrams")]
    sizes = np.array([part.size for part in sets], np.float32)
    shared = _shared(sets)
    links = shared >= np.float32(threshold - 1e-6) * (sizes[:, None] + sizes[None, :] - shared)
    side = unit.column("side").to_numpy()
    if side.any():  # two blocks: only links between them
        links &= side[:, None] != side[None, :]
    np.fill_diagonal(links, False)
    if not links.any():
        return None
    bucket = unit.column("bucket")[0].as_py()
    buckets = unit.column("buckets").flatten().to_numpy().reshape(len(sets), -1)
    first = links.copy()
    for band in buckets.T:  # a pair that shares a smaller bucket is counted there
        earlier = (band != 0) & (band < bucket)
        if earlier.any():
            first &= ~((band[:, None] == band[None, :]) & earlier[:, None])
    counts = first @ unit.column("n").to_numpy()
    root = np.arange(len(sets))
    while True:
        near = np.where(links, root[None, :], len(sets)).min(axis=1)
        lower = np.minimum(root, near)
        lower = lower[lower]
        if (lower == root).all():
            break
        root = lower
    some = np.flatnonzero(links.any(axis=1))
    names = unit.column("words")
    return pa.RecordBatch.from_arrays(
        [names.take(pa.array(some)), names.take(pa.array(root[some])), pa.array(counts[some].astype(np.int64))],
        names=["words", "root", "links"])


def _verified(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    for unit in runs(batches, "unit"):
        if unit.num_rows > 1 and (found := _linked(unit, threshold)) is not None:
            yield found


def contracted_groups(edges: DataFrame, label: str = "groups") -> DataFrame:
    """The connected group of every node of ``edges`` (a, b): rows (node, root).

    Each round merges every node into the smallest of its neighbours and rewrites the
    edges; at least half of the nodes with edges vanish per round.  Every table is
    written to the shared folder, so no round depends on the executors of the last.
    """
    edges = materialized(edges.where("a <> b"), label)
    merges: list[DataFrame] = []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = materialized(both.groupBy("a").agg(F.least("a", F.min("b")).alias("parent")), label)
        merges.append(parents)
        left = parents.select("a", F.col("parent").alias("x"))
        right = parents.select(F.col("a").alias("b"), F.col("parent").alias("y"))
        edges = materialized(
            edges.join(left, "a").join(right, "b").where("x <> y")
            .select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), label)
    if not merges:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    groups = merges[0].select(F.col("a").alias("node"), F.col("parent").alias("root"))
    for parents in merges[1:]:
        groups = groups.join(parents, groups["root"] == parents["a"], "left").select(
            "node", F.coalesce("parent", "root").alias("root"))
    return groups


def near_duplicates(documents: DataFrame, threshold: float = THRESHOLD, recall: float = 0.999) -> DataFrame:
    """Per document its near-duplicate group and the number of documents like it.

    Two documents are linked if the Jaccard similarity of their word 5-gram sets is at
    least ``threshold``.  Returns ``doc_id``, ``key`` (the text's hash), ``class_id`` (the
    smallest id of the connected group), ``n_links`` (other rows linked directly, equal
    texts included) and ``stays`` (true for one document of each group: the first by id,
    then key).  Texts without words, null ones included, are linked to nothing.  Texts of
    fewer than five words have one n-gram, all of them.  Rows equal in id and text all
    carry the same values.
    """
    bands, rows = choose_bands(threshold, recall)
    texts = documents.select("doc_id", text_key().alias("key"), "text")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    signed = materialized(texts.mapInArrow(
        lambda batches: _signatures(batches, bands, rows),
        f"doc_id {id_type}, key long, words binary, bands array<long>"), "signatures")
    classes = materialized(
        signed.where("words is not null").groupBy("words").agg(
            F.count("*").alias("n"), F.min(F.struct("doc_id", "key")).alias("first"),
            F.max("bands").alias("bands")), "classes")

    members = classes.select("words", F.explode("bands").alias("bucket"))
    mark = F.xxhash64("words")
    crowded = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.bit_xor(mark).alias("xor"), F.sum(mark.bitwiseAND(0xFFFFFFFF)).alias("sum"))
    # Buckets of the same classes compare the same pairs: one of them is enough.
    buckets = materialized(crowded.where("size > 1").groupBy("size", "xor", "sum").agg(
        F.min("bucket").alias("bucket")).select("bucket", "size"), "buckets")
    kept = classes.select("words", F.posexplode("bands").alias("band", "bucket")).join(buckets, "bucket")
    candidates = kept.groupBy("words").agg(
        F.map_from_entries(F.collect_list(F.struct("band", "bucket"))).alias("at"),
        F.collect_list(F.struct("bucket", "size")).alias("meets"))
    slots = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                        lambda band: F.coalesce(F.element_at("at", band), F.lit(0)))
    chosen = classes.join(candidates, "words").select(
        F.col("first.doc_id").alias("first_id"), F.col("first.key").alias("first_key"),
        "words", "n", slots.alias("buckets"))
    sets = materialized(
        texts.join(chosen, F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("key") == F.col("first_key")))
        .dropDuplicates(["words"]).select("words", "n", "buckets", "text")
        .mapInArrow(_ngram_sets, "words binary, n long, buckets array<long>, ngrams binary"), "ngram-sets")

    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("words"), blocks).cast("int")
    placed = sets.select("*", F.explode(F.array_distinct("buckets")).alias("bucket")).where("bucket <> 0").join(
        buckets, "bucket").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    units = placed.select(
        F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("unit"),
        "bucket", F.when(F.col("own") > F.col("other"), 1).otherwise(0).alias("side"),
        "words", "n", "buckets", "ngrams")
    linked = materialized(
        units.repartition("unit").sortWithinPartitions("unit").mapInArrow(
            lambda batches: _verified(batches, threshold), "words binary, root binary, links long"), "links")

    groups = contracted_groups(linked.select(F.col("words").alias("a"), F.col("root").alias("b")).distinct())
    counted = linked.groupBy("words").agg(F.sum("links").alias("links"))
    labelled = classes.select("words", "n", "first").join(
        groups.withColumnRenamed("node", "words"), "words", "left").join(counted, "words", "left").select(
        "words", F.coalesce("root", "words").alias("root"), "first",
        (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"))
    heads = labelled.groupBy("root").agg(F.min("first").alias("head"))
    results = materialized(labelled.join(heads, "root").select("words", "n_links", "head"), "near-duplicates")
    joined = signed.where("words is not null").select("doc_id", "key", "words").join(results, "words").select(
        "doc_id", "key", F.col("head.doc_id").alias("class_id"), "n_links",
        F.struct("doc_id", "key").eqNullSafe(F.col("head")).alias("stays"))
    wordless = signed.where("words is null").select(
        "doc_id", "key", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"),
        F.lit(True).alias("stays"))
    return joined.unionByName(wordless)
