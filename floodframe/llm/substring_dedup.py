"""Removal of long byte strings that occur more than once in a corpus.

Each window of ``length`` bytes belongs to the smallest hashed ``ANCHOR``-byte string in it.
Equal windows have equal anchors at equal places, so only the surroundings of anchors
that repeat need a closer look.  Hashes come first: surroundings that occur more than once
repeat as a whole.  Bytes travel only for anchors that also have surroundings of their own;
these meet in one shard, equal ones as a single row.  Those that share bytes around their anchor
with others go into a suffix array, whose common prefixes show the windows that repeat.  The windows around an anchor with too many different
surroundings for one shard are compared one by one instead, spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodframe.llm.common import binary_buffer, byte_strings, give_back_memory, steps, text_buffer, text_key
from floodframe.llm.suffix_array import repeated_windows, span_hashes, window_hashes
from floodframe.session import materialized

LENGTH = 200
ANCHOR = 32
#: Bytes that one suffix array covers.
SHARD_BYTES = 1 << 19
#: Places of the anchor in its window that are told apart before a suffix array is built.
_STEP = 24
#: Window starts that one anchor search covers.
_STRETCH = 1 << 19


def _anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Row, hashes of the anchor and of all bytes, and first and last window start of each
    stretch of windows that share an anchor."""
    width = length - ANCHOR + 1
    place_bits = np.uint64((2 * _STRETCH - 1).bit_length())
    for start in range(0, data.size, _STRETCH):
        part = data[start: start + _STRETCH + length - 1]
        if part.size < length:
            break
        hashes = window_hashes(part, ANCHOR)
        # The place in the low bits makes the first of equal hashes the smallest.
        least = (hashes >> place_bits << place_bits) | np.arange(hashes.size, dtype=np.uint64)
        reach = 1
        while 2 * reach <= width:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if width > reach:
            least = np.minimum(least[: reach - width], least[width - reach:])
        anchor = (least & np.uint64((1 << int(place_bits)) - 1)).astype(np.int64)
        at = np.arange(start, start + anchor.size)
        row = np.searchsorted(offsets, at, side="right") - 1
        whole = at + length <= offsets[row + 1]
        anchor, at, row = anchor[whole], at[whole], row[whole]
        if not at.size:
            continue
        new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])])
        first = np.flatnonzero(new)
        last = np.append(first[1:], at.size) - 1
        begin = offsets[row[first]]
        digest = span_hashes(part, at[first] - start, at[last] - start + length)
        yield row[first], hashes[anchor[first]], digest, at[first] - begin, at[last] - begin


def _stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in steps(batch):
            for row, anchor, digest, first, last in _anchors(*text_buffer(part.column("text")), length):
                rows = pa.array(row)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id").take(rows), "key": part.column("key").take(rows),
                    "anchor": pa.array(anchor.view(np.int64)), "digest": pa.array(digest.view(np.int64)),
                    "first": pa.array(first.astype(np.int32)), "last": pa.array(last.astype(np.int32))})


def _surroundings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in steps(batch):
            data, offsets = text_buffer(part.column("text"))
            marks = part.column("marks")
            row = np.repeat(np.arange(part.num_rows), np.diff(marks.offsets.to_numpy()))
            anchor, n, first, last = marks.flatten().flatten()
            start = offsets[row] + first.to_numpy()
            stop = offsets[row] + last.to_numpy() + length
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id").take(pa.array(row)), "key": part.column("key").take(pa.array(row)),
                "anchor": anchor, "n": n, "first": first, "bytes": byte_strings(data, start, stop)})


def _merged_starts(repeated: np.ndarray, length: int) -> list[int]:
    """Covered bytes as start, stop, start, stop..., from the repeated window starts."""
    at = np.flatnonzero(repeated)
    if not at.size:
        return []
    gaps = np.flatnonzero(np.diff(at) > length)
    starts, stops = at[np.append(0, gaps + 1)], at[np.append(gaps, at.size - 1)] + length
    return np.stack([starts, stops], axis=1).ravel().tolist()


def _possible(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Surroundings that may share a window with others, those of an anchor in one batch.

    Equal windows have their anchor at the same place.  Places are taken in steps of ``_STEP``; all
    windows of a step share ``length - _STEP + 1`` bytes around the anchor, which must occur twice.
    """
    span = length - _STEP + 1

    def repeating(rows: pa.RecordBatch) -> pa.RecordBatch:
        data, edges = binary_buffer(rows.column("bytes"))
        wanted = np.repeat(rows.column("anchor").to_numpy().view(np.uint64), np.diff(edges))
        found = np.flatnonzero(window_hashes(data, ANCHOR) == wanted[: data.size - ANCHOR + 1])
        at = found[np.searchsorted(found, edges[:-1])]  # an anchor is the first such string of its surroundings
        start = (at[:, None] - np.arange(0, length - ANCHOR + 1, _STEP)).ravel()
        row = np.repeat(np.arange(rows.num_rows), start.size // rows.num_rows)
        inside = (start >= edges[row]) & (start + span <= edges[row + 1])
        start, row = start[inside], row[inside]
        _, kind, times = np.unique(span_hashes(data, start, start + span), return_inverse=True, return_counts=True)
        return rows.take(pa.array(np.unique(row[times[kind] > 1])))

    held: list[pa.RecordBatch] = []
    for batch in batches:
        for begin in range(0, batch.num_rows, 1000):
            part = batch.slice(begin, 1000)
            anchors = part.column("anchor").to_numpy()
            if held:
                anchors = np.append(held[-1].column("anchor")[-1].as_py(), anchors)
            edges = np.flatnonzero(anchors[1:] != anchors[:-1]) + (0 if held else 1)
            if edges.size:
                yield repeating(pa.concat_batches([*held, part.slice(0, edges[-1])]))
                held, part = [], part.slice(edges[-1])
            held.append(part)
    if held:
        yield repeating(pa.concat_batches(held))


def _covered(batches: Iterator[pa.RecordBatch], length: int, shard_bytes: int) -> Iterator[pa.RecordBatch]:
    """Repeated parts of the surroundings that occur once, as places in their documents."""
    held: list[pa.RecordBatch] = []
    size = 0

    def judged() -> pa.RecordBatch:
        rows = pa.concat_batches(held)
        data, edges = binary_buffer(rows.column("bytes"))
        repeated = repeated_windows(data, edges, length)
        single = np.flatnonzero(rows.column("n").to_numpy() == 1)
        first = rows.column("first").to_numpy()
        spans = [[int(first[i]) + at for at in _merged_starts(repeated[edges[i]: edges[i + 1]], length)] for i in single]
        return pa.RecordBatch.from_arrays(
            [*(rows.column(name).take(pa.array(single)) for name in ("doc_id", "key")),
             pa.array(spans, pa.list_(pa.int32()))], names=["doc_id", "key", "spans"])

    for part in _possible(batches, length):
        if part.num_rows:
            held.append(part)
            size += int(np.diff(binary_buffer(part.column("bytes"))[1]).sum())
        if size > shard_bytes:
            yield judged()
            held, size = [], 0
    if held:
        yield judged()
    held = []
    give_back_memory()  # the worker stays while later stages need the executor's memory


def _windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Every window of the surroundings, as a hash and its place in the document."""
    for batch in batches:
        for begin in range(0, batch.num_rows, 1000):
            part = batch.slice(begin, 1000)
            data, edges = binary_buffer(part.column("bytes"))
            counts = np.diff(edges) - length + 1
            row = np.repeat(np.arange(part.num_rows), counts)
            at = np.arange(row.size) - np.repeat(np.cumsum(counts) - counts, counts)
            hashes = window_hashes(data, length)[edges[row] + at]
            start = part.column("first").to_numpy()[row] + at
            yield pa.RecordBatch.from_arrays(
                [*(part.column(name).take(pa.array(row)) for name in ("doc_id", "key", "anchor", "n", "first")),
                 pa.array(start.astype(np.int32)), pa.array(hashes.view(np.int64))],
                names=["doc_id", "key", "anchor", "n", "first", "start", "window"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in steps(batch):
            data, offsets = text_buffer(part.column("text"))
            removed, kept = [], []
            for found, a, b in zip(part.column("spans"), offsets[:-1], offsets[1:], strict=True):
                if not found.is_valid:
                    removed.append([])
                    kept.append(data[a:b].tobytes())
                    continue
                spans = found.values.to_numpy().astype(np.int64).reshape(-1, 2)
                spans = spans[np.argsort(spans[:, 0], kind="stable")]
                stops = np.maximum.accumulate(spans[:, 1])
                new = np.flatnonzero(np.append(True, spans[1:, 0] > stops[:-1]))
                starts, stops = spans[new, 0], stops[np.append(new[1:], len(spans)) - 1]
                edges = np.concatenate([[0], np.stack([starts, stops], axis=1).ravel(), [b - a]]) + a
                removed.append((edges[1:-1] - a).tolist())
                kept.append(b"".join(data[i:j] for i, j in edges.reshape(-1, 2)))
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "n_bytes": pa.array(np.diff(offsets)),
                "removed": pa.array(removed, pa.list_(pa.int64())), "kept": pa.array(kept, pa.binary())})


def cut_repeated_strings(documents: DataFrame, length: int = LENGTH, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Every document without the strings of ``length`` bytes that occur more than once.

    Texts count as UTF-8 bytes, null ones as empty.  A byte goes if a string of ``length``
    bytes that covers it also starts anywhere else, in the same document too; strings are
    judged on the texts as given.  Repeated rows therefore remove each other whole.
    Returns a row per row: ``doc_id``, ``n_bytes``, ``removed`` (start, stop, start, stop...) and the
    ``kept`` bytes, which may split a character.
    """
    if length < ANCHOR + _STEP:
        raise ValueError(f"length must be {ANCHOR + _STEP} or more")
    place = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, key long"
    # Both joins below take these columns, so that Spark shuffles the texts once.
    texts = documents.select("doc_id", text_key().alias("key"), "text")

    def with_text(rows: DataFrame, how: str) -> DataFrame:
        rows = rows.withColumnsRenamed({"doc_id": "own_id", "key": "own_key"})
        # The few marks of a partition are hashed, so that the texts need no sorting.
        return texts.join(rows.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("key") == F.col("own_key")),
                          how).drop("own_id", "own_key")

    stretches = materialized(texts.mapInArrow(
        lambda batches: _stretches(batches, length),
        f"{place}, anchor long, digest long, first int, last int"), "stretches")
    anchors = materialized(stretches.groupBy("anchor").agg(
        F.count("*").alias("n"), (F.min("digest") < F.max("digest")).alias("differ")).where(
        "n > 1").drop("n"), "repeated-anchors")
    repeated = materialized(stretches.join(anchors, "anchor"), "repeated-stretches")
    variants = materialized(repeated.where("differ").groupBy("anchor", "digest").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "key", "first", "last")).alias("place")).select(
        "anchor", "digest", "n", "place.*"), "different-surroundings")
    unsettled = materialized(variants.groupBy("anchor").agg(
        F.min("n").alias("least"), F.sum(F.col("last") - F.col("first") + length).alias("size")).where(
        "least = 1").select("anchor", (F.col("size") > shard_bytes).alias("crowded")), "unsettled-anchors")

    def marked(crowded: bool) -> DataFrame:
        marks = variants.join(unsettled.where(F.col("crowded") == crowded), "anchor").groupBy("doc_id", "key").agg(
            F.collect_list(F.struct("anchor", "n", "first", "last")).alias("marks"))
        return with_text(marks, "inner").select("doc_id", "key", "text", "marks")

    settled = repeated.where("not differ").select("doc_id", "key", "first", "last").unionByName(
        repeated.where("differ").join(variants.where("n > 1").select("anchor", "digest"), ["anchor", "digest"]).select(
            "doc_id", "key", "first", "last"))
    surroundings = marked(crowded=False).mapInArrow(
        lambda batches: _surroundings(batches, length), f"{place}, anchor long, n long, first int, bytes binary")
    in_shards = surroundings.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        lambda batches: _covered(batches, length, shard_bytes), f"{place}, spans array<int>")
    windows = marked(crowded=True).mapInArrow(
        lambda batches: _windows(_surroundings(batches, length), length),
        f"{place}, anchor long, n long, first int, start int, window long")
    # A window that occurs once is the only row of its group, so the minima are its own values.
    unique = windows.groupBy("anchor", "window").agg(
        F.sum("n").alias("times"), *(F.min(name).alias(name) for name in ("doc_id", "key", "first", "start"))).where(
        "times = 1")
    # All windows of a surrounding overlap, so the repeated ones cover everything from the first to the last.
    one_by_one = variants.where("n = 1").join(unsettled.where("crowded"), "anchor").select(
        "doc_id", "key", "first", "last").unionByName(
        unique.select("doc_id", "key", "first", "start"), allowMissingColumns=True).groupBy("doc_id", "key", "first").agg(
        F.array_except(F.sequence("first", F.max("last")), F.collect_list("start")).alias("repeated")).where(
        F.size("repeated") > 0).select(
        "doc_id", "key", F.array(F.array_min("repeated"), F.array_max("repeated") + length).alias("spans"))
    spans = settled.select("doc_id", "key", F.array("first", F.col("last") + length).alias("spans")).unionByName(
        in_shards.where(F.size("spans") > 0)).unionByName(one_by_one)
    spans = spans.groupBy("doc_id", "key").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    return with_text(spans, "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, f"{place.split(',')[0]}, n_bytes long, removed array<long>, kept binary")
