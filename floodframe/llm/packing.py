"""Best-fit decreasing packing of tokenised documents into training sequences.

Texts longer than a sequence are cut into full pieces and a rest.  Pieces are dealt
evenly to shards of bounded size.  A shard takes its pieces from the longest down and
puts each where the least room remains that still holds it; a segment tree over the
remaining capacities finds that bin in logarithmic time.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodframe.llm.common import steps
from floodframe.llm.tokens import tokenizer
from floodframe.session import materialized

CAPACITY = 4096
#: Pieces that one task packs; each shard leaves about one sequence part-filled.
SHARD_PIECES = 1 << 16


class OpenBins:
    """Bins by remaining capacity, under a segment tree of counts."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, number: int) -> None:
        self._bins[room].append(number)
        at = room + self._leaves
        while at:
            self._count[at] += 1
            at >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (room, bin) with the least room of at least ``size``."""
        count, at = self._count, size + self._leaves
        while not count[at]:
            while at & 1:  # a right child: everything to the right lies further up
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self._leaves:
            at = 2 * at if count[2 * at] else 2 * at + 1
        room = at - self._leaves
        while at:
            count[at] -= 1
            at >>= 1
        return room, self._bins[room].pop()


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of every piece, longest first, equal lengths in row order."""
    bins, offsets = np.zeros(lengths.size, np.int64), np.zeros(lengths.size, np.int64)
    open_bins, used = OpenBins(capacity), 0
    for row in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[row])
        room, number = open_bins.take(size) or (capacity, used)
        used += number == used
        bins[row], offsets[row] = number, capacity - room
        if room > size:
            open_bins.add(room - size, number)
    return bins, offsets


def _pieces(batches: Iterator[pa.RecordBatch], path: str, end_id: int, capacity: int,
            with_ids: bool) -> Iterator[pa.RecordBatch]:
    encoder = tokenizer(path)
    for batch in batches:
        for part in steps(batch):
            ids, first = encoder.encode(part.column("text"), end_id)
            sizes = np.diff(first)
            counts = -(-sizes // capacity)
            row = np.repeat(np.arange(sizes.size), counts)
            piece = np.arange(row.size) - np.repeat(np.cumsum(counts) - counts, counts)
            start = piece * capacity
            length = np.minimum(sizes[row] - start, capacity)
            raw = memoryview(ids.astype("<u4").tobytes())
            place = (first[row] + start).tolist()
            columns = {
                "doc_id": part.column("doc_id").take(pa.array(row)), "piece": pa.array(piece.astype(np.int32)),
                "start": pa.array(start), "length": pa.array(length),
                "ids_crc32": pa.array([zlib.crc32(raw[4 * a: 4 * (a + n)])
                                       for a, n in zip(place, length.tolist(), strict=True)], pa.int64())}
            if with_ids:  # pieces follow each other without gaps
                edges = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                columns["ids"] = pa.ListArray.from_arrays(pa.array(edges), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_pydict(columns)


def token_pieces(documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY,
                 with_ids: bool = False) -> DataFrame:
    """The pieces of at most ``capacity`` token ids of every whole text.

    A null text is empty, so its one piece holds ``end_id`` alone.  Returns ``doc_id``,
    ``piece``, ``start`` (ids before it), ``length``, ``ids_crc32`` and, on request, ``ids``.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"
    return documents.select("doc_id", "text").mapInArrow(
        lambda batches: _pieces(batches, tokenizer_path, end_id, capacity, with_ids),
        schema + (", ids array<int>" if with_ids else ""))


def _placed(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    held = [batch for batch in batches if batch.num_rows]
    if held:
        rows = pa.concat_batches(held)
        bins, offsets = best_fit(rows.column("length").to_numpy(), capacity)
        bins += TaskContext.get().partitionId() << 40
        yield pa.RecordBatch.from_arrays(
            [rows.column("piece_row"), pa.array(bins), pa.array(offsets)], names=["piece_row", "sequence_id", "offset"])


def pack(pieces: DataFrame, capacity: int = CAPACITY, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """``pieces`` with the sequence each goes to and its ``offset`` there.

    ``length`` must lie between 1 and ``capacity``.  Every row is placed, equal ones too.  Only
    lengths are packed; the other columns join their places afterwards.
    """
    # Row numbers are written with the pieces, so they stay the same in every later read.
    numbered = materialized(pieces.withColumn("piece_row", F.monotonically_increasing_id()), "token-pieces")
    shards = max(1, math.ceil(numbered.count() / shard_pieces))
    places = numbered.select("piece_row", "length").repartition(shards).mapInArrow(
        lambda batches: _placed(batches, capacity), "piece_row long, sequence_id long, offset long")
    return numbered.join(places, "piece_row").drop("piece_row")


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence in one row, from packed pieces with ``ids``."""
    return packed.groupBy("sequence_id").agg(
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("offset", "ids"))),
                              lambda piece: piece["ids"])).alias("ids"))
