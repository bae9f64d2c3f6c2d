"""Token files: documents as Simple-8b coded token ids, in document order.

A 64-bit word holds as many ids as fit into 60 bits at one width, which its top four
bits select.  An id of more than 60 bits takes a second word for the rest.  Every word
describes itself, so whole arrays decode at once, and ``blocks`` gives the first word of
each run of 1,024 ids, so a reader can start inside a document.

A file set is a folder of Parquet files with one row per document.  Spark commits it as
a whole, to any store, also when tasks are repeated.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floodframe.llm.common import binary_buffer, byte_strings, steps, text_key
from floodframe.llm.tokens import tokenizer

#: Ids per word and bits per id of each selector; the last holds the top bits of the id before.
SELECTORS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12),
             (4, 15), (3, 20), (2, 30), (1, 60), (0, 4))
_REST = len(SELECTORS) - 1
BLOCK = 1024
_PAYLOAD = np.uint64(60)
#: Bits of every id below 65,536.
_WIDTHS = np.frexp(np.arange(1 << 16))[1].astype(np.int8)
_LOW = np.uint64((1 << 60) - 1)


def _greater(widths: np.ndarray, shift: int) -> np.ndarray:
    """Each width or the one ``shift`` places on, whichever is greater."""
    out = widths.copy()
    np.maximum(out[: out.size - shift], widths[shift:], out=out[: out.size - shift])
    return out


def encode(ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of consecutive runs of ids that begin at ``starts``, and each run's first word."""
    ids = ids.astype(np.uint64)
    ends = np.append(starts[1:], ids.size)
    left = np.minimum(np.repeat(ends, ends - starts) - np.arange(ids.size), 60).astype(np.int8)
    if ids.size and ids.max() < _WIDTHS.size:
        widths = _WIDTHS[ids]
    else:
        widths = np.minimum(np.frexp(ids.astype(np.float64))[1], 64).astype(np.int8)
    choice = np.full(ids.size, _REST - 1, np.int8)
    most = {1: widths}  # the greatest width among so many ids from each place on
    for selector in range(_REST - 2, -1, -1):  # later, denser choices replace wider ones
        count, bits = SELECTORS[selector]
        half = 1 << (count.bit_length() - 1)
        for reach in (2, 4, 8, 16, 32):
            if reach <= half and reach not in most:
                most[reach] = _greater(most[reach // 2], reach // 2)
        fits = (_greater(most[half], count - half) <= bits) & (left >= count)
        if not fits.any():
            break  # then no denser one fits either
        np.copyto(choice, selector, where=fits)
    counts = np.array([max(count, 1) for count, _ in SELECTORS])
    begins = np.zeros(ids.size, bool)  # where a word begins
    steps_on = counts[choice].astype(np.int64)
    at, stop = starts[starts < ends], ends[starts < ends]
    while at.size:  # all runs move on together
        begins[at] = True
        at = at + steps_on[at]
        going = at < stop
        if not going.all():
            at, stop = at[going], stop[going]
    first = np.flatnonzero(begins)
    chosen = choice[first].astype(np.uint64)
    coded = chosen << _PAYLOAD
    for selector, (count, bits) in enumerate(SELECTORS[:-1]):
        rows = np.flatnonzero(chosen == selector)
        for nth in range(count) if rows.size else ():
            coded[rows] |= (ids[first[rows] + nth] & _LOW) << np.uint64(nth * bits)
    before = np.searchsorted(first, starts)
    tall = np.flatnonzero(ids[first] >> _PAYLOAD)
    if tall.size:
        rest = (np.uint64(_REST) << _PAYLOAD) | (ids[first[tall]] >> _PAYLOAD)
        coded = np.insert(coded, tall + 1, rest)
        before = before + np.searchsorted(tall, before)
    return coded, before


def decode(coded: np.ndarray) -> np.ndarray:
    """The ids of whole words."""
    return _decoded(coded)[0]


def _decoded(coded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of whole words, and the number of ids up to each word's end."""
    selectors = (coded >> _PAYLOAD).astype(np.int64)
    counts = np.array([count for count, _ in SELECTORS])[selectors]
    after = np.cumsum(counts)
    ids = np.zeros(int(after[-1]) if after.size else 0, np.uint64)
    for selector, (count, bits) in enumerate(SELECTORS[:-1]):
        rows = np.flatnonzero(selectors == selector)
        mask = np.uint64((1 << bits) - 1)
        for nth in range(count) if rows.size else ():
            ids[after[rows] - count + nth] = (coded[rows] >> np.uint64(nth * bits)) & mask
    rest = np.flatnonzero(selectors == _REST)
    ids[after[rest] - 1] |= coded[rest] << _PAYLOAD
    return ids, after


def _decoded_rows(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all rows of coded words in turn, and each row's first place."""
    data, edges = binary_buffer(words)
    ids, after = _decoded(np.frombuffer(data.tobytes(), "<u8"))
    return ids, np.append(0, after)[edges // 8]


def _coded(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, part_number, before = tokenizer(path), TaskContext.get().partitionId(), 0
    for batch in batches:
        for part in steps(batch):
            ids, first = encoder.encode(part.column("text"), end_id)
            sizes = np.diff(first)
            counts = -(-sizes // BLOCK)
            row = np.repeat(np.arange(sizes.size), counts)
            begin = np.cumsum(counts) - counts
            starts = first[row] + (np.arange(row.size) - np.repeat(begin, counts)) * BLOCK
            coded, at = encode(ids, starts)
            edges = np.append(at[begin], coded.size)
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"),
                "part": pa.array(np.full(sizes.size, part_number, np.int32)),
                "start_in_part": pa.array(before + first[:-1]),
                "n_tokens": pa.array(sizes),
                "blocks": pa.ListArray.from_arrays(
                    pa.array(np.append(begin, row.size).astype(np.int32)),
                    pa.array((at - edges[row]).astype(np.int32))),
                "words": byte_strings(coded.astype("<u8"), 8 * edges[:-1], 8 * edges[1:])})
            before += int(first[-1])


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Write every whole text's ids, ``end_id`` last, in ascending ``doc_id`` order.

    Null ids come first; documents with equal ids are ordered by their text's hash.  A
    null text is empty and holds ``end_id`` alone.  ``path`` must not exist.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", text_key().alias("key"), "text")
    ordered = rows.repartitionByRange("doc_id", "key").sortWithinPartitions("doc_id", "key")
    ordered.select("doc_id", "text").mapInArrow(
        lambda batches: _coded(batches, tokenizer_path, end_id),
        f"doc_id {id_type}, part int, start_in_part long, n_tokens long, blocks array<int>, words binary",
    ).write.parquet(path)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            part = batch.slice(first, 500)
            ids, edges = _decoded_rows(part.column("words"))
            raw = memoryview(ids.astype("<u4").tobytes())
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "part": part.column("part"),
                "start_in_part": part.column("start_in_part"), "n_tokens": pa.array(np.diff(edges)),
                "ids_crc32": pa.array([zlib.crc32(raw[4 * a: 4 * b]) for a, b in
                                       zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)], pa.int64())})


def _ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, edges = _decoded_rows(batch.column("words"))
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"),
            "ids": pa.LargeListArray.from_arrays(pa.array(edges), pa.array(ids.astype(np.int64))).cast(
                pa.list_(pa.int64()))})


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a file set with their ``ids``."""
    files = spark.read.parquet(path)
    id_type = files.schema["doc_id"].dataType.simpleString()
    return files.select("doc_id", "words").mapInArrow(_ids, f"doc_id {id_type}, ids array<long>")


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Decode a file set: each document's place among all ids, size and checksum.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` covers the ids as
    little-endian 32-bit integers.
    """
    files = spark.read.parquet(path)
    id_type = files.schema["doc_id"].dataType.simpleString()
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("total"))  # one row per written partition
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    decoded = files.select("doc_id", "part", "start_in_part", "words").mapInArrow(
        _digests, f"doc_id {id_type}, part int, start_in_part long, n_tokens long, ids_crc32 long")
    return decoded.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids_crc32")
