"""Row keys, column names and Arrow text buffers shared by the corpus jobs.

Documents are told apart by ``doc_id`` together with a hash of their text, so a
table may hold null or repeated ids.  Rows equal in both are copies of one document
and get the same result.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Hashable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text bytes that one vectorised step works on.
STEP_BYTES = 1 << 20


_STATE: dict[Hashable, Any] = {}


def give_back_memory() -> None:
    """Return freed memory to the system, since an executor's limit counts what its workers hold."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim is not None:
        trim(0)


def worker_state(key: Hashable, make: Callable[[], Any]) -> Any:
    """The one large object that a Python worker keeps between tasks; another key replaces it."""
    if key not in _STATE:
        if _STATE:
            _STATE.clear()
            give_back_memory()
        _STATE[key] = make()
    return _STATE[key]


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_key(text: Column | str = "text") -> Column:
    """Hash of a text that, next to the document id, names a document (null: 42)."""
    return F.xxhash64(text)


def place(doc_id: Column | str = "doc_id", key: Column | None = None) -> Column:
    """What tells documents apart, as one column that is never null.

    Structs are equal where their fields are, null ids included, so it can be joined on.
    """
    return F.struct(F.col(doc_id).alias("doc_id") if isinstance(doc_id, str) else doc_id.alias("doc_id"),
                    (text_key() if key is None else key).alias("key"))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string array and its row offsets (null: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def binary_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined bytes of a binary array without nulls, and its row offsets."""
    _, offsets, data = values.cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(offsets, np.int64)[: len(values) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]], offsets - offsets[0]


def byte_strings(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """The bytes of ``data`` from each start to its stop, as an Arrow binary array."""
    # Slices of bytes, because Arrow never frees a memoryview that it has converted, nor what lies behind it.
    raw = data.tobytes()
    return pa.array([raw[a:b] for a, b in zip(starts.tolist(), stops.tolist(), strict=True)], pa.binary())


def steps(batch: pa.RecordBatch, text: str = "text",
          limit: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch that hold about ``limit`` bytes of text, at least a row each."""
    _, offsets = text_buffer(batch.column(text))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with the same integer ``key``, across the borders of batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        edges = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and held[0].column(key)[0].as_py() != keys[0]:
            yield pa.concat_batches(held)
            held = []
        for first, last in zip([0, *edges], [*edges, None], strict=True):
            part = batch.slice(first) if last is None else batch.slice(first, last - first)
            held.append(part)
            if last is not None:
                yield pa.concat_batches(held) if len(held) > 1 else held[0]
                held = []
    if held:
        yield pa.concat_batches(held)
