"""How many tokens each text has, without keeping any token.

Texts are cut at safe borders into pieces, and consecutive pieces are encoded in batches of
about equal size in bytes, whatever texts they belong to.  A long text is thus spread
over several batches, and many short ones share a batch.  Only lengths are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodframe.llm.common import steps, text_buffer, worker_state
from floodframe.llm.pieces import byte_windows, distinct_pieces, load_encoder, piece_edges, spaced, token_lengths

#: Text bytes whose pieces are encoded together.
BATCH_BYTES = 8 << 20


def count_tokens(docs: DataFrame, tokenizer_path: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every row of ``docs``, repeated rows included.

    The tokenizer adds no begin or end tokens; special strings inside a text count as it
    treats them by default.  A null text counts as empty, and an empty one has 0 tokens.  Other
    columns are not read, and an empty table gives an empty one.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_state(("lengths", tokenizer_path), lambda: load_encoder(tokenizer_path))
        for batch in batches:
            for step in steps(batch, limit=batch_bytes):
                texts = step.column("text")
                data, offsets = text_buffer(texts)
                n_bytes = np.diff(offsets)
                if encoder.spaced:
                    data, offsets = text_buffer(spaced(texts))
                edges = piece_edges(data, offsets, encoder.cuts)
                before = np.zeros(edges.size, np.int64)  # tokens before each edge
                done = 0
                for window in byte_windows(edges, batch_bytes):
                    numbers, pieces = distinct_pieces(data, window)
                    done += numbers.size
                    before[done - numbers.size + 1: done + 1] = token_lengths(encoder, pieces)[numbers]
                before = np.cumsum(before)
                n_tokens = np.diff(before[np.searchsorted(edges, offsets)])
                yield pa.RecordBatch.from_arrays([step.column("doc_id"), pa.array(n_bytes), pa.array(n_tokens)],
                                                 ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(count, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")
