"""Which tokens of two tokenizers stand for the same bytes of a text.

Each tokenizer's tokens form an incidence matrix over the bytes that they cover.  The product
of one with the other's transpose links the tokens that overlap.  Where tokens of both
end at the same byte, they are cut into groups; the product of the group incidences links
all tokens of a group.

Batches of documents align each distinct piece of text once (see `pieces`).  A batch lists
its distinct linked id pairs, so the corpus-wide counts are joined to one row for each pair and
batch, not to one for each pair and document.  A document keeps how often it links each of those
pairs: all that the counts need of it, and far less than its pieces and their links.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floodframe.llm.common import steps, text_buffer, worker_state
from floodframe.llm.pieces import Encoder, distinct_pieces, load_encoder, piece_edges, spaced, token_ids
from floodframe.llm.sparse import Rows, product, ranges
from floodframe.session import materialized

#: Text bytes of documents that are aligned together; a longer document is alone.
BATCH_BYTES = 3 << 20
#: Aligned pieces that a worker keeps before it forgets all but those of its last batch.
MOST_PIECES = 400_000
_DIGESTS = "n_a long, n_b long, n_groups long, n_links long, n_shared long, groups_sha256 string"
_COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_shared")


class Vocabulary:
    """An encoder with the bytes of its tokens."""

    def __init__(self, encoder: Encoder):
        self.encoder = encoder
        tokens = encoder.token_bytes()
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self._starts = np.cumsum(self.sizes) - self.sizes
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        #: Each id as text before a comma, a bar or a semicolon.
        self.texts = np.array([[f"{i}{mark}" for i in range(len(tokens))] for mark in ",|;"], object)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of tokens in turn."""
        return self._bytes[ranges(self._starts[ids], self.sizes[ids])]


@dataclass(frozen=True)
class AlignedPieces:
    """What each distinct piece adds to the documents that hold it."""

    right: np.ndarray        # whether both tokenizers keep its bytes
    counts: np.ndarray       # a row for each of _COUNTS
    groups: list[str]        # its groups as text, each before a semicolon
    link_ends: np.ndarray    # links up to each piece's end
    links: np.ndarray        # each link's id pair: the first id times 2**32, and the second

    def chosen(self, at: np.ndarray) -> AlignedPieces:
        sizes = np.diff(self.link_ends, prepend=0)[at]
        links = self.links[ranges(self.link_ends[at] - sizes, sizes)]
        return AlignedPieces(self.right[at], self.counts[:, at], list(map(self.groups.__getitem__, at.tolist())),
                             np.cumsum(sizes), links)

    def and_then(self, more: AlignedPieces) -> AlignedPieces:
        return AlignedPieces(
            np.concatenate([self.right, more.right]), np.concatenate([self.counts, more.counts], axis=1),
            self.groups + more.groups, np.concatenate([self.link_ends, self.links.size + more.link_ends]),
            np.concatenate([self.links, more.links]))


def _keeps_bytes(vocabulary: Vocabulary, ids: np.ndarray, sizes: np.ndarray, data: np.ndarray,
                 edges: np.ndarray) -> np.ndarray:
    """Whether the tokens of each piece join to its bytes."""
    ends = np.zeros(ids.size + 1, np.int64)
    np.cumsum(vocabulary.sizes[ids], out=ends[1:])
    token_ends = np.cumsum(sizes)
    own = np.diff(ends[np.concatenate([[0], token_ends])])
    right = own == np.diff(edges)
    kept = np.repeat(right, sizes)
    same = vocabulary.joined(ids[kept]) == data[np.repeat(right, np.diff(edges))]
    piece = np.repeat(np.flatnonzero(right), own[right])
    right[piece[~same]] = False
    return right


def align_pieces(pieces: list[str], first: Vocabulary, second: Vocabulary) -> AlignedPieces:
    """Align the tokens of both vocabularies in each piece."""
    data, edges = text_buffer(pa.array(pieces, pa.large_string()))
    (a, a_sizes), (b, b_sizes) = (token_ids(one.encoder, pieces) for one in (first, second))
    right = _keeps_bytes(first, a, a_sizes, data, edges) & _keeps_bytes(second, b, b_sizes, data, edges)
    a, b = a[np.repeat(right, a_sizes)], b[np.repeat(right, b_sizes)]
    a_sizes, b_sizes = a_sizes * right, b_sizes * right
    a_ends, b_ends = np.cumsum(first.sizes[a]), np.cumsum(second.sizes[b])
    size = int(a_ends[-1]) if a.size else 0

    def covered(ends: np.ndarray) -> Rows:
        return Rows(np.concatenate([[0], ends]).astype(np.int64), np.arange(size), size)

    overlaps = product(covered(a_ends), covered(b_ends).transposed())
    group_ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
    a_group, b_group = np.searchsorted(group_ends, a_ends), np.searchsorted(group_ends, b_ends)

    def grouped(groups: np.ndarray) -> Rows:
        return Rows(np.arange(groups.size + 1), groups, group_ends.size)

    shared = product(grouped(a_group), grouped(b_group).transposed())

    a_before, b_before = (np.concatenate([[0], np.cumsum(sizes)]) for sizes in (a_sizes, b_sizes))
    n_groups = np.diff(np.concatenate([[-1], a_group])[a_before])  # a piece's last group ends with it
    link_ends = overlaps.starts[a_before]
    counts = np.stack([a_sizes, b_sizes, n_groups, np.diff(link_ends), np.diff(shared.starts[a_before])])
    links = (np.repeat(a, np.diff(overlaps.starts)).astype(np.int64) << 32) | b[overlaps.columns]

    # All ids as text, group by group: first those of a, the last before a bar, then those of b.
    a_mark = np.where(np.diff(a_group, append=-1) != 0, 1, 0)
    b_mark = np.where(np.diff(b_group, append=-1) != 0, 2, 0)
    order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
    texts = np.concatenate([first.texts[a_mark, a], second.texts[b_mark, b]])[order].tolist()
    both = (a_before + b_before).tolist()
    groups = ["".join(texts[at:end]) for at, end in zip(both, both[1:])]
    return AlignedPieces(right, counts, groups, link_ends[1:], links)


class PieceAligner:
    """Aligns pieces, and remembers those of recent batches."""

    def __init__(self, first_path: str, second_path: str):
        self._first, self._second = (Vocabulary(load_encoder(path, plain_specials=True))
                                     for path in (first_path, second_path))
        self._numbers: dict[str, int] = {}
        self._known = align_pieces([], self._first, self._second)

    def align(self, pieces: list[str]) -> AlignedPieces:
        at = np.fromiter((self._numbers.get(piece, -1) for piece in pieces), np.int64, len(pieces))
        new = [pieces[i] for i in np.flatnonzero(at < 0).tolist()]
        at[at < 0] = np.arange(len(self._numbers), len(self._numbers) + len(new))
        self._known = self._known.and_then(align_pieces(new, self._first, self._second))
        found = self._known.chosen(at)
        if len(self._known.groups) > MOST_PIECES:
            self._known, self._numbers, new = found, {}, pieces
        self._numbers.update(zip(new, range(len(self._numbers), len(self._numbers) + len(new)), strict=True))
        return found


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run of values between offsets."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[offsets])


def _aligned(step: pa.RecordBatch, batch: int, aligner: PieceAligner) -> Iterator[dict[str, pa.Array]]:
    """A row for each document of a batch, then one with the batch's pairs."""
    data, offsets = text_buffer(spaced(step.column("text")))
    edges = piece_edges(data, offsets)
    words, pieces = distinct_pieces(data, edges)
    found = aligner.align(pieces)
    word_ends = np.searchsorted(edges, offsets)
    wrong = _sums(~found.right[words], word_ends) > 0
    words = words[~np.repeat(wrong, np.diff(word_ends))]
    word_ends = np.concatenate([[0], np.cumsum(np.diff(word_ends) * ~wrong)])
    hashes = []
    for at, end in zip(word_ends.tolist(), word_ends[1:].tolist()):
        text = "".join(map(found.groups.__getitem__, words[at:end].tolist()))
        hashes.append(hashlib.sha256(text[:-1].encode()).hexdigest() if text else "")

    # How often each document links each pair, from how often it holds each piece.
    pairs, links = np.unique(found.links, return_inverse=True)
    documents = np.repeat(np.arange(step.num_rows), np.diff(word_ends))
    held, n_held = np.unique(documents * len(pieces) + words, return_counts=True)
    sizes = np.diff(found.link_ends, prepend=0)
    document, piece = np.divmod(held, max(len(pieces), 1))
    own = links[ranges((found.link_ends - sizes)[piece], sizes[piece])]
    own, at = np.unique(np.repeat(document, sizes[piece]) * max(pairs.size, 1) + own, return_inverse=True)
    n_linked = np.bincount(at, np.repeat(n_held, sizes[piece]))
    document, linked = np.divmod(own, max(pairs.size, 1))
    linked_ends = pa.array(np.searchsorted(document, np.arange(step.num_rows + 1)), pa.int32())

    yield {"batch": pa.array(np.full(step.num_rows, batch)), "doc_id": step.column("doc_id"),
           **{name: pa.array(_sums(row[words], word_ends)) for name, row in zip(_COUNTS, found.counts, strict=True)},
           "groups_sha256": pa.array(hashes, pa.string()),
           "linked": pa.ListArray.from_arrays(linked_ends, pa.array(linked, pa.int32())),
           "n_linked": pa.ListArray.from_arrays(linked_ends, pa.array(n_linked.astype(np.int32)))}

    def one(values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array([0, values.size], pa.int32()), pa.array(values, pa.int64()))

    yield {"batch": pa.array([batch]), "pairs": one(pairs), "pair_docs": one(np.bincount(linked, minlength=pairs.size))}


def aligned_batches(docs: DataFrame, first_path: str, second_path: str) -> DataFrame:
    """The written table of aligned documents, in batches that share a list of pairs.

    ``linked`` are places in that list, and ``n_linked`` is how often the document links each.
    """
    id_type = docs.schema["doc_id"].dataType
    schema = (f"batch long, doc_id {id_type.simpleString()}, {_DIGESTS}, linked array<int>, "
              "n_linked array<int>, pairs array<long>, pair_docs array<long>")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = worker_state(("alignment", first_path, second_path), lambda: PieceAligner(first_path, second_path))
        number = TaskContext.get().partitionId() << 32
        names = ["batch", "doc_id", *_COUNTS, "groups_sha256", "linked", "n_linked", "pairs", "pair_docs"]
        kinds: dict[str, pa.DataType] = {
            "groups_sha256": pa.string(), "linked": pa.list_(pa.int32()), "n_linked": pa.list_(pa.int32()),
            "pairs": pa.list_(pa.int64()), "pair_docs": pa.list_(pa.int64())}
        for batch in batches:
            kinds["doc_id"] = batch.schema.field("doc_id").type
            for step in steps(batch, limit=BATCH_BYTES):
                for part in _aligned(step, number, aligner):
                    size = len(part["batch"])
                    yield pa.RecordBatch.from_arrays(
                        [part[name] if name in part else pa.nulls(size, kinds.get(name, pa.int64())) for name in names],
                        names)
                number += 1

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return materialized(rows.mapInArrow(align, schema), "token-alignment")


def pair_counts(batches: DataFrame) -> DataFrame:
    """How many documents link each id pair, and whether that is the most for its first id.

    The columns are ``pair`` (the first id times 2**32, and the second), ``n_docs`` and ``best``.
    """
    counted = batches.where(F.col("pairs").isNotNull()).select(
        F.explode(F.arrays_zip("pairs", "pair_docs")).alias("one")).groupBy(F.col("one.pairs").alias("pair")).agg(
        F.sum("one.pair_docs").alias("n_docs")).where("n_docs > 0")
    same_first = Window.partitionBy(F.shiftright("pair", 32))  # no more rows than the second has ids
    return counted.withColumn("best", F.col("n_docs") == F.max("n_docs").over(same_first))


def _lists(column: pa.ChunkedArray) -> pa.Array:
    lists = column.combine_chunks()
    return pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists


def _counted(documents: pa.Table, counts: pa.Table) -> pa.Table:
    """Add up the counts of each document's links, from those of its batch's pairs."""
    linked, n_linked = _lists(documents["linked"]), _lists(documents["n_linked"])
    ends = np.concatenate([[0], np.cumsum(linked.value_lengths().to_numpy())])
    linked, n_linked = linked.flatten().to_numpy(), n_linked.flatten().to_numpy()
    places = counts["pos"].to_numpy()
    out = documents.select(["doc_id", *_COUNTS, "groups_sha256"])
    for name, column in (("n_best", "best"), ("count_sum", "n_docs")):
        of_pair = np.zeros(places.max(initial=-1) + 1, np.int64)
        of_pair[places] = counts[column].to_numpy()
        out = out.append_column(name, pa.array(_sums(of_pair[linked] * n_linked, ends)))
    return out


def align_tokens(docs: DataFrame, first_path: str, second_path: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each row of ``docs``, after a space.

    Of both tokenizers ``n_a`` and ``n_b`` tokens, ``n_groups`` groups between common ends,
    ``n_links`` pairs that overlap, ``n_shared`` pairs within a group, ``n_best`` links
    that no other link of the same first id outdoes in documents, ``count_sum``
    documents over all links, and a hash of the groups.  Null and empty texts, and those
    whose bytes a tokenizer changes, have zeros and no hash.  Every row counts as a document,
    repeated ones too.  Other columns are not read.
    """
    batches = aligned_batches(docs, first_path, second_path)
    pairs = batches.where(F.col("pairs").isNotNull()).select("batch", F.posexplode("pairs").alias("pos", "pair"))
    counts = pairs.join(pair_counts(batches), "pair").select(
        F.col("batch").alias("of_batch"), "pos", "n_docs", F.col("best").cast("long").alias("best"))
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {_DIGESTS}, n_best long, count_sum long")
    documents = batches.where(F.col("linked").isNotNull()).drop("pairs", "pair_docs")
    return documents.groupBy("batch").cogroup(counts.groupBy("of_batch")).applyInArrow(
        _counted, schema)
