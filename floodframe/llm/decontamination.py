"""Removal of benchmark passages from training documents.

The words of the benchmark items form a generalised suffix automaton.  The words of a
document stream through it, which gives at every word the longest match with any item,
up to the window length.  Words inside matches of a whole window are hits; a document
whose hits exceed the coverage limit is contaminated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodframe.llm.common import steps, text_buffer, text_key, worker_state
from floodframe.llm.words import words
from floodframe.session import materialized

WINDOW = 13
#: A document is contaminated if at least one in so many words is hit.
COVERAGE = 20
#: Benchmark text that one automaton holds; larger benchmarks take several passes.
PASS_CHARS = 2_000_000
_FOUND = "doc_id {id}, key long{text}, n_words long, hits array<int>, items array<string>"


class BenchmarkIndex:
    """Suffix automaton of the items' words, with the items of every window."""

    def __init__(self, items: tuple[tuple[str, str], ...], window: int):
        self.window = window
        _, _, hashes, first = words(*text_buffer(pa.array([text for _, text in items], pa.string())))
        self.vocabulary = np.unique(hashes)
        ids = np.searchsorted(self.vocabulary, hashes).tolist()
        sequences = [ids[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
        self.shortest = min([window, *(len(own) for own in sequences if own)])
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        last = 0
        for number, own in enumerate(sequences):
            for word in [*own, -1 - number]:  # the end mark keeps matches within an item
                last = self._extend(last, word)
        #: State: (length, items) of the windows that end there.
        self.ends: dict[int, list[tuple[int, set[str]]]] = {}
        for (name, _), own in zip(items, sequences, strict=True):
            state = size = 0
            for at, word in enumerate(own):
                state, size = self.follow(state, size, word)
                if size == window or at + 1 == len(own) < window:
                    known = self.ends.setdefault(state, [])
                    same = next((names for length, names in known if length == size), None)
                    if same is None:
                        known.append((size, {name}))
                    else:
                        same.add(name)
        #: The nearest suffix of a state's strings at which a window ends.
        self.nearest = [-1] * len(self.moves)
        for state in sorted(range(1, len(self.moves)), key=self.length.__getitem__):
            above = self.link[state]
            self.nearest[state] = above if above in self.ends else self.nearest[above]

    def _extend(self, last: int, word: int) -> int:
        moves, link, length = self.moves, self.link, self.length
        state, at = len(moves), last
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and word not in moves[at]:
            moves[at][word] = state
            at = link[at]
        if at < 0:
            return state
        target = moves[at][word]
        if length[target] > length[at] + 1:
            copy = len(moves)
            moves.append(moves[target].copy())
            length.append(length[at] + 1)
            link.append(link[target])
            link[target] = copy
            while at >= 0 and moves[at].get(word) == target:
                moves[at][word] = copy
                at = link[at]
            target = copy
        link[state] = target
        return state

    def follow(self, state: int, size: int, word: int) -> tuple[int, int]:
        """The longest match, up to the window length, after one more word."""
        while state and word not in self.moves[state]:
            state = self.link[state]
            size = self.length[state]
        state = self.moves[state].get(word, -1)
        if state < 0:
            return 0, 0
        size += 1
        if size > self.window:
            size = self.window
            if self.length[self.link[state]] >= size:
                state = self.link[state]
        return state, size

    def matches(self, hashes: np.ndarray) -> Iterator[tuple[int, int, set[str]]]:
        """First word, end and items of every window that occurs in the given words."""
        if not self.vocabulary.size:
            return
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), self.vocabulary.size - 1)
        known = self.vocabulary[at] == hashes
        edges = np.flatnonzero(np.diff(np.concatenate([[False], known, [False]]).astype(np.int8)))
        for first, last in edges.reshape(-1, 2).tolist():  # a match holds known words only
            if last - first < self.shortest:
                continue
            state = size = 0
            for place, word in enumerate(at[first:last].tolist(), first + 1):
                state, size = self.follow(state, size, word)
                end = state if state in self.ends else self.nearest[state]
                while end > 0:
                    for length, names in self.ends[end]:
                        if length <= size:
                            yield place - length, place, names
                    end = self.nearest[end]


def _merged(spans: list[tuple[int, int]]) -> list[int]:
    out: list[int] = []
    for first, last in sorted(spans):
        if out and first <= out[-1]:
            out[-1] = max(out[-1], last)
        else:
            out += [first, last]
    return out


def _found(batches: Iterator[pa.RecordBatch], items: tuple[tuple[str, str], ...], window: int,
           carry: bool) -> Iterator[pa.RecordBatch]:
    index = worker_state(("benchmark", items, window), lambda: BenchmarkIndex(items, window))
    for batch in batches:
        for part in steps(batch):
            _, _, hashes, first = words(*text_buffer(part.column("text")))
            hits: list[list[int]] = []
            names: list[list[str]] = []
            earlier = "hits" in part.schema.names
            for row, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
                spans: list[tuple[int, int]] = []
                found: set[str] = set()
                for start, end, own in index.matches(hashes[a:b]) if b > a else ():
                    spans.append((start, end))
                    found |= own
                if earlier:
                    flat = part.column("hits")[row].as_py()
                    spans += zip(flat[::2], flat[1::2], strict=True)
                    found.update(part.column("items")[row].as_py())
                hits.append(_merged(spans))
                names.append(sorted(found))
            columns = {"doc_id": part.column("doc_id"), "key": part.column("key")}
            if carry:
                columns["text"] = part.column("text")
            columns |= {"n_words": pa.array(np.diff(first).astype(np.int64)),
                        "hits": pa.array(hits, pa.list_(pa.int32())),
                        "items": pa.array(names, pa.list_(pa.string()))}
            yield pa.RecordBatch.from_pydict(columns)


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Which words of each document lie inside a benchmark window, and whose.

    A window is ``window`` consecutive words of an item, or the whole item if it has
    fewer.  Returns ``doc_id``, ``key`` (the text's hash), ``n_words``, ``hits`` (merged word
    spans as start, end, start, end...; ends exclusive) and ``items`` (sorted ids).  Null
    texts have no words.  Items with a null id count under the empty string; rows
    sharing an id form one item.  An empty benchmark hits nothing.
    """
    items = benchmark.where("text is not null").select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = max(1, math.ceil(chars / PASS_CHARS))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    found = documents.select("doc_id", text_key().alias("key"), "text")
    for number in range(passes):
        share = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number)
        own = tuple(sorted((row["item"], row["text"]) for row in share.collect())) or (("", ""),)
        carry = number + 1 < passes
        found = found.mapInArrow(
            lambda batches, own=own, carry=carry: _found(batches, own, window, carry),
            _FOUND.format(id=id_type, text=", text string" if carry else ""))
        if carry:  # one automaton in memory at a time
            found = materialized(found, "benchmark-hits")
    return found


def n_hit(hits: str = "hits") -> Column:
    """The number of words inside merged spans: all ends less all starts."""
    return F.aggregate(
        F.transform(hits, lambda place, i: F.when(i % 2 == 0, -place).otherwise(place)),
        F.lit(0).cast("long"), lambda total, part: total + part)


def contaminated(coverage: int = COVERAGE) -> Column:
    """Whether hits reach the coverage limit, given ``n_hit`` and ``n_words``."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * coverage >= F.col("n_words"))


def _without_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cut = []
        for text, hits in zip(batch.column("text"), batch.column("hits"), strict=True):
            data, offsets = text_buffer(pa.array([text.as_py()], pa.string()))
            starts, ends, _, _ = words(data, offsets)
            keep = np.ones(data.size, bool)
            places = hits.as_py()
            for first, last in zip(places[::2], places[1::2], strict=True):
                keep[starts[first]: ends[last - 1]] = False
            cut.append(data[keep].tobytes().decode())
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "key": batch.column("key"), "clean_text": pa.array(cut, pa.string())})


def cut_contaminated(documents: DataFrame, found: DataFrame) -> DataFrame:
    """The texts of contaminated documents without their hit words, as ``clean_text``.

    ``found`` comes from :func:`benchmark_hits` over the same documents.
    """
    limits = found.withColumn("n_hit", n_hit()).where(contaminated())
    places = limits.select(F.col("doc_id").alias("hit_id"), F.col("key").alias("hit_key"), "hits").distinct()
    rows = documents.select("doc_id", text_key().alias("key"), "text").join(
        places, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("key") == F.col("hit_key")))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "key", "text", "hits").mapInArrow(
        _without_hits, f"doc_id {id_type}, key long, clean_text string")


def joined_digest(names: Column) -> Column:
    """SHA-256 of the comma-joined names, in lower-case hexadecimal digits."""
    return F.sha2(F.array_join(names, ","), 256)
