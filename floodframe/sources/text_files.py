"""Text files read in splits: numbered lines, and CSV records with line breaks inside quotes.

Spark cuts a text file into splits at line breaks and reads each in one task, lines in file
order.  What depends on earlier splits (the number of lines before, or whether a quote is
still open) follows from one small row per split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floodframe.session import materialized

_PARSING = {"quote": '"', "escape": '"', "mode": "FAILFAST"}


def text_lines(spark: SparkSession, paths: str | list[str], **options: str) -> DataFrame:
    """``file``, ``split`` (its first byte in the file) and ``line`` of text files."""
    return spark.read.options(**options).text(paths).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line"))


def numbered_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``file``, ``line_no`` (from 0) and ``line`` of text files, however large.

    The lines are written once.  Consecutive lines of a split have consecutive places, so a
    line's number is its distance from the split's first one plus the lines of earlier splits.
    """
    lines = materialized(text_lines(spark, paths).withColumn("place", F.monotonically_increasing_id()), "lines")
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file", "split").agg(F.min("place").alias("first"), F.count("*").alias("n")).select(
        "file", "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return lines.join(splits, ["file", "split"]).select(
        "file", (F.col("place") + F.col("shift")).alias("line_no"), "line")


# ------------------------------------------------------------------ CSV records

def _open_splits(lines: DataFrame) -> set[tuple[str, int]]:
    """The splits that begin inside quotes: those after an odd number of quotes."""
    quotes = F.length("line") - F.length(F.replace(F.col("line"), F.lit('"'), F.lit("")))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file", "split").agg(F.sum(quotes).alias("quotes")).withColumn(
        "before", F.sum("quotes").over(earlier))
    return {(row.file, row.split) for row in splits.filter("before % 2 = 1").select("file", "split").collect()}


class _Records:
    """Joins the lines of one split into records.

    ``piece`` is null for a whole record, 0 for the end (or middle) of one that began in an
    earlier split and 1 for the beginning of one that the split does not finish.
    """

    def __init__(self, file: str, split: int, inside: bool):
        self.key = (file, split)
        self._inside = self._continued = inside
        self._held: list[str] = []
        self._heading = split == 0  # the file's first record is its header

    def _rows(self, records: pa.Array, piece: int | None) -> pa.RecordBatch:
        heading = np.zeros(len(records), bool)
        if len(records) and self._heading:
            heading[0], self._heading = True, False
        file, split = self.key
        return pa.RecordBatch.from_arrays(
            [pa.array([file] * len(records), pa.string()), pa.array(np.full(len(records), split)),
             pa.array([piece] * len(records), pa.int32()), pa.array(heading), records.cast(pa.string())],
            ["file", "split", "piece", "heading", "record"])

    def add(self, lines: pa.Array) -> Iterator[pa.RecordBatch]:
        odd = pc.count_substring(lines, '"').to_numpy() & 1
        inside = (np.cumsum(odd) + self._inside) & 1
        self._inside = bool(inside[-1])
        ends = np.flatnonzero(inside == 0) + 1
        if ends.size and self._held or ends.size and self._continued:
            text = "\n".join([*self._held, *lines.slice(0, int(ends[0])).to_pylist()])
            yield self._rows(pa.array([text]), 0 if self._continued else None)
            self._held, self._continued = [], False
        else:
            ends = np.concatenate([[0], ends])
        whole = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), lines)
        records = pc.utf8_rtrim(pc.binary_join(whole, "\n"), "\r")
        yield self._rows(records.filter(pc.not_equal(records, "")), None)
        self._held += lines.slice(int(ends[-1])).to_pylist()

    def finish(self) -> Iterator[pa.RecordBatch]:
        if self._held:
            yield self._rows(pa.array(["\n".join(self._held)]), 0 if self._continued else 1)


def _joined_lines(open_splits: set[tuple[str, int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: _Records | None = None
        for batch in batches:
            if not batch.num_rows:
                continue
            files = batch.column("file").dictionary_encode()
            splits = batch.column("split").to_numpy()
            new = (np.diff(files.indices.to_numpy()) != 0) | (np.diff(splits) != 0)
            edges = [0, *(np.flatnonzero(new) + 1).tolist(), batch.num_rows]
            for first, last in zip(edges, edges[1:]):
                key = (files[first].as_py(), int(splits[first]))
                if current is None or current.key != key:
                    if current is not None:
                        yield from current.finish()
                    current = _Records(*key, key in open_splits)
                yield from current.add(batch.column("line").slice(first, last - first))
        if current is not None:
            yield from current.finish()
    return join


def read_csv_splits(spark: SparkSession, path: str,
                    columns: Callable[[list[str]], list[str]] | None = None) -> DataFrame:
    """A CSV file or folder with headers as text columns, each file read by many tasks.

    Lines end in a line feed, with or without a carriage return; quoted values may hold both.
    Two passes over the text: one counts the quotes of each split, so that the other knows
    which line breaks end a record.  Records that cross splits are few, at most
    one per split, and are put together from their pieces.  ``columns`` picks the names to keep.
    A record with another number of fields than the header is an error.
    """
    names = spark.read.options(header=True, multiLine=True, **_PARSING).csv(path).columns
    if not names:
        return spark.createDataFrame([], T.StructType())
    kept = names if columns is None else columns(names)
    schema = ", ".join(f"{_quoted(name)} string" for name in names)
    lines = text_lines(spark, path, lineSep="\n")
    crossed = _open_splits(lines)
    records = lines.mapInArrow(_joined_lines(crossed),
                               "file string, split long, piece int, heading boolean, record string")

    def parsed(rows: DataFrame, record: Column) -> DataFrame:
        # Filters on the fields stay above a generator, so they do not parse the record again.
        fields = [F.col(f"fields.{_quoted(name)}") for name in kept]
        rows = rows.select(F.from_csv(record, schema, _PARSING).alias("fields"))
        return rows.select(F.stack(F.lit(1), *fields).alias(*kept)) if kept else rows.select()

    if not crossed:
        return parsed(records.filter("piece is null and not heading"), F.col("record"))
    table = materialized(records.filter("piece is not null or not heading"), "csv-records")
    so_far = Window.partitionBy("file").orderBy("split", "piece")  # two rows per split at most
    pieces = table.filter("piece is not null").withColumn("number", F.sum("piece").over(so_far))
    joined = pieces.groupBy("file", "number").agg(
        F.bool_or("heading").alias("heading"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("split", "record"))), lambda one: one["record"]),
                     "\n").alias("record"))
    joined = parsed(joined.filter("not heading"), F.regexp_replace("record", "\r$", ""))
    return parsed(table.filter("piece is null"), F.col("record")).unionByName(joined)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
