"""Parquet tables and their storage order.

Storage order is files by name, then row position inside the file.  Parquet exposes
the position as ``_metadata.row_index``; a small per-file count table turns it into
a table-wide ``row_index``.
"""

from __future__ import annotations

import posixpath
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floodframe.session import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; a missing table raises PATH_NOT_FOUND."""
    return spark.read.parquet(table_path(tables_dir, name))


def _with_file_position(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("_file_path"),
        F.col("_metadata.file_name").alias("_file_name"),
        F.col("_metadata.row_index").alias("_row_in_file"),
    )


def _sorted_files(df: DataFrame) -> list[str]:
    return sorted(df.inputFiles(), key=lambda p: (posixpath.basename(p), p))


def _readable(uri: str) -> str:
    """A listed file URI (escaped, as ``inputFiles`` gives it) as a path the reader opens."""
    parts = urlsplit(uri)
    if not parts.scheme:
        return unquote(uri)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path)}"


def with_storage_index(spark: SparkSession, path: str, out_col: str = "row_index") -> DataFrame:
    """All rows of a Parquet table plus their 0-based index in storage order."""
    df = spark.read.parquet(path)
    files = _sorted_files(df)
    located = _with_file_position(df)
    if len(files) == 1:
        return located.withColumn(out_col, F.col("_row_in_file")).drop(
            "_file_path", "_file_name", "_row_in_file")
    # One row per file; each file's offset is the sum of the counts before it.
    earlier = Window.orderBy("_file_name", "_file_path").rowsBetween(Window.unboundedPreceding, -1)
    offsets = located.groupBy("_file_name", "_file_path").agg(F.count(F.lit(1)).alias("_n")).select(
        "_file_path", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (
        located.join(offsets, "_file_path")
        .withColumn(out_col, F.col("_offset") + F.col("_row_in_file"))
        .drop("_file_path", "_file_name", "_row_in_file", "_offset")
    )


def _row_counts(spark: SparkSession, schema, files: list[str]) -> dict[str, int]:
    """Rows per file for a few files, from one grouped count."""
    located = _with_file_position(spark.read.schema(schema).parquet(*[_readable(f) for f in files]))
    return {r["_file_path"]: r["n"] for r in
            located.groupBy("_file_path").agg(F.count(F.lit(1)).alias("n")).collect()}


def _leading_files(spark: SparkSession, df: DataFrame, files: list[str],
                   n: int) -> list[tuple[str, int]]:
    """The first files (in storage order) that together hold ``n`` rows, with offsets.

    Files are counted in batches of 1, 2, 4, ... files, one job per batch, so the
    scan stops soon after the files that are needed and the number of jobs grows
    with the logarithm of their number.
    """
    if len(files) == 1:
        return [(files[0], 0)] if n > 0 else []
    wanted: list[tuple[str, int]] = []
    running, start, batch = 0, 0, 1
    while running < n and start < len(files):
        chunk = files[start:start + batch]
        counts = _row_counts(spark, df.schema, chunk)
        for f in chunk:
            if running >= n:
                break
            wanted.append((f, running))
            running += _count_for(counts, f)
        start, batch = start + len(chunk), batch * 2
    return wanted


def _count_for(counts: dict[str, int], listed: str) -> int:
    """Count of a listed file; metadata paths may differ from listed ones in their scheme."""
    if listed in counts:
        return counts[listed]
    tail = listed.split(":", 1)[-1].lstrip("/")
    return next((c for p, c in counts.items() if p.split(":", 1)[-1].lstrip("/") == tail), 0)


def head_in_storage_order(spark: SparkSession, path: str, n: int,
                          out_col: str = "row_index", few: bool = True) -> DataFrame:
    """The first ``n`` rows in storage order, reading only the files that hold them.

    Where they are not ``few``, all tasks share the work instead of one that stops early.
    """
    df = spark.read.parquet(path)
    files = _sorted_files(df)
    wanted = _leading_files(spark, df, files, n)
    parts = []
    for f, offset in wanted:
        part = _with_file_position(spark.read.schema(df.schema).parquet(_readable(f)))
        # Exactly n - offset rows pass the filter; the limit lets a collect stop after the
        # first split instead of reading the rest of a large file.
        own = part.filter(F.col("_row_in_file") < F.lit(n - offset))
        parts.append(
            (own.limit(n - offset) if few else own)
            .withColumn(out_col, F.col("_row_in_file") + F.lit(offset))
            .drop("_file_path", "_file_name", "_row_in_file"))
    if not parts:
        empty = T.StructType([*df.schema.fields, T.StructField(out_col, T.LongType())])
        return spark.createDataFrame([], empty)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
