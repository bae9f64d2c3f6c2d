"""CSV files stored as line tables ``(file_path, line_no, line)``.

Raw sheets and optimiser logs arrive one text line per row.  Line 0 of a file is
its header; every later line that is not empty is a record.  Parsing is per-row
Column work; the only per-file state is the header, which is one small row per
file and is joined back to the records (Spark broadcasts it at run time when it is
small, and splits a skewed file's partition otherwise).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodframe.functions.csvtext import csv_fields, is_missing
from floodframe.operators.ordinal import number_within_groups


def is_record_line(line_no, line):
    return (line_no > 0) & (F.length(line) > 0)


def headers(lines: DataFrame) -> DataFrame:
    """One row per file with a header line: ``file_path, names`` (names kept exactly)."""
    return lines.filter(F.col("line_no") == 0).select(
        "file_path", csv_fields(F.col("line")).alias("names"))


def header_catalog(lines: DataFrame) -> DataFrame:
    """``file_path, position, column_name, n_columns``: one row per header field."""
    return headers(lines).select(
        "file_path", F.size("names").cast("bigint").alias("n_columns"),
        F.posexplode("names").alias("position", "column_name"),
    ).select("file_path", F.col("position").cast("bigint").alias("position"),
             "column_name", "n_columns")


def record_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(is_record_line(F.col("line_no"), F.col("line")))


def record_counts(lines: DataFrame) -> DataFrame:
    """``file_path, n_records`` for every file that has any line (header-only gives 0)."""
    return lines.groupBy("file_path").agg(
        F.count_if(is_record_line(F.col("line_no"), F.col("line"))).cast("bigint")
        .alias("n_records"))


def records(lines: DataFrame) -> DataFrame:
    """``file_path, line_no, record_no, fields`` for every record; ``record_no`` from 0."""
    numbered = number_within_groups(
        record_lines(lines).select("file_path", "line_no", "line"),
        "file_path", "line_no", "record_no")
    return numbered.select("file_path", "line_no", "record_no",
                           csv_fields(F.col("line")).alias("fields"))


def records_with_header(lines: DataFrame) -> DataFrame:
    """Records joined to their file's header names (files without a header drop out)."""
    return records(lines).join(headers(lines), "file_path")


def cells(lines: DataFrame, numbered: bool = True) -> DataFrame:
    """Long form: one row per record and header column.

    ``value`` is the unquoted field text, null when the record is short; ``missing``
    marks null values and missing-value tokens.  Fields beyond the header are dropped.
    Without ``numbered``, which costs a shuffle of all lines, ``record_no`` is null.
    """
    rec = records_with_header(lines) if numbered else record_lines(lines).select(
        "file_path", F.lit(None).cast("bigint").alias("record_no"), csv_fields(F.col("line")).alias("fields")).join(
        headers(lines), "file_path")
    exploded = rec.select(
        "file_path", "record_no", "fields",
        F.posexplode("names").alias("position", "column_name"))
    value = F.try_element_at(F.col("fields"), F.col("position") + 1)
    return exploded.select(
        "file_path", "record_no", F.col("position").cast("bigint").alias("position"),
        "column_name", value.alias("value"), is_missing(value).alias("missing"))
