"""Removal of repeated passages of lines.

Every window of three consecutive lines is hashed.  A window that occurs more than
once in the corpus is kept where it comes first, by document id, and the lines under
all its later occurrences go.  Overlapping windows merge into longer passages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodframe.llm.common import fresh_name, text_key
from floodframe.session import materialized

WINDOW = 3


def line_windows(documents: DataFrame) -> DataFrame:
    """One row per window of three lines: ``doc_id``, ``key``, ``at`` and a 96-bit hash.

    Windows of blank lines alone are left out, since they carry no text.
    """
    hashes = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(F.rtrim(line)))
    rows = documents.select("doc_id", text_key().alias("key"), hashes.alias("lines"))
    count = F.size("lines") - (WINDOW - 1)
    shifted = [F.slice("lines", shift + 1, count).alias(f"line{shift}") for shift in range(WINDOW)]
    windows = rows.where(F.size("lines") >= WINDOW).select(
        "doc_id", "key", F.posexplode(F.arrays_zip(*shifted)).alias("at", "window"))
    parts = [F.col(f"window.line{shift}") for shift in range(WINDOW)]
    blank = F.xxhash64(F.lit(""))
    return windows.where(~((parts[0] == blank) & (parts[1] == blank) & (parts[2] == blank))).select(
        "doc_id", "key", "at", F.xxhash64(*parts).alias("hash"), F.hash(*parts).alias("check"))


def later_occurrences(documents: DataFrame) -> DataFrame:
    """Per document, the sorted line numbers at which an already seen window starts."""
    windows = line_windows(documents)
    place = F.struct("doc_id", "key", "at")
    repeated = materialized(
        windows.groupBy("hash", "check").agg(F.min(place).alias("first"), F.count("*").alias("n"))
        .where("n > 1").drop("n"), "repeated-windows")
    return (
        windows.join(repeated, ["hash", "check"])
        .where(~place.eqNullSafe(F.col("first")))
        .groupBy("doc_id", "key").agg(F.sort_array(F.collect_set("at")).alias("starts"))
    )


def covered_spans(starts: Column) -> Column:
    """Merge sorted window starts into spans of lines (``first``, ``last``), both included."""
    opens = F.filter(starts, lambda at, i: (i == 0) | (at > F.get(starts, i - 1) + WINDOW))
    closes = F.filter(starts, lambda at, i: F.coalesce(F.get(starts, i + 1) > at + WINDOW, F.lit(True)))
    return F.zip_with(opens, closes, lambda first, last: F.struct(
        first.alias("first"), (last + (WINDOW - 1)).alias("last")))


def _kept_lines(lines: Column, spans: Column) -> Column:
    """The lines outside ``spans``: those before each span, then those after the last."""
    before = F.transform(spans, lambda span, i: F.slice(
        lines,
        F.coalesce(F.get(spans, i - 1)["last"] + 1, F.lit(0)) + 1,
        span["first"] - F.coalesce(F.get(spans, i - 1)["last"] + 1, F.lit(0))))
    after = F.slice(lines, F.element_at(spans, -1)["last"] + 2,
                    F.size(lines) - F.element_at(spans, -1)["last"] - 1)
    return F.concat(F.flatten(before), after)


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with later occurrences of repeated three-line windows cut from ``text``.

    Adds ``removed``, the spans of removed line numbers (from 0; null: none removed).
    Lines are compared without trailing blanks.  Texts that are null, or shorter than
    three lines, stay as they are.  Rows equal in ``doc_id`` and text count as one place,
    so copies of a row never remove each other.  Other columns pass through.
    """
    names = {name: fresh_name(documents, name) for name in ("_id", "_key", "_own_key", "removed")}
    spans = later_occurrences(documents).select(
        F.col("doc_id").alias(names["_id"]), F.col("key").alias(names["_key"]),
        covered_spans(F.col("starts")).alias(names["removed"]))
    keyed = documents.withColumn(names["_own_key"], text_key())
    joined = keyed.join(
        spans, F.col("doc_id").eqNullSafe(F.col(names["_id"]))
        & (F.col(names["_own_key"]) == F.col(names["_key"])), "left")
    removed = F.col(names["removed"])
    text = F.when(removed.isNull(), F.col("text")).otherwise(
        F.array_join(_kept_lines(F.split("text", "\n"), removed), "\n"))
    return joined.select(
        *(text.alias(name) if name == "text" else F.col(f"`{name}`") for name in documents.columns),
        removed)
