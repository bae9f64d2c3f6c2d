"""Exact 0-based numbering of rows within groups, in key order, without hot groups.

``row_number().over(Window.partitionBy(g).orderBy(o))`` puts every group in one task,
so a file holding a third of all lines would be numbered by one core.  Here the
integral ordering key is cut into fixed-width blocks (``o div block_size``):

1. a small table counts rows per ``(group, block)`` (partial aggregation, so a hot
   group costs nothing extra);
2. running sums give each block the number of rows of its group in earlier blocks.
   They are taken in two levels - over spans of :data:`DEFAULT_SPAN` blocks, then
   over the blocks inside a span - so no window holds more than a few thousand rows,
   even for a group of hundreds of billions of rows;
3. ``row_number`` inside ``(group, block)`` - at most ``block_size`` rows per window
   partition - plus the block offset is the rank.

The result depends only on the data, never on how it is split or partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_SIZE = 1 << 16
DEFAULT_SPAN = 1 << 12


def number_within_groups(df: DataFrame, group_col: str, order_col: str, out_col: str,
                         block_size: int = DEFAULT_BLOCK_SIZE,
                         span: int = DEFAULT_SPAN) -> DataFrame:
    """Add ``out_col``: the 0-based rank of each row within ``group_col`` by ``order_col``.

    ``order_col`` must be integral and ``(group_col, order_col)`` unique.
    """
    blocked = df.withColumn("_blk", F.floor(F.col(order_col) / F.lit(block_size)).cast("bigint"))
    counts = blocked.groupBy(group_col, "_blk").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_span", F.floor(F.col("_blk") / F.lit(span)).cast("bigint"))
    span_counts = counts.groupBy(group_col, "_span").agg(F.sum("_n").alias("_sn"))
    earlier_spans = Window.partitionBy(group_col).orderBy("_span").rowsBetween(
        Window.unboundedPreceding, -1)
    span_offsets = span_counts.select(
        group_col, "_span", F.coalesce(F.sum("_sn").over(earlier_spans), F.lit(0)).alias("_sb"))
    earlier_blocks = Window.partitionBy(group_col, "_span").orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.join(span_offsets, [group_col, "_span"]).select(
        group_col, "_blk",
        (F.col("_sb") + F.coalesce(F.sum("_n").over(earlier_blocks), F.lit(0))).alias("_before"))
    inside = Window.partitionBy(group_col, "_blk").orderBy(order_col)
    return (
        blocked.withColumn("_in_blk", F.row_number().over(inside) - 1)
        .join(offsets, [group_col, "_blk"])
        .withColumn(out_col, (F.col("_before") + F.col("_in_blk")).cast("bigint"))
        .drop("_blk", "_in_blk", "_before")
    )
