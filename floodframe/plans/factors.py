"""Which flood factors matter: frequency ratios per class, and correlations.

Factors are the terrain features and NDVI of the wide point table.  Their values may
hold infinities and sentinels, which count as values; null and NaN do not.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from floodframe.functions.names import NDVI_OUTPUT, REQUIRED_FEATURES
from floodframe.operators.order_statistics import values_at_column_ranks
from floodframe.plans.points import points
from floodframe.session import materialized

#: Factors whose values are classes already.
CODED_FACTORS = ["lulc", "flowDir"]
NDVI_COLUMN = "NDVI_2024"
FLOOD_LABEL = "flood_2022"
#: Classes of a measured factor, of about equally many points.
CLASSES = 10
#: What a batch of rows tells about a pair of columns.
_MOMENTS = ["i", "j", "n", "low_x", "high_x", "low_y", "high_y", "mean_x", "mean_y", "xx", "yy", "xy"]


def _factor_columns(df: DataFrame) -> dict:
    """Each factor as double, NaN as null, in the order of the feature table."""
    sources = {name: name for name in REQUIRED_FEATURES} | {NDVI_OUTPUT: NDVI_COLUMN}
    out = {}
    for name, source in sources.items():
        value = F.col(f"`{source}`").cast("double")
        out[name] = F.when(~F.isnan(value), value)
    return out


def flood_frequency_ratio(spark: SparkSession, tables_dir: str, label: str = FLOOD_LABEL) -> DataFrame:
    """Per factor and class: value range, points, flooded points and the frequency ratio.

    The ratio compares a class's share of the flooded points with its share of all
    points.  Measured factors have ten classes by rank; equal values share a class.
    Class borders are exact order statistics, found without sorting a column.
    """
    df = points(spark, tables_dir)
    factors = _factor_columns(df)
    entries = [F.struct(F.lit(name).alias("factor"), value.alias("_v")) for name, value in factors.items()]
    values = df.filter(F.col(label).isNotNull()).select(
        (F.col(label) == 1).alias("flooded"), F.explode(F.array(*entries)).alias("e")).select(
        "flooded", "e.factor", "e._v").filter("_v is not null")

    # A value is in class k or above if at least k tenths of the values are smaller.
    measured = {name: value for name, value in factors.items() if name not in CODED_FACTORS}
    borders = values_at_column_ranks(df.filter(F.col(label).isNotNull()), measured, lambda n: [
        -(-k * n // CLASSES) - 1 for k in range(1, CLASSES)] if n else [])

    group = F.col("_v").cast("bigint")
    for name, own in borders.items():
        above = sum((F.when(F.col("_v") > F.lit(border), 1).otherwise(0) for border in own), F.lit(0))
        group = F.when(F.col("factor") == name, above.cast("bigint")).otherwise(group)
    classes = values.groupBy("factor", group.alias("class")).agg(
        F.min("_v").alias("lowest"), F.max("_v").alias("highest"), F.count("*").alias("n_points"),
        F.count_if("flooded").alias("n_flooded"))
    factor = Window.partitionBy("factor")
    flooded, total = F.sum("n_flooded").over(factor), F.sum("n_points").over(factor)
    return classes.withColumn("frequency_ratio", F.when(
        flooded > 0, (F.col("n_flooded") / flooded) / (F.col("n_points") / total)))


def _pair_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count, range, means and centred products of every pair of columns, a row per pair and batch."""
    for batch in batches:
        columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(batch.num_columns)]
        present = [~np.isnan(values) for values in columns]
        rows = []
        with np.errstate(all="ignore"):  # infinities end as NaN
            for i, j in combinations(range(len(columns)), 2):
                both = present[i] & present[j]
                n = int(np.count_nonzero(both))
                if n:
                    x, y = columns[i][both], columns[j][both]
                    mean_x, mean_y = float(x.mean()), float(y.mean())
                    ranges = [float(end) for end in (x.min(), x.max(), y.min(), y.max())]
                    x, y = x - mean_x, y - mean_y
                    rows.append((i, j, n, *ranges, mean_x, mean_y, float(x @ x), float(y @ y), float(x @ y)))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(values) for values in zip(*rows)], names=_MOMENTS)


def feature_correlations(spark: SparkSession, tables_dir: str, label: str = FLOOD_LABEL) -> DataFrame:
    """Pearson's correlation of every pair of factors, and of each with the flood label.

    The table is read once, for the moments of each batch of rows; these few rows are then put
    together around the means of all rows.  A pair uses the rows in which both have a value; it
    is null if one of them is constant or infinite there.
    """
    df = points(spark, tables_dir)
    columns = _factor_columns(df) | {label: F.col(label).cast("double")}
    values = df.select(*[value.alias(name) for name, value in columns.items()])
    kinds = ["long"] * 3 + ["double"] * 9
    moments = materialized(values.mapInArrow(
        _pair_moments, ", ".join(f"{name} {kind}" for name, kind in zip(_MOMENTS, kinds))), "pair-moments")
    totals = moments.groupBy("i", "j").agg(
        F.sum("n").alias("n_rows"),
        ((F.min("low_x") < F.max("high_x")) & (F.min("low_y") < F.max("high_y"))).alias("varies"),
        *[(F.sum(F.col("n") * F.col(f"mean_{axis}")) / F.sum("n")).alias(f"all_{axis}") for axis in "xy"])

    def centred(a: str, b: str) -> Column:
        return F.sum(F.col(a + b) + F.col("n") * (F.col(f"mean_{a}") - F.col(f"all_{a}"))
                     * (F.col(f"mean_{b}") - F.col(f"all_{b}")))

    value = centred("x", "y") / F.sqrt(centred("x", "x") * centred("y", "y"))
    found = moments.join(F.broadcast(totals), ["i", "j"]).groupBy("i", "j", "n_rows", "varies").agg(value.alias("value"))
    pairs = spark.createDataFrame([(i, j, left, right) for (i, left), (j, right) in combinations(enumerate(columns), 2)],
                                  "i long, j long, left_feature string, right_feature string")
    return pairs.join(F.broadcast(found), ["i", "j"], "left").select(
        "left_feature", "right_feature", F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.when(F.col("varies") & ~F.isnan("value"),
               F.greatest(F.least("value", F.lit(1.0)), F.lit(-1.0))).alias("correlation"))
