"""Summary statistics per column: count, mean, sample deviation, min, quartiles, max.

Quartiles are linearly interpolated (rank ``q * (n - 1)``) and exact.  For the columns of a wide
table, :mod:`floodframe.operators.order_statistics` finds the values at the ranks needed.  For
groups of a long table they are found by counting: each round splits the interval that holds a rank
into :data:`BUCKETS` parts, counts the values in each, and goes on with the part that
holds the rank, until that part has one distinct value.  A round is one partial
aggregate, so no column's values are ever gathered or sorted, however large the table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from floodframe.operators.order_statistics import column_moments, values_at_column_ranks
from floodframe.operators.scaling import as_double, numeric_columns, qcol
from floodframe.session import materialized

QUARTILES = (0.25, 0.5, 0.75)
#: Parts into which a round splits an interval.
BUCKETS = 4096
#: Accuracy of approximate quartiles unless the caller names another.
SKETCH_ACCURACY = 10_000
STAT_COLUMNS = ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]


def finite_mean(mean: Column, low: Column, high: Column) -> Column:
    """The mean, kept between the extremes that rounding of the sum may pass; NaN is null."""
    return F.when(~F.isnan(mean), F.greatest(F.least(mean, high), low))


def _finite_or_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def _moments(v: Column) -> list[Column]:
    return [
        F.count(v).cast("bigint").alias("count"),
        finite_mean(F.avg(v), F.min(v), F.max(v)).alias("mean"),
        _finite_or_null(F.stddev_samp(v)).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    ]


def _bucket(v: Column, low: Column, high: Column, wide: bool) -> Column:
    """The part of ``[low, high]`` that ``v`` falls in; each end has a part of its own."""
    def scaled(x: Column) -> Column:  # the first round copes with values of very different size
        return F.signum(x) * F.log1p(F.abs(x)) if wide else x / 2

    share = (scaled(v) - scaled(low)) / (scaled(high) - scaled(low))
    inner = F.least(F.greatest(F.floor(F.nanvl(share, F.lit(0.0)) * BUCKETS), F.lit(1)), F.lit(BUCKETS - 2))
    return F.when(v <= low, 0).when(v >= high, BUCKETS - 1).otherwise(inner).cast("int")


def values_at_ranks(base: DataFrame, ranks: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, rank, value`` for ranks (from 0) given with the ends of their interval.

    ``ranks`` has ``keys``, ``rank``, ``left`` (the rank within the interval), ``low`` and ``high``.
    It is small next to the values, and written before each round, so Spark knows its
    size when it chooses the join.
    """
    first = True
    while True:
        ranks = materialized(ranks, "quartile-ranks")
        open_ranks = ranks.filter("low < high")
        if open_ranks.isEmpty():
            return ranks.select(*keys, "rank", F.col("low").alias("value"))
        intervals = open_ranks.select(*keys, "low", "high").distinct()
        counts = base.join(intervals, keys).filter("_v >= low and _v <= high").groupBy(
            *keys, "low", _bucket(F.col("_v"), F.col("low"), F.col("high"), first).alias("bucket")).agg(
            F.count(F.lit(1)).alias("n"), F.min("_v").alias("least"), F.max("_v").alias("most"))
        up_to = Window.partitionBy(*keys, "low").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
        counts = counts.withColumn("after", F.sum("n").over(up_to)).withColumn("before", F.col("after") - F.col("n"))
        found = open_ranks.join(counts, [*keys, "low"]).filter("left >= before and left < after").select(
            *keys, "rank", (F.col("left") - F.col("before")).alias("left"),
            F.col("least").alias("low"), F.col("most").alias("high"))
        ranks, first = ranks.filter("low = high").unionByName(found), False


def describe_long(long_df: DataFrame, keys: list[str], value: str = "value",
                  exact: bool = True, accuracy: int | None = None) -> DataFrame:
    """Statistics of ``value`` per group of ``keys`` over non-null, non-NaN values.

    Groups without any value are left out.  With ``exact=False`` the quartiles come
    straight from ``percentile_approx`` (each one a value of the column).
    """
    v = F.col(value).cast("double")
    base = long_df.select(*keys, F.when(~F.isnan(v), v + F.lit(0.0)).alias("_v")).filter(F.col("_v").isNotNull())
    names = [f"q{int(q * 100)}" for q in QUARTILES]
    if not exact:
        stats = base.groupBy(*keys).agg(*_moments(F.col("_v")), F.percentile_approx(
            "_v", list(QUARTILES), accuracy or SKETCH_ACCURACY).alias("_q"))
        return stats.select(*keys, "count", "mean", "std", "min",
                            *[F.col("_q")[i].alias(name) for i, name in enumerate(names)], "max")

    stats = materialized(base.groupBy(*keys).agg(*_moments(F.col("_v"))), "moments")
    places = [F.lit(q) * (F.col("count") - 1) for q in QUARTILES]
    wanted = F.array_distinct(F.array(*[end(place).cast("bigint") for place in places for end in (F.floor, F.ceil)]))
    ranks = stats.select(*keys, F.explode(wanted).alias("rank"), "min", "max").select(
        *keys, "rank", F.col("rank").alias("left"), F.col("min").alias("low"), F.col("max").alias("high"))
    values = values_at_ranks(base, ranks, keys).groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("rank", "value"))).alias("at"))
    quartiles = []
    for place, name in zip(places, names, strict=True):
        low = F.element_at("at", F.floor(place).cast("bigint"))
        high = F.element_at("at", F.ceil(place).cast("bigint"))
        between = F.when(low == high, low).otherwise(low + (high - low) * (place - F.floor(place)))
        quartiles.append(_finite_or_null(between).alias(name))
    return stats.join(values, keys).select(*keys, "count", "mean", "std", "min", *quartiles, "max")


def unpivot_numeric(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``column_position, column_name, value`` (double, NaN as null) for numeric columns."""
    cols = columns if columns is not None else numeric_columns(df)
    entries = [F.struct(F.lit(i).cast("bigint").alias("column_position"),
                        F.lit(c).alias("column_name"), as_double(df, c).alias("value"))
               for i, c in enumerate(cols)]
    return df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def _quartile(q: float, n: int, low: float, high: float) -> float:
    """Between the values next to the place ``q * (n - 1)``."""
    return low if low == high else low + (high - low) * (q * (n - 1) % 1)


def describe_numeric(df: DataFrame, columns: list[str] | None = None, exact: bool = True,
                     accuracy: int | None = None) -> DataFrame:
    """One statistics row per numeric column, in table order, for a wide table.

    Columns with no value at all still get a row (count 0, other statistics null).
    """
    cols = columns if columns is not None else numeric_columns(df)
    schema = "column_name string, count bigint, " + ", ".join(f"{name} double" for name in STAT_COLUMNS[1:])
    if exact:
        values = {name: qcol(name) for name in cols}
        moments = column_moments(df, values)
        found = values_at_column_ranks(
            df, values, lambda n: [end(q * (n - 1)) for q in QUARTILES for end in (math.floor, math.ceil)] if n else [])
        rows = []
        for name, (n, mean, squares, low, high) in moments.items():
            ends = found[name] or [math.nan] * 2 * len(QUARTILES)
            numbers = [max(min(mean, high), low) if mean == mean else mean, math.sqrt(squares / (n - 1)) if n > 1 else math.nan,
                       low, *[_quartile(q, n, *ends[2 * k: 2 * k + 2]) for k, q in enumerate(QUARTILES)], high]
            rows.append((name, n, *[None if math.isnan(x) else float(x) for x in numbers]))
        return df.sparkSession.createDataFrame(rows, schema)
    stats = describe_long(unpivot_numeric(df, cols), ["column_name"], exact=False, accuracy=accuracy)
    order = df.sparkSession.createDataFrame(
        [(c, i) for i, c in enumerate(cols)], "column_name string, column_position bigint")
    return (
        order.join(stats, "column_name", "left")
        .select("column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                *STAT_COLUMNS[1:], "column_position")
        .orderBy("column_position").drop("column_position")
    )


def describe_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column_name, count, n_unique, top, freq`` per text column.

    Frequencies come from one grouped count over (column, value) pairs with partial
    aggregation; the top value is the most frequent one, ties broken by the smallest
    value in code-point order.
    """
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
               for c in columns]
    pairs = df.select(F.explode(F.array(*entries)).alias("e")).select("e.*").filter(
        F.col("value").isNotNull())
    freq = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    best = freq.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("count"),
        F.count(F.lit(1)).cast("bigint").alias("n_unique"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("value"))).alias("b"))
    order = df.sparkSession.createDataFrame(
        [(c, i) for i, c in enumerate(columns)], "column_name string, column_position bigint")
    return (
        order.join(best, "column_name", "left")
        .select("column_name",
                F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                F.coalesce("n_unique", F.lit(0)).cast("bigint").alias("n_unique"),
                F.col("b.value").alias("top"),
                (-F.col("b.neg")).cast("bigint").alias("freq"), "column_position")
        .orderBy("column_position").drop("column_position")
    )
