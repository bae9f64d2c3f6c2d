"""Completeness filter, column ranges and min-max scaling.

Scaling is two passes over the input: one aggregate (partial per task, then one
final row) gives every column's min and max, and a projection applies them as
literals.  The aggregate row is the only thing that reaches the driver.  A job that
writes its rows before it scales them can observe the aggregate as they are written,
which saves the first pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T


def qcol(name: str) -> Column:
    """A column by exact name, safe for names with dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_numeric_type(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def numeric_columns(df: DataFrame, include_boolean: bool = False) -> list[str]:
    """Names of numeric columns in table order (booleans optionally counted as 0/1)."""
    out = []
    for f in df.schema.fields:
        if is_numeric_type(f.dataType) or (include_boolean and isinstance(f.dataType, T.BooleanType)):
            out.append(f.name)
    return out


def _is_floating(dt: T.DataType) -> bool:
    return isinstance(dt, (T.DoubleType, T.FloatType))


def as_double(df: DataFrame, name: str) -> Column:
    """The column as double with NaN turned into null."""
    c = qcol(name)
    dt = df.schema[name].dataType
    if isinstance(dt, T.BooleanType):
        c = c.cast("int")
    d = c.cast("double")
    return F.when(~F.isnan(d), d) if _is_floating(dt) or isinstance(dt, T.DecimalType) else d


def complete_rows(df: DataFrame) -> Column:
    """True when no column is null and no floating column is NaN."""
    cond = F.lit(True)
    for f in df.schema.fields:
        c = qcol(f.name)
        cond = cond & c.isNotNull()
        if _is_floating(f.dataType):
            cond = cond & ~F.isnan(c)
    return cond


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Keep rows with a value in every column (text included); NaN counts as missing."""
    return df.filter(complete_rows(df))


def range_aggregates(df: DataFrame, columns: list[str]) -> list[Column]:
    """``lo0, hi0, lo1, ...``: min and max of each column, NaN ignored."""
    values = [as_double(df, name) for name in columns]
    return [end(v).alias(f"{side}{i}") for i, v in enumerate(values) for side, end in (("lo", F.min), ("hi", F.max))]


def range_row(df: DataFrame, columns: list[str],
              observed: Observation | None = None) -> dict[str, tuple[float | None, float | None]]:
    """Min and max of each column (NaN ignored) from one aggregate.

    ``observed`` has the :func:`range_aggregates` of the same columns, if an earlier job over
    the rows observed them.
    """
    if not columns:
        return {}
    row = observed.get if observed else df.agg(*range_aggregates(df, columns)).first()
    return {name: (row[f"lo{i}"], row[f"hi{i}"]) for i, name in enumerate(columns)}


def column_ranges(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``column_name, min, max`` per numeric column, from one aggregate and a stack."""
    cols = columns if columns is not None else numeric_columns(df)
    aggs = []
    for i, name in enumerate(cols):
        v = as_double(df, name)
        aggs.append(F.struct(F.lit(name).alias("column_name"), F.min(v).alias("min"),
                             F.max(v).alias("max")).alias(f"c{i}"))
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*[F.col(f"c{i}") for i in range(len(cols))])).alias("r")) \
        .select("r.column_name", "r.min", "r.max")


def scaled(value: Column, lo: float | None, hi: float | None) -> Column:
    """``(x - min) / (max - min)`` in double; 0.0 for a constant column; NaN becomes null."""
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if lo == hi:
        return F.when(value.isNotNull(), F.lit(0.0))
    out = (value - F.lit(lo)) / (F.lit(hi) - F.lit(lo))
    return F.when(~F.isnan(out), out)


def minmax_scale(df: DataFrame, columns: list[str] | None = None,
                 exclude: tuple[str, ...] | list[str] = (), observed: Observation | None = None) -> DataFrame:
    """Scale numeric (and boolean) columns to [0, 1] by their own range; others pass through.

    ``observed``: see :func:`range_row`.
    """
    cols = columns if columns is not None else numeric_columns(df, include_boolean=True)
    cols = [c for c in cols if c not in set(exclude)]
    ranges = range_row(df, cols, observed)
    out = []
    for f in df.schema.fields:
        if f.name in ranges:
            lo, hi = ranges[f.name]
            out.append(scaled(as_double(df, f.name), lo, hi).alias(f.name))
        else:
            out.append(qcol(f.name))
    return df.select(*out)


def normalize(df: DataFrame, exclude: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Drop incomplete rows, then scale every numeric column over the rows left."""
    return minmax_scale(drop_incomplete_rows(df), exclude=exclude)
