"""Pixel maths for north-up and rotated rasters.

A raster's georeference maps a pixel position to the world:
``x(lon) = a*col + b*row + c`` and ``y(lat) = d*col + e*row + f``.  Points are placed
by inverting that map once per raster and applying the inverse to every point:

    k  = 1 / (a*e - b*d)
    ra =  e*k    rb = -b*k    rc = -c*ra - f*rb
    rd = -d*k    re =  a*k    rf = -c*rd - f*re

    col_f = ra*lon + rb*lat + rc      row_f = rd*lon + re*lat + rf

The coefficients are computed with double arithmetic in that order; the shortcut
``(lon - c) / a`` is not equivalent in floating point on cell edges.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_inverse(grids: DataFrame) -> DataFrame:
    """Add ``det``, ``usable`` and the inverse coefficients ``ra`` .. ``rf`` to a grid table."""
    det = F.col("a") * F.col("e") - F.col("b") * F.col("d")
    out = grids.withColumn("det", det).withColumn("usable", (F.col("det") != 0) & ~F.isnan("det"))
    k = F.when(F.col("usable"), F.lit(1.0) / F.col("det"))
    out = out.withColumn("_k", k)
    out = (
        out.withColumn("ra", F.col("e") * F.col("_k"))
        .withColumn("rb", -F.col("b") * F.col("_k"))
        .withColumn("rd", -F.col("d") * F.col("_k"))
        .withColumn("re", F.col("a") * F.col("_k"))
    )
    out = (
        out.withColumn("rc", -F.col("c") * F.col("ra") - F.col("f") * F.col("rb"))
        .withColumn("rf", -F.col("c") * F.col("rd") - F.col("f") * F.col("re"))
    )
    return out.drop("_k")


@dataclass(frozen=True)
class Grid:
    """One raster's size, no-data value and inverse transform, held on the driver."""

    raster_id: str
    height: int
    width: int
    nodata: float | None
    ra: float
    rb: float
    rc: float
    rd: float
    re: float
    rf: float

    @property
    def n_cells(self) -> int:
        return int(self.height) * int(self.width)


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def finite_or_null(x: Column) -> Column:
    return F.when(is_finite(x), x)


def pixel_position(lon: Column, lat: Column, g: Grid) -> tuple[Column, Column]:
    """Fractional ``(col_f, row_f)`` of a point; the raw arithmetic result."""
    col_f = F.lit(g.ra) * lon + F.lit(g.rb) * lat + F.lit(g.rc)
    row_f = F.lit(g.rd) * lon + F.lit(g.re) * lat + F.lit(g.rf)
    return col_f, row_f


def to_index(pos: Column, rounding: str = "trunc") -> Column:
    """Cell index of a fractional position: truncated toward zero or floored.

    NaN, infinite and out-of-range positions give null (``try_cast``), never an error.
    """
    if rounding == "trunc":
        base = pos
    elif rounding == "floor":
        base = F.floor(pos).cast("double")
    else:
        raise ValueError(f"unknown rounding {rounding!r}; use 'trunc' or 'floor'")
    return F.when(is_finite(pos), base.try_cast("bigint"))


def on_axis(pos: Column, size: Column, rounding: str = "trunc") -> Column:
    """Whether the index that :func:`to_index` gives a position is one of ``size`` from 0 on.

    The position itself is compared: a filter on it stays short, where one on the index would
    repeat the whole conversion for each comparison.
    """
    return ((pos > -1) if rounding == "trunc" else (pos >= 0)) & (pos < size) & (size > 0)


def coordinates_valid(lat: Column, lon: Column) -> Column:
    return is_finite(lat) & is_finite(lon)
