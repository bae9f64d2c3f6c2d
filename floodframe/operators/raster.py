"""Point-in-raster lookup as a join between points and a cell table.

A raster is a grid row ``(raster_id, height, width, a..f, nodata)`` plus a cell
table ``(raster_id, grid_row, grid_col, value)``.  Looking a point up is:

* ``locate``: inverse affine transform (literal coefficients, one per raster) and
  truncation to a cell index - pure projection, no shuffle;
* ``unique_cells``: one row per stored cell, the largest non-NaN value when a cell
  was stored twice, so the join can never multiply points;
* a left join on the cell index.  The deduplicated cells of a raster are at most
  ``height * width`` rows, known before anything is read, so the cell side is
  broadcast only under :data:`BROADCAST_CELL_LIMIT`; larger rasters use a shuffle
  join, where AQE splits partitions of densely sampled cells.  Points that cannot
  match (off the grid, unusable coordinates) get spread negative keys instead of
  null ones, so they do not pile into a single shuffle partition.  The spread is a
  hash of the point's own columns: deterministic, so a retried task rebuilds the
  same keys and filters above the lookup still reach the scan.

Lookups in all rasters at once join the grid table instead of naming its rows in the
plan, so their plans are the same for three rasters and for thousands.  Where only
points inside a grid matter, an index of square tiles pairs each point with the rasters
near it (:func:`points_in_grids`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floodframe.functions.affine import (Grid, coordinates_valid, finite_or_null, is_finite, on_axis, pixel_position,
                                         to_index, with_inverse)
from floodframe.session import materialized

# Deduplicated cells broadcast to every task at most (about 100 MB as hash relation).
BROADCAST_CELL_LIMIT = 4_000_000
# Spread of keys given to points that cannot match any cell.
NO_MATCH_SPREAD = 4096
_INVERSE = ("ra", "rb", "rc", "rd", "re", "rf")


class DegenerateTransform(ValueError):
    """The raster's affine transform has a zero determinant and cannot be inverted."""


def _grid_from_row(r) -> Grid:
    return Grid(r["raster_id"], int(r["height"]), int(r["width"]),
                None if r["nodata"] is None else float(r["nodata"]),
                r["ra"], r["rb"], r["rc"], r["rd"], r["re"], r["rf"])


def _grid_rows(grids: DataFrame) -> DataFrame:
    cols = set(grids.columns)
    g = grids if "nodata" in cols else grids.withColumn("nodata", F.lit(None).cast("double"))
    return with_inverse(g).select("raster_id", "height", "width", "nodata", "usable",
                                  "ra", "rb", "rc", "rd", "re", "rf")


def load_grid(grids: DataFrame, raster_id: str) -> Grid:
    """The grid of one raster; raises for an unknown raster or a zero determinant."""
    rows = _grid_rows(grids).filter(F.col("raster_id") == raster_id).limit(2).collect()
    if not rows:
        raise KeyError(f"raster {raster_id!r} is not in the grid table")
    if len(rows) > 1:
        raise ValueError(f"raster {raster_id!r} has more than one grid row")
    if not rows[0]["usable"]:
        raise DegenerateTransform(f"raster {raster_id!r} has a zero determinant")
    return _grid_from_row(rows[0])


def usable_grids(grids: DataFrame) -> DataFrame:
    """``raster_id`` and ``_g`` (size, no-data value and inverse transform) of invertible rasters."""
    return _grid_rows(grids).filter("usable").select("raster_id", F.struct(
        "raster_id", F.col("height").cast("bigint").alias("height"), F.col("width").cast("bigint").alias("width"),
        F.col("nodata").cast("double").alias("nodata"), *_INVERSE).alias("_g"))


def _grid_params(g: Grid) -> Column:
    """The raster's constants as one literal struct."""
    return F.struct(
        F.lit(g.raster_id).alias("raster_id"), F.lit(g.height).cast("bigint").alias("height"),
        F.lit(g.width).cast("bigint").alias("width"), F.lit(g.nodata).cast("double").alias("nodata"),
        *[F.lit(float(getattr(g, k))).alias(k) for k in _INVERSE])


def _locate_with(df: DataFrame, p: str, rounding: str, lat: str, lon: str) -> DataFrame:
    """Add ``_valid, grid_row, grid_col, inside`` from the grid struct column ``p``.

    Each step is its own projection over plain column references, so the pixel
    arithmetic is evaluated once per row and the generated code stays small.
    """
    la, lo = F.col(f"`{lat}`"), F.col(f"`{lon}`")

    def c(field: str):
        return F.col(f"{p}.{field}")

    df = (df.withColumn("_valid", coordinates_valid(la, lo))
          .withColumn("_col_f", c("ra") * lo + c("rb") * la + c("rc"))
          .withColumn("_row_f", c("rd") * lo + c("re") * la + c("rf")))
    df = (df.withColumn("grid_row", F.when(F.col("_valid"), to_index(F.col("_row_f"), rounding)))
          .withColumn("grid_col", F.when(F.col("_valid"), to_index(F.col("_col_f"), rounding))))
    inside = on_axis(F.col("_row_f"), c("height"), rounding) & on_axis(F.col("_col_f"), c("width"), rounding)
    return df.withColumn("inside", F.when(F.col("_valid"), F.coalesce(inside, F.lit(False)))) \
        .drop("_col_f", "_row_f")


def locate(points: DataFrame, g: Grid, rounding: str = "trunc",
           lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Add ``grid_row, grid_col, inside`` (null for unusable coordinates) and ``_valid``."""
    located = _locate_with(points.withColumn("_g", _grid_params(g)), "_g", rounding, lat, lon)
    return located.drop("_g")


def pixel_positions(points: DataFrame, g: Grid, lat: str = "lat", lon: str = "lon") -> tuple[Column, Column]:
    col_f, row_f = pixel_position(F.col(lon), F.col(lat), g)
    return finite_or_null(col_f), finite_or_null(row_f)


def _bounds(g: Grid) -> Column:
    return ((F.col("raster_id") == g.raster_id) & (F.col("grid_row") >= 0)
            & (F.col("grid_row") < g.height) & (F.col("grid_col") >= 0) & (F.col("grid_col") < g.width))


def _one_row_per_cell(cells: DataFrame) -> DataFrame:
    """``cell_value`` is the largest non-NaN value stored for a cell."""
    v = F.col("value").cast("double")
    return cells.groupBy("raster_id", "grid_row", "grid_col").agg(F.max(F.when(~F.isnan(v), v)).alias("cell_value"))


def unique_cells(cells: DataFrame, g: Grid) -> DataFrame:
    """One row per in-grid cell of a raster; ``value`` is the largest non-NaN one."""
    return _one_row_per_cell(cells.filter(_bounds(g)))


def _join_names(cells: DataFrame) -> DataFrame:
    return cells.select(F.col("raster_id").alias("_cr"), F.col("grid_row").alias("_jr"),
                        F.col("grid_col").alias("_jc"), "cell_value")


def _cell_side(cells: DataFrame, g: Grid) -> DataFrame:
    """The join side: one row per stored in-grid cell.

    A cell table that already carries ``cell_value`` (the output of :func:`unique_cells`,
    for instance written once for a long-running stream) is used as it is.
    """
    done = cells.filter(_bounds(g)) if "cell_value" in cells.columns else unique_cells(cells, g)
    u = _join_names(done)
    return F.broadcast(u) if g.n_cells <= BROADCAST_CELL_LIMIT else u


_FIXED_WIDTH = (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)


def _spread_source(df: DataFrame, names: list[str] | None = None) -> list[Column]:
    """Columns whose hash spreads unmatched points.

    Fixed-width columns (ids, coordinates, measurements) are cheap to hash and tell
    points apart; long text is left out unless nothing else is there.  Maps cannot
    be hashed.
    """
    fields = [f for f in df.schema.fields if names is None or f.name in names]
    fixed = [f for f in fields if isinstance(f.dataType, _FIXED_WIDTH)]
    chosen = fixed or [f for f in fields if not isinstance(f.dataType, T.MapType)]
    return [F.col(f"`{f.name}`") for f in chosen]


def _join_keys(inside: Column, grid_row: Column, grid_col: Column,
               spread_source: list[Column]) -> tuple[Column, Column]:
    spread = (-1 - F.pmod(F.xxhash64(*spread_source), F.lit(NO_MATCH_SPREAD))) if spread_source \
        else F.lit(-1).cast("bigint")
    return (F.when(F.coalesce(inside, F.lit(False)), grid_row).otherwise(spread),
            F.when(F.coalesce(inside, F.lit(False)), grid_col).otherwise(F.lit(-1).cast("bigint")))


def lookup(points: DataFrame, cells: DataFrame, g: Grid, rounding: str = "trunc",
           lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Points plus ``grid_row, grid_col, inside, cell_value, _valid``; one row per point."""
    spread = _spread_source(points)
    located = locate(points, g, rounding, lat, lon)
    jr, jc = _join_keys(F.col("inside"), F.col("grid_row"), F.col("grid_col"), spread)
    keyed = located.withColumn("_jr", jr).withColumn("_jc", jc)
    side = _cell_side(cells, g).drop("_cr")
    return keyed.join(side, ["_jr", "_jc"], "left").drop("_jr", "_jc")


def lookup_all(points: DataFrame, cells: DataFrame, grids: DataFrame,
               keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``raster_id, grid_row, grid_col, inside, valid, cell_value, nodata``:
    one row per point and usable raster of the grid table."""
    per_raster = points.select(*[F.col(f"`{c}`") for c in keep], "lat", "lon").crossJoin(
        usable_grids(grids).select("_g"))  # the result has a row for each pair
    located = _locate_with(per_raster, "_g", "trunc", "lat", "lon")
    spread = _spread_source(points, [*keep, "lat", "lon"])
    jr, jc = _join_keys(F.col("inside"), F.col("grid_row"), F.col("grid_col"), spread)
    keyed = located.select(
        *[F.col(f"`{c}`") for c in keep], F.col("_g.raster_id").alias("raster_id"),
        F.col("_g.nodata").alias("nodata"), "grid_row", "grid_col", "inside",
        F.col("_valid").alias("valid"), jr.alias("_jr"), jc.alias("_jc"))
    # Points without a cell have negative keys.
    side = _join_names(_one_row_per_cell(cells.filter("grid_row >= 0 and grid_col >= 0")))
    joined = keyed.join(side, (keyed["raster_id"] == side["_cr"]) & (keyed["_jr"] == side["_jr"])
                        & (keyed["_jc"] == side["_jc"]), "left")
    return joined.select(*[keyed[c] for c in keep], keyed["raster_id"], "grid_row", "grid_col",
                         "inside", "valid", "cell_value", keyed["nodata"])


def _grid_tiles(grids: DataFrame) -> DataFrame:
    """``_g`` of each usable raster with the tiles that it may touch: ``_level, _tx, _ty``.

    Tiles of level k are squares of 2**k degrees.  A raster has the level whose tiles are at
    least as large as itself, so it touches four of them at most.
    """
    def corner(x: str, y: str, z: str, row: Column, col: Column) -> Column:
        return F.col(x) * col + F.col(y) * row + F.col(z)

    # One cell more on each side than truncated positions can reach.
    rows, cols = (F.lit(-2), F.col("height") + 1), (F.lit(-2), F.col("width") + 1)
    ends = grids.select("*", *[
        extreme(*[corner(*names, row, col) for row in rows for col in cols]).alias(f"_{side}{axis}")
        for axis, names in (("x", "abc"), ("y", "def")) for side, extreme in (("lo", F.least), ("hi", F.greatest))])
    extent = F.greatest(F.col("_hix") - F.col("_lox"), F.col("_hiy") - F.col("_loy"))
    levels = ends.filter(is_finite(extent) & (extent > 0)).select(
        "raster_id", "_lox", "_hix", "_loy", "_hiy", F.ceil(F.log2(extent)).cast("int").alias("_level"))

    def touched(axis: str) -> Column:
        size = F.pow(F.lit(2.0), F.col("_level"))
        return F.explode(F.array_distinct(F.array(F.floor(F.col(f"_lo{axis}") / size), F.floor(F.col(f"_hi{axis}") / size))))

    tiles = levels.withColumn("_tx", touched("x")).withColumn("_ty", touched("y"))
    return usable_grids(grids).join(tiles.select("raster_id", "_level", "_tx", "_ty"), "raster_id").drop("raster_id")


def points_in_grids(points: DataFrame, grids: DataFrame) -> DataFrame:
    """The point columns plus ``raster_id, nodata, grid_row, grid_col``, a row for each raster around a point.

    Points meet only the rasters that touch their tile, so pairs that lie apart are never made.
    The tiles are written first: Spark then knows their size, and shuffles the points only if
    there are too many tiles to broadcast.
    """
    tiles = materialized(_grid_tiles(grids), "grid-tiles")
    levels = [row["_level"] for row in tiles.select("_level").distinct().collect()]  # exponents of two: a few dozen
    size = F.pow(F.lit(2.0), F.col("_level"))
    placed = points.filter(coordinates_valid(F.col("lat"), F.col("lon"))).select(
        "*", F.explode(F.array(*[F.lit(level) for level in levels]).cast("array<int>")).alias("_level")).select(
        "*", F.floor(F.col("lon") / size).alias("_tx"), F.floor(F.col("lat") / size).alias("_ty"))
    near = placed.join(tiles, ["_level", "_tx", "_ty"])
    return _locate_with(near, "_g", "trunc", "lat", "lon").filter("inside").select(
        *[F.col(f"`{c}`") for c in points.columns], "_g.raster_id", "_g.nodata", "grid_row", "grid_col")


def lookup_inside(points: DataFrame, cells: DataFrame, grids: DataFrame) -> DataFrame:
    """:func:`points_in_grids` with ``cell_value``, null for cells that are absent or hold no number."""
    return points_in_grids(points, grids).join(
        _one_row_per_cell(cells), ["raster_id", "grid_row", "grid_col"], "left")


def filled_value(valid: Column, inside: Column, cell_value: Column, fill: float) -> Column:
    """Cell value inside the grid, ``fill`` outside, null for unusable coordinates."""
    return F.when(~valid, F.lit(None).cast("double")).when(inside, cell_value).otherwise(F.lit(float(fill)))
