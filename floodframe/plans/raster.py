"""Raster enrichment jobs: give points the rainfall of the cell under them.

All of them read ``feature_points``, ``raster_grids`` and ``raster_cells``.  The grid
row of a raster (size and transform) is the only thing read on the driver; the
points are located by a projection and matched by a join (see
:mod:`floodframe.operators.raster` for the join strategy).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodframe.functions.affine import coordinates_valid
from floodframe.operators import raster as R
from floodframe.operators.scaling import qcol
from floodframe.session import new_output_dir, table_path
from floodframe.sources import csv_io
from floodframe.sources.tables import read_table, with_storage_index

ANNUAL_RASTER = "rain_annual_2024"
WET_SEASON_RASTER = "rain_wet_season_2024"
RAINFALL = "rainfall"


def _inputs(spark: SparkSession, tables_dir: str):
    return (read_table(spark, tables_dir, "feature_points"),
            read_table(spark, tables_dir, "raster_grids"),
            read_table(spark, tables_dir, "raster_cells"))


def enrich_points(points: DataFrame, grids: DataFrame | R.Grid, cells: DataFrame, raster_id: str,
                  rounding: str = "trunc", fill: float = 0.0,
                  column: str = RAINFALL) -> DataFrame:
    """Points with ``grid_row, grid_col, inside`` and the raster value in ``column``.

    Inside the grid the value is the stored cell value (null for an absent, null or
    NaN cell; the no-data value is kept); outside it is ``fill``; for a null, NaN or
    infinite coordinate it is null.  A zero-determinant transform is an error.
    ``grids`` is the grid table, or the raster's grid when the caller has loaded it.
    """
    g = grids if isinstance(grids, R.Grid) else R.load_grid(grids, raster_id)
    looked = R.lookup(points, cells, g, rounding)
    return looked.withColumn(
        column, R.filled_value(F.col("_valid"), F.col("inside"), F.col("cell_value"), fill)
    ).drop("cell_value", "_valid")


def add_raster_value(spark: SparkSession, tables_dir: str, raster_id: str = ANNUAL_RASTER,
                     rounding: str = "trunc", output_dir: str | None = None,
                     write: bool = True) -> DataFrame:
    """``point_id, lat, lon, grid_row, grid_col, inside, rainfall`` for every point row.

    The enriched points are written as CSV and the written output is returned.
    """
    pts, grids, cells = _inputs(spark, tables_dir)
    out = enrich_points(pts.select("point_id", "lat", "lon"), grids, cells, raster_id, rounding)
    out = out.select("point_id", "lat", "lon", "grid_row", "grid_col", "inside", RAINFALL)
    if not write:
        return out
    path = output_dir or new_output_dir(spark, f"rainfall_{raster_id}")
    csv_io.write_csv(out, path)
    return csv_io.read_csv(spark, path, out.schema)


def add_raster_value_rotated(spark: SparkSession, tables_dir: str,
                             raster_id: str = WET_SEASON_RASTER) -> DataFrame:
    """The rainfall lookup against the rotated wet-season raster (non-zero shear terms)."""
    return add_raster_value(spark, tables_dir, raster_id, write=False)


def add_raster_value_floor(spark: SparkSession, tables_dir: str,
                           raster_id: str = ANNUAL_RASTER) -> DataFrame:
    """The rainfall lookup with positions floored, so (-1, 0) falls outside the grid."""
    return add_raster_value(spark, tables_dir, raster_id, rounding="floor", write=False)


def raster_outside_fill(spark: SparkSession, tables_dir: str, raster_id: str = ANNUAL_RASTER,
                        fill: float = 0.0) -> DataFrame:
    """Every point column unchanged except ``rainfall``, replaced in place by the raster value."""
    pts, grids, cells = _inputs(spark, tables_dir)
    enriched = enrich_points(pts.drop(RAINFALL) if RAINFALL in pts.columns else pts,
                             grids, cells, raster_id, fill=fill, column="_new_rainfall")
    cols = [F.col("_new_rainfall").alias(RAINFALL) if c == RAINFALL else qcol(c)
            for c in pts.columns]
    if RAINFALL not in pts.columns:
        cols.append(F.col("_new_rainfall").alias(RAINFALL))
    return enriched.select(*cols)


def world_to_pixel(spark: SparkSession, tables_dir: str,
                   raster_id: str = WET_SEASON_RASTER) -> DataFrame:
    """``point_id, col_f, row_f``: fractional pixel position; NaN and infinities as null."""
    pts, grids, _ = _inputs(spark, tables_dir)
    g = R.load_grid(grids, raster_id)
    col_f, row_f = R.pixel_positions(pts, g)
    return pts.select("point_id", col_f.alias("col_f"), row_f.alias("row_f"))


def pixel_index(spark: SparkSession, tables_dir: str, raster_id: str = ANNUAL_RASTER) -> DataFrame:
    """``point_id, grid_row, grid_col``: the position truncated toward zero, no bounds test."""
    pts, grids, _ = _inputs(spark, tables_dir)
    g = R.load_grid(grids, raster_id)
    located = R.locate(pts.select("point_id", "lat", "lon"), g)
    return located.select("point_id", "grid_row", "grid_col")


def grid_bounds_filter(spark: SparkSession, tables_dir: str, raster_id: str = ANNUAL_RASTER) -> DataFrame:
    """Points whose truncated position is inside the grid."""
    pts, grids, _ = _inputs(spark, tables_dir)
    g = R.load_grid(grids, raster_id)
    located = R.locate(pts.select("point_id", "lat", "lon"), g)
    return located.filter(F.col("inside")).select("point_id", "grid_row", "grid_col")


def raster_point_join(spark: SparkSession, tables_dir: str, raster_id: str = ANNUAL_RASTER) -> DataFrame:
    """``point_id, grid_row, grid_col, cell_value``; no fill off the grid."""
    pts, grids, cells = _inputs(spark, tables_dir)
    g = R.load_grid(grids, raster_id)
    looked = R.lookup(pts.select("point_id", "lat", "lon"), cells, g)
    return looked.select("point_id", "grid_row", "grid_col",
                         F.when(F.col("inside"), F.col("cell_value")).alias("cell_value"))


def raster_values_all_rasters(spark: SparkSession, tables_dir: str, fill: float = 0.0) -> DataFrame:
    """``row_index, raster_id, point_id, rainfall`` for every point row and usable raster."""
    _, grids, cells = _inputs(spark, tables_dir)
    pts = with_storage_index(spark, table_path(tables_dir, "feature_points"))
    looked = R.lookup_all(pts, cells, grids, ["row_index", "point_id"])
    return looked.select("row_index", "raster_id", "point_id",
                         R.filled_value(F.col("valid"), F.col("inside"), F.col("cell_value"), fill)
                         .alias(RAINFALL))


def raster_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per usable raster, how many point rows are bad, outside, on missing cells, no-data or valued."""
    return coverage(*_inputs(spark, tables_dir))


def coverage(points: DataFrame, grids: DataFrame, cells: DataFrame) -> DataFrame:
    """:func:`raster_coverage_report` over given tables.

    Only points inside a grid are looked up; those outside are all other usable ones.
    """
    valid = coordinates_valid(F.col("lat"), F.col("lon"))
    totals = points.agg(F.count_if(~valid).alias("bad_coords"), F.count_if(valid).alias("n_valid"))
    v = F.col("cell_value")
    nodata_hit = F.coalesce(v == F.col("nodata"), F.lit(False))
    inside = R.lookup_inside(points.select("lat", "lon"), cells, grids).groupBy("raster_id").agg(
        F.count("*").alias("n_inside"), F.count_if(v.isNull()).alias("missing_cell"), F.count_if(nodata_hit).alias("nodata"))
    counts = R.usable_grids(grids).select("raster_id").crossJoin(totals).join(inside, "raster_id", "left").na.fill(0)
    return counts.select(
        "raster_id", "bad_coords", (F.col("n_valid") - F.col("n_inside")).alias("outside"), "missing_cell", "nodata",
        (F.col("n_inside") - F.col("missing_cell") - F.col("nodata")).alias("with_value"))


def raster_cell_conflicts(spark: SparkSession, tables_dir: str,
                          output_dir: str | None = None) -> DataFrame:
    """Cells stored more than once, or outside their grid, or of an unknown raster.

    One grouped aggregate over the cell table; the flagged cells are written as a
    separate quarantine table.
    """
    _, grids, cells = _inputs(spark, tables_dir)
    v = F.col("value").cast("double")
    per_cell = cells.groupBy("raster_id", "grid_row", "grid_col").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        (F.count_distinct(F.when(~F.isnan(v), v))
         + F.max(F.when(F.isnan(v), 1).otherwise(0))
         + F.max(F.when(v.isNull(), 1).otherwise(0))).cast("bigint").alias("n_values"))
    dims = grids.select("raster_id", F.col("height").alias("_h"), F.col("width").alias("_w"))
    joined = per_cell.join(dims, "raster_id", "left")
    outside = (F.col("_h").isNull() | (F.col("grid_row") < 0) | (F.col("grid_row") >= F.col("_h"))
               | (F.col("grid_col") < 0) | (F.col("grid_col") >= F.col("_w")))
    flagged = joined.select("raster_id", "grid_row", "grid_col", "n_rows", "n_values",
                            (F.col("n_values") > 1).alias("conflict"), outside.alias("outside")
                            ).filter((F.col("n_rows") > 1) | F.col("outside"))
    path = output_dir or new_output_dir(spark, "raster_cell_conflicts")
    flagged.write.parquet(path)
    return spark.read.parquet(path)


# ------------------------------------------------------------------ SQL checks
# DuckDB statements over views ``feature_points``, ``raster_grids`` and ``raster_cells``.

def _located_sql(raster_id: str | None, rounding: str = "trunc", point_cols: str = "p.*") -> str:
    """Points (x grids) with ``col_f, row_f, grid_row, grid_col, inside, valid``."""
    where = f"WHERE raster_id = '{raster_id}'" if raster_id else "WHERE a * e - b * d <> 0"
    idx = "trunc" if rounding == "trunc" else "floor"
    return f"""
    g0 AS (SELECT raster_id, height, width, nodata, a, b, c, d, e, f,
                  1.0 / (a * e - b * d) AS k FROM raster_grids {where}),
    g1 AS (SELECT *, e * k AS ra, -b * k AS rb, -d * k AS rd, a * k AS re FROM g0),
    g AS (SELECT *, -c * ra - f * rb AS rc, -c * rd - f * re AS rf FROM g1),
    pos AS (SELECT {point_cols}, g.raster_id AS raster_id, g.height, g.width, g.nodata,
                   g.ra * p.lon + g.rb * p.lat + g.rc AS col_f,
                   g.rd * p.lon + g.re * p.lat + g.rf AS row_f,
                   (p.lat IS NOT NULL AND p.lon IS NOT NULL AND isfinite(p.lat) AND isfinite(p.lon))
                       AS valid
            FROM feature_points p, g),
    idx AS (SELECT *,
                   CASE WHEN valid AND isfinite(row_f) THEN CAST({idx}(row_f) AS BIGINT) END AS grid_row,
                   CASE WHEN valid AND isfinite(col_f) THEN CAST({idx}(col_f) AS BIGINT) END AS grid_col
            FROM pos),
    loc AS (SELECT *, CASE WHEN valid THEN coalesce(grid_row >= 0 AND grid_row < height
                                                   AND grid_col >= 0 AND grid_col < width, false)
                      END AS inside FROM idx),
    cells AS (SELECT raster_id, grid_row, grid_col,
                     max(CASE WHEN NOT isnan(value) THEN value END) AS cell_value
              FROM raster_cells GROUP BY raster_id, grid_row, grid_col),
    looked AS (SELECT loc.*, cells.cell_value FROM loc LEFT JOIN cells
               ON loc.inside AND cells.raster_id = loc.raster_id
               AND cells.grid_row = loc.grid_row AND cells.grid_col = loc.grid_col)"""


def _rainfall_sql(fill: str = "0.0") -> str:
    return f"CASE WHEN NOT valid THEN NULL WHEN inside THEN cell_value ELSE {fill} END"


def _enriched_points_sql(raster_id: str, rounding: str = "trunc") -> str:
    return (f"WITH {_located_sql(raster_id, rounding, 'p.point_id, p.lat, p.lon')} "
            f"SELECT point_id, lat, lon, grid_row, grid_col, inside, "
            f"{_rainfall_sql()} AS rainfall FROM looked")


RAINFALL_POINTS_SQL = _enriched_points_sql(ANNUAL_RASTER)
RAINFALL_POINTS_ROTATED_SQL = _enriched_points_sql(WET_SEASON_RASTER)
RAINFALL_POINTS_FLOOR_SQL = _enriched_points_sql(ANNUAL_RASTER, "floor")

_POINT_COLUMN_NAMES = [
    "point_id", "basin", "lat", "lon", "lulc", "Density_River", "Density_Road",
    "Distan2river_met", "Distan2road_met", "aspect", "curvature", "dem", "flowDir", "slope",
    "twi", "NDVI_2019", "NDVI_2022", "NDVI_2024", "flood_2019", "flood_2022", "survey_year",
    "rainfall", "note",
]

RAINFALL_REPLACED_SQL = (
    f"WITH {_located_sql(ANNUAL_RASTER, 'trunc', 'p.*')} SELECT "
    + ", ".join(f"{_rainfall_sql()} AS rainfall" if c == "rainfall" else f'"{c}"'
                for c in _POINT_COLUMN_NAMES)
    + " FROM looked")

PIXEL_POSITION_SQL = (
    f"WITH {_located_sql(WET_SEASON_RASTER, 'trunc', 'p.point_id, p.lat, p.lon')} "
    "SELECT point_id, CASE WHEN isfinite(col_f) THEN col_f END AS col_f, "
    "CASE WHEN isfinite(row_f) THEN row_f END AS row_f FROM idx")

PIXEL_INDEX_SQL = (
    f"WITH {_located_sql(ANNUAL_RASTER, 'trunc', 'p.point_id, p.lat, p.lon')} "
    "SELECT point_id, grid_row, grid_col FROM idx")

POINTS_INSIDE_GRID_SQL = (
    f"WITH {_located_sql(ANNUAL_RASTER, 'trunc', 'p.point_id, p.lat, p.lon')} "
    "SELECT point_id, grid_row, grid_col FROM loc WHERE inside")

CELL_UNDER_POINT_SQL = (
    f"WITH {_located_sql(ANNUAL_RASTER, 'trunc', 'p.point_id, p.lat, p.lon')} "
    "SELECT point_id, grid_row, grid_col, CASE WHEN inside THEN cell_value END AS cell_value "
    "FROM looked")

RASTER_COVERAGE_SQL = (
    f"WITH {_located_sql(None, 'trunc', 'p.lat, p.lon')} "
    """SELECT raster_id,
       CAST(count(*) FILTER (WHERE NOT valid) AS BIGINT) AS bad_coords,
       CAST(count(*) FILTER (WHERE valid AND NOT inside) AS BIGINT) AS outside,
       CAST(count(*) FILTER (WHERE valid AND inside AND cell_value IS NULL) AS BIGINT) AS missing_cell,
       CAST(count(*) FILTER (WHERE valid AND inside AND cell_value IS NOT NULL
                             AND nodata IS NOT NULL AND cell_value = nodata) AS BIGINT) AS nodata,
       CAST(count(*) FILTER (WHERE valid AND inside AND cell_value IS NOT NULL
                             AND NOT coalesce(cell_value = nodata, false)) AS BIGINT) AS with_value
    FROM looked GROUP BY raster_id""")

CELL_CONFLICTS_SQL = """
WITH c AS (
  SELECT raster_id, grid_row, grid_col, count(*) AS n_rows,
         count(DISTINCT CASE WHEN NOT isnan(value) THEN value END)
         + max(CASE WHEN isnan(value) THEN 1 ELSE 0 END)
         + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS n_values
  FROM raster_cells GROUP BY raster_id, grid_row, grid_col),
j AS (
  SELECT c.*, (g.raster_id IS NULL OR c.grid_row < 0 OR c.grid_row >= g.height
               OR c.grid_col < 0 OR c.grid_col >= g.width) AS outside
  FROM c LEFT JOIN raster_grids g ON g.raster_id = c.raster_id)
SELECT raster_id, grid_row, grid_col, CAST(n_rows AS BIGINT) AS n_rows,
       CAST(n_values AS BIGINT) AS n_values, n_values > 1 AS conflict, outside
FROM j WHERE n_rows > 1 OR outside
"""

# ``{points}`` is the path of a single-file point table; its row positions give row_index.
ALL_RASTERS_SQL_TEMPLATE = (
    "WITH pts AS (SELECT CAST(file_row_number AS BIGINT) AS row_index, point_id, lat, lon "
    "FROM read_parquet('{points}', file_row_number = true)), "
    + _located_sql(None, "trunc", "p.row_index, p.point_id, p.lat, p.lon").replace(
        "FROM feature_points p, g", "FROM pts p, g")
    + f" SELECT row_index, raster_id, point_id, {_rainfall_sql()} AS rainfall FROM looked")
