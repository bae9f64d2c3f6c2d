"""The flood feature table: extraction, rainfall enrichment and scaling in one job.

``feature_points`` -> model columns (coordinates, terrain features, NDVI) -> rainfall
of the annual raster under each point -> rows with any gap dropped -> every column
scaled to [0, 1] -> CSV.

The scaling needs two passes over the enriched rows (ranges, then the projection), so
the complete rows are written once as a Parquet table in the shared work folder and
both passes read that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floodframe.operators import scaling as S
from floodframe.operators import raster as R
from floodframe.plans.points import extracted_columns
from floodframe.plans.raster import ANNUAL_RASTER, enrich_points
from floodframe.session import materialized, new_output_dir
from floodframe.sources import csv_io
from floodframe.sources.tables import read_table


def enriched_features(spark: SparkSession, tables_dir: str, raster_id: str = ANNUAL_RASTER,
                      grid: R.Grid | None = None) -> DataFrame:
    """Model columns of every point row plus ``rainfall`` (not yet filtered or scaled)."""
    pts = read_table(spark, tables_dir, "feature_points")
    grids = grid or read_table(spark, tables_dir, "raster_grids")
    cells = read_table(spark, tables_dir, "raster_cells")
    features = extracted_columns(pts)
    return enrich_points(features, grids, cells, raster_id).drop("grid_row", "grid_col", "inside")


def flood_feature_table(spark: SparkSession, tables_dir: str, raster_id: str = ANNUAL_RASTER,
                        output_dir: str | None = None) -> DataFrame:
    """The scaled feature table (all columns double), written as CSV and read back."""
    grid = R.load_grid(read_table(spark, tables_dir, "raster_grids"), raster_id)
    complete = materialized(
        S.drop_incomplete_rows(enriched_features(spark, tables_dir, raster_id, grid)), "flood_features")
    scaled = S.minmax_scale(complete)
    path = output_dir or new_output_dir(spark, "flood_feature_table")
    csv_io.write_csv(scaled, path)
    return csv_io.read_csv(spark, path, scaled.schema)


# ------------------------------------------------------------------ SQL checks
# DuckDB statement over views ``feature_points``, ``raster_grids`` and ``raster_cells``.

_FEATURES = ["lat", "lon", "Density_River", "Density_Road", "survey_year", "lulc",
             "Distan2river_met", "Distan2road_met", "aspect", "curvature", "dem", "flowDir",
             "slope", "twi", "NDVI", "rainfall"]


def _flood_feature_sql() -> str:
    from floodframe.plans.raster import _located_sql, _rainfall_sql

    point_cols = ("p.lat, p.lon, p.Density_River, p.Density_Road, p.survey_year, p.lulc, "
                  "p.Distan2river_met, p.Distan2road_met, p.aspect, p.curvature, p.dem, "
                  "p.flowDir, p.slope, p.twi, p.NDVI_2024 AS NDVI")
    located = _located_sql(ANNUAL_RASTER, "trunc", point_cols)
    enriched = ("SELECT " + ", ".join(f'CAST("{c}" AS DOUBLE) AS "{c}"' for c in _FEATURES[:-1])
                + f", {_rainfall_sql()} AS rainfall FROM looked")
    complete = " AND ".join(f'"{c}" IS NOT NULL AND NOT isnan("{c}")' for c in _FEATURES)
    ranges = ", ".join(f'min("{c}") AS lo_{i}, max("{c}") AS hi_{i}' for i, c in enumerate(_FEATURES))
    cols = []
    for i, c in enumerate(_FEATURES):
        ratio = f'("{c}" - r.lo_{i}) / (r.hi_{i} - r.lo_{i})'
        cols.append(f"CASE WHEN r.hi_{i} = r.lo_{i} THEN 0.0 WHEN isnan({ratio}) THEN NULL "
                    f'ELSE {ratio} END AS "{c}"')
    return (f"WITH {located}, en AS ({enriched}), s AS (SELECT * FROM en WHERE {complete}), "
            f"r AS (SELECT {ranges} FROM s) SELECT {', '.join(cols)} FROM s, r")


FLOOD_FEATURE_SQL = _flood_feature_sql()
