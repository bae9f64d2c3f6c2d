"""Plan properties: no Python in the row path, and results independent of partitioning."""

from __future__ import annotations

import pytest

from floodframe.plans import flagship, points, raster, runs, sheets
from tests.compare import canonical_rows

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow",
                "FlatMapGroupsInPandas", "PythonUDF")

JOBS = [
    points.extract_features, points.normalize_table, points.describe_numeric,
    points.describe_categorical, raster.add_raster_value, raster.raster_values_all_rasters,
    raster.raster_coverage_report, flagship.flood_feature_table, runs.run_log_scan,
    runs.fitness_summary, sheets.csv_scan, sheets.normalize_sheets, sheets.profile_sheets,
    sheets.csv_column_types,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_the_plan(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("job", [runs.run_log_scan, sheets.csv_scan, sheets.normalize_sheets,
                                 raster.raster_values_all_rasters],
                         ids=lambda j: j.__name__)
def test_results_do_not_depend_on_partition_count(spark, odd_dir, job):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = canonical_rows([tuple(r) for r in job(spark, odd_dir).collect()])
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = canonical_rows([tuple(r) for r in job(spark, odd_dir).collect()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert one == many


def test_complete_row_filter_reaches_the_point_scan(spark, small_dir):
    from floodframe.operators.scaling import drop_incomplete_rows

    enriched = drop_incomplete_rows(flagship.enriched_features(spark, small_dir))
    plan = enriched._jdf.queryExecution().sparkPlan().toString()
    scan = next(line for line in plan.splitlines()
                if "FileScan parquet" in line and "feature_points" in line)
    assert "PushedFilters: [IsNotNull(lat), IsNotNull(lon)" in scan, scan


def test_lookup_keys_are_deterministic(spark, small_dir):
    from floodframe.operators.raster import lookup, load_grid
    from floodframe.sources.tables import read_table

    pts = read_table(spark, small_dir, "feature_points")
    grid = load_grid(read_table(spark, small_dir, "raster_grids"), raster.ANNUAL_RASTER)
    looked = lookup(pts, read_table(spark, small_dir, "raster_cells"), grid)
    assert looked._jdf.queryExecution().analyzed().deterministic()
