"""Raster enrichment jobs against their DuckDB statements, plus edge cases on a hand-made grid."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from floodframe.functions.affine import on_axis, to_index, with_inverse
from floodframe.operators import raster as R
from floodframe.plans import flagship
from floodframe.plans import raster as RP
from tests.compare import assert_same, duck_connection

CASES = [
    (RP.add_raster_value, RP.RAINFALL_POINTS_SQL),
    (RP.add_raster_value_rotated, RP.RAINFALL_POINTS_ROTATED_SQL),
    (RP.add_raster_value_floor, RP.RAINFALL_POINTS_FLOOR_SQL),
    (RP.raster_outside_fill, RP.RAINFALL_REPLACED_SQL),
    (RP.world_to_pixel, RP.PIXEL_POSITION_SQL),
    (RP.pixel_index, RP.PIXEL_INDEX_SQL),
    (RP.grid_bounds_filter, RP.POINTS_INSIDE_GRID_SQL),
    (RP.raster_point_join, RP.CELL_UNDER_POINT_SQL),
    (RP.raster_coverage_report, RP.RASTER_COVERAGE_SQL),
    (RP.raster_cell_conflicts, RP.CELL_CONFLICTS_SQL),
    (flagship.flood_feature_table, flagship.FLOOD_FEATURE_SQL),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), duck_connection(tables), sql)


def _golden(spark):
    # A 2 x 3 raster with transform (0.5, 0, 105, 0, -0.5, 21): rows [10, 20, 30] and
    # [40, -9999, NULL].  Values are made up for the test.
    grids = spark.createDataFrame(
        [("g", 2, 3, 0.5, 0.0, 105.0, 0.0, -0.5, 21.0, -9999.0)],
        "raster_id string, height bigint, width bigint, a double, b double, c double, "
        "d double, e double, f double, nodata double")
    cells = spark.createDataFrame(
        [("g", 0, 0, 10.0), ("g", 0, 1, 20.0), ("g", 0, 2, 30.0), ("g", 1, 0, 40.0),
         ("g", 1, 1, -9999.0), ("g", 1, 2, None)],
        "raster_id string, grid_row bigint, grid_col bigint, value double")
    return grids, cells


GOLDEN = [
    (20.75, 105.25, 10.0),   # cell centre
    (21.0, 105.0, 10.0),     # the origin is inside
    (20.75, 105.5, 20.0),    # a shared edge belongs to the higher index
    (20.25, 104.75, 40.0),   # half a cell west: truncation keeps it on the grid
    (21.25, 106.25, 30.0),   # half a cell north
    (20.75, 104.5, 0.0),     # a full cell west is outside
    (20.75, 106.5, 0.0),     # the east edge is outside
    (20.0, 105.25, 0.0),     # the south edge is outside
    (20.25, 105.75, -9999.0),  # the no-data value passes through
    (20.25, 106.25, None),   # a missing cell is not filled
    (None, 105.25, None),    # unusable coordinates
    (float("nan"), 105.25, None),
    (float("inf"), 105.25, None),
]


def test_golden_raster(spark):
    grids, cells = _golden(spark)
    pts = spark.createDataFrame([(i, la, lo) for i, (la, lo, _) in enumerate(GOLDEN)],
                                "point_id bigint, lat double, lon double")
    out = RP.enrich_points(pts, grids, cells, "g").orderBy("point_id").collect()
    assert [r["rainfall"] for r in out] == [x for _, _, x in GOLDEN]


def test_golden_raster_floor_moves_edge_strip_outside(spark):
    grids, cells = _golden(spark)
    pts = spark.createDataFrame([(0, 20.25, 104.75), (1, 21.25, 106.25)],
                                "point_id bigint, lat double, lon double")
    out = RP.enrich_points(pts, grids, cells, "g", rounding="floor").orderBy("point_id").collect()
    assert [r["rainfall"] for r in out] == [0.0, 0.0]


def test_duplicate_cells_never_multiply_points(spark):
    grids, cells = _golden(spark)
    # The same cell stored three times, once as NaN: the largest non-NaN value wins.
    dup = cells.union(spark.createDataFrame(
        [("g", 0, 0, 12.0), ("g", 0, 0, float("nan"))], cells.schema))
    pts = spark.createDataFrame([(0, 20.75, 105.25)] * 5, "point_id bigint, lat double, lon double")
    out = RP.enrich_points(pts, grids, dup, "g").collect()
    assert len(out) == 5 and {r["rainfall"] for r in out} == {12.0}


def test_zero_determinant_is_rejected(spark):
    grids = spark.createDataFrame(
        [("flat", 4, 4, 0.0, 0.0, 105.0, 0.0, 0.0, 21.0, None)],
        "raster_id string, height bigint, width bigint, a double, b double, c double, "
        "d double, e double, f double, nodata double")
    with pytest.raises(R.DegenerateTransform):
        R.load_grid(grids, "flat")


def test_cell_centres_map_to_their_own_cell(spark, small_dir):
    grids = spark.read.parquet(f"{small_dir}/raster_grids.parquet")
    for g in [R.load_grid(grids, row["raster_id"]) for row in R.usable_grids(grids).collect()]:
        rows = with_inverse(grids).filter(F.col("raster_id") == g.raster_id).first()
        centres = [(r, c) for r in range(0, g.height, max(1, g.height // 7))
                   for c in range(0, g.width, max(1, g.width // 7))]
        pts = spark.createDataFrame(
            [(i, rows["d"] * (c + 0.5) + rows["e"] * (r + 0.5) + rows["f"],
              rows["a"] * (c + 0.5) + rows["b"] * (r + 0.5) + rows["c"])
             for i, (r, c) in enumerate(centres)], "point_id bigint, lat double, lon double")
        got = R.locate(pts, g).orderBy("point_id").collect()
        assert [(x["grid_row"], x["grid_col"]) for x in got] == centres


@pytest.mark.parametrize("rounding", ["trunc", "floor"])
def test_positions_on_the_grid_are_those_with_an_index_on_it(spark, rounding):
    # Made-up positions at, next to and far from the edges of made-up grids, one of them empty.
    positions = [None, float("nan"), float("inf"), float("-inf"), 1e300, -1e300, -1.5, -1.0, -0.9999999999999999,
                 -0.0, 0.0, 0.5, 2.9999999999999996, 3.0, 3.5]
    rows = spark.createDataFrame([(pos, size) for pos in positions for size in (0, 1, 3)], "pos double, size bigint")
    index = to_index(F.col("pos"), rounding)
    by_index = F.coalesce((index >= 0) & (index < F.col("size")), F.lit(False))
    by_position = F.coalesce(on_axis(F.col("pos"), F.col("size"), rounding), F.lit(False))
    assert rows.filter(by_index != by_position).collect() == []
    assert rows.filter(by_position).count() > 5


def _near_points(spark, small_dir):
    points, grids = (spark.read.parquet(f"{small_dir}/{name}.parquet") for name in ("feature_points", "raster_grids"))
    return R.points_in_grids(points.select("lat", "lon"), grids)


def test_filter_on_inside_does_not_repeat_the_conversion_to_an_index(spark, small_dir):
    near = _near_points(spark, small_dir)
    assert near._jdf.queryExecution().executedPlan().toString().count("try_cast") <= 2
    assert near.count() > 0


def test_points_meet_a_few_rasters_without_a_shuffle(spark, small_dir):
    plan = _near_points(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_large_raster_uses_a_shuffle_join(spark, small_dir, monkeypatch):
    """Above the cell limit the lookup is a shuffle join and gives the same rows."""
    monkeypatch.setattr(R, "BROADCAST_CELL_LIMIT", 10)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = RP.add_raster_value(spark, small_dir, write=False)
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
        assert "BroadcastHashJoin" not in plan
        assert_same(df, duck_connection(small_dir), RP.RAINFALL_POINTS_SQL)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_flagship_above_the_broadcast_bound(spark, odd_dir, monkeypatch):
    """A raster too large to broadcast: shuffle join and a written intermediate, same rows."""
    monkeypatch.setattr(R, "BROADCAST_CELL_LIMIT", 10)
    assert_same(flagship.flood_feature_table(spark, odd_dir), duck_connection(odd_dir),
                flagship.FLOOD_FEATURE_SQL)


def test_unmatched_spread_hashes_fixed_width_columns_only(spark, small_dir):
    import re

    from floodframe.operators import raster as R
    from floodframe.sources.tables import read_table

    # Made-up points: one inside the grid's corner and one with no coordinates.
    pts = spark.createDataFrame(
        [(1, 0.0, 0.0, "a long free-text note"), (2, None, None, "x" * 5000)],
        "point_id bigint, lat double, lon double, note string")
    grid = R.load_grid(read_table(spark, small_dir, "raster_grids"), "rain_annual_2024")
    looked = R.lookup(pts, read_table(spark, small_dir, "raster_cells"), grid)
    plan = looked._jdf.queryExecution().analyzed().toString()
    hashed = re.search(r"xxhash64\(([^)]*)\)", plan).group(1)
    assert "point_id" in hashed and "lat" in hashed and "note" not in hashed
    assert looked.count() == 2


def test_no_usable_raster_gives_no_rows(spark):
    # A made-up point without any raster to look it up in.
    from floodframe.operators import raster as R

    points = spark.createDataFrame([(1, 10.0, 20.0)], "point_id bigint, lat double, lon double")
    cells = spark.createDataFrame([], "raster_id string, grid_row bigint, grid_col bigint, value double")
    grids = spark.createDataFrame([("flat", 4, 4, None, 0.0, 0.0, 5.0, 0.0, 0.0, 1.0)], GRID_COLUMNS)
    found = R.lookup_all(points, cells, grids, ["point_id"])
    assert found.columns[:2] == ["point_id", "raster_id"]
    assert found.count() == 0
    assert RP.coverage(points, grids, cells).count() == 0


GRID_COLUMNS = ("raster_id string, height bigint, width bigint, nodata double, "
                "a double, b double, c double, d double, e double, f double")


def test_thousands_of_rasters(spark):
    """Made-up rasters of many sizes and turns; each point's cell is worked out anew."""
    import math
    import random
    from collections import Counter

    rng = random.Random(4)
    grids, cells = [], []
    for i in range(3000):
        size, turn = 10.0 ** rng.uniform(-3, 1), rng.choice([0.0, 0.0, rng.uniform(-0.5, 0.5)])
        grids.append((f"r{i}", rng.randrange(1, 9), rng.randrange(1, 9), rng.choice([None, -1.0]), size, turn * size,
                      rng.uniform(-180, 180), turn * size, -size, rng.uniform(-90, 90)))
        cells += [(f"r{i}", row, col, rng.choice([1.5, -1.0, None, math.nan]))
                  for row in range(-1, 9) for col in range(-1, 9) if rng.random() < 0.1]
    points = [(i, rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(60)]
    points += [(60 + i, g[9], g[6]) for i, g in enumerate(grids[:40])]  # at the corner of a raster
    points += [(100, None, 1.0), (101, math.nan, 1.0), (102, 1.0, math.inf), (1, *points[1][1:])]
    want, values, by_cell = {}, Counter(), {(r, row, col): v for r, row, col, v in cells}
    for name, height, width, nodata, a, b, c, d, e, f in grids:
        k = 1.0 / (a * e - b * d)
        ra, rb, rd, re = e * k, -b * k, -d * k, a * k
        rc, rf = -c * ra - f * rb, -c * rd - f * re
        want[name] = count = Counter()
        for _, lat, lon in points:
            if lat is None or not math.isfinite(lat) or not math.isfinite(lon):
                count["bad_coords"] += 1
                continue
            row, col = math.trunc(rd * lon + re * lat + rf), math.trunc(ra * lon + rb * lat + rc)
            inside = 0 <= row < height and 0 <= col < width
            value = by_cell.get((name, row, col)) if inside else 0.0
            value = None if value is None or math.isnan(value) else value
            count["outside" if not inside else "missing_cell" if value is None
                  else "nodata" if value == nodata else "with_value"] += 1
            values[value] += 1
    frames = [spark.createDataFrame(rows, schema) for rows, schema in (
        (points, "point_id bigint, lat double, lon double"), (grids, GRID_COLUMNS),
        (cells, "raster_id string, grid_row bigint, grid_col bigint, value double"))]
    found = {row["raster_id"]: Counter(row.asDict()) for row in RP.coverage(*frames).collect()}
    classes = ["bad_coords", "outside", "missing_cell", "nodata", "with_value"]
    assert {name: [count[c] for c in classes] for name, count in found.items()} == {
        name: [count[c] for c in classes] for name, count in want.items()}
    assert sum(count["with_value"] for count in want.values()) > 3
    looked = R.lookup_all(frames[0], frames[2], frames[1], ["point_id"]).filter("valid").select(
        R.filled_value(F.lit(True), F.col("inside"), F.col("cell_value"), 0.0).alias("value"))
    assert {row["value"]: row["count"] for row in looked.groupBy("value").count().collect()} == dict(values)
