"""Raw-sheet jobs against their DuckDB statements, and parsing rules on made-up lines."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from floodframe.functions import names as N
from floodframe.functions.csvtext import csv_fields
from floodframe.plans import sheets as S
from tests.compare import assert_same, duck_connection

CASES = [
    (S.csv_header_catalog, S.HEADER_CATALOG_SQL),
    (S.coordinate_columns, S.COORDINATE_COLUMNS_SQL),
    (S.column_roles, S.COLUMN_ROLES_SQL),
    (S.versioned_column_pick, S.NDVI_PICK_SQL),
    (S.required_column_check, S.REQUIRED_CHECK_SQL),
    (S.feature_read_plan, S.FEATURE_PLAN_SQL),
    (S.column_role_summary, S.ROLE_SUMMARY_SQL),
    (S.row_count, S.ROW_COUNT_SQL),
    (S.dataset_size, S.DATASET_SIZE_SQL),
    (S.sheet_schema_audit, S.SCHEMA_AUDIT_SQL),
    (S.csv_scan, S.CSV_SCAN_SQL),
    (S.csv_column_types, S.COLUMN_TYPES_SQL),
    (S.csv_pruned_scan, S.PRUNED_SCAN_SQL),
    (S.union_sheets_by_header, S.UNION_SHEETS_SQL),
    (S.profile_sheets, S.SHEET_PROFILE_SQL),
    (S.extract_features_csv, S.EXTRACTED_SHEET_FIELDS_SQL),
    (S.normalize_sheets, S.NORMALIZED_SHEETS_SQL),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), duck_connection(tables), sql)


def test_field_splitting(spark):
    lines = ['a,,b', '"x,""y",z', 'a,', '1,"{""C"": 2}",4', ',', ',a,']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(csv_fields(F.col("line"))).collect()]
    assert got == [["a", "", "b"], ['x,"y', "z"], ["a", ""], ["1", '{"C": 2}', "4"], ["", ""], ["", "a", ""]]


HEADERS = [
    (["lon", "lat", "slope", "dem", "NDVI_2023", "NDVI_2024", "flood_2020"],
     ["lon", "lat", "dem", "slope", "NDVI"], "NDVI_2024"),
    (["lat", "lon", "ndvi_2024_a", "NDVI_2024_b", "NDVI"], ["lat", "lon", "NDVI"], "ndvi_2024_a"),
    (["lat", "lon", "NDVI_2023", "NDVI_2019"], ["lat", "lon", "NDVI"], "NDVI_2019"),
    (["lat", "lon", "DEM", "slope"], ["lat", "lon", "slope"], None),
    (["index", "lat", "lon", "flood_year", "population", "note"],
     ["index", "lat", "lon", "flood_year", "population"], None),
    (["lat", "lon", "NDVI_max_2023", "NDVI_max_2024"], ["lat", "lon", "NDVI_max_2023", "NDVI"],
     "NDVI_max_2024"),
    (["lat", "lon", "lulc", "Density_River"], ["lat", "lon", "Density_River", "lulc"], None),
]


@pytest.mark.parametrize("header,expected,source", HEADERS)
def test_feature_plan_rules_agree(spark, header, expected, source):
    py_plan = N.feature_read_plan(header)
    assert [o for o, _, _ in py_plan] == expected
    assert dict((o, s) for o, s, _ in py_plan).get("NDVI") == source
    df = spark.createDataFrame([(header,)], "names array<string>")
    col_plan = df.select(N.feature_plan_expr(F.col("names")).alias("p")).first()["p"]
    assert [(p["out_name"], p["source_name"], p["source_position"]) for p in col_plan] == py_plan


NAME_PARTS = ["lat", "LON", "x", "Y", "ndvi", "NDVI", "2024", "2019", "flood", "dem", "DEM",
              "Density_River", "Density_Road", "lulc", "twi", "slope", "index", "a.1", " note", "_"]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(st.sampled_from(NAME_PARTS), min_size=1, max_size=3).map("".join),
                min_size=1, max_size=9))
def test_python_and_column_rules_agree(spark, header):
    df = spark.createDataFrame([(header,)], "names array<string>")
    row = df.select(
        N.feature_plan_expr(F.col("names")).alias("plan"),
        N.ndvi_pick_expr(F.col("names")).alias("pick"),
        F.transform("names", N.role_expr).alias("roles")).first()
    assert [(p["out_name"], p["source_name"], p["source_position"]) for p in row["plan"]] == \
        N.feature_read_plan(header)
    assert row["pick"] == N.pick_ndvi_column(header)
    assert list(row["roles"]) == [N.column_role(h) for h in header]


def test_header_only_sheets_get_their_kept_header(spark, tmp_path):
    # Made-up sheets with headers (and a blank line) but no records; the last keeps no column.
    lines = spark.createDataFrame(
        [("a.csv", 0, "lat,lon,dem,note"), ("a.csv", 1, ""), ("b.csv", 0, "x,y,twi,NDVI_2024"), ("c.csv", 0, "id")],
        "file_path string, line_no bigint, line string")
    out = str(tmp_path / "kept")
    S.write_extracted_sheets(lines, out)
    written = {row["sheet"]: row["value"] for row in spark.read.text(out).collect()}
    assert written == {"a.csv": "lat,lon,dem", "b.csv": "x,y,twi,NDVI"}


def test_large_sheets_are_written_in_parts_with_a_header_each(spark, tmp_path):
    # A made-up sheet of five records with commas, quotes and gaps.
    records = ['1,"a,""b""",x', "2,,y", '3,"",z', "4, d ,w", "5"]
    lines = spark.createDataFrame([("a.csv", i, line) for i, line in enumerate(["lat,lon,note", *records])],
                                  "file_path string, line_no bigint, line string")
    out = str(tmp_path / "kept")
    S.write_extracted_sheets(lines, out, part_records=2)
    parts: dict = {}
    for row in spark.read.text(out, wholetext=True).collect():
        parts[row["part"]] = row["value"].rstrip("\n").split("\n")
    assert parts == {0: ["lat,lon", '1,"a,""b"""', "2,\"\""], 1: ["lat,lon", '3,""', '4," d "'], 2: ["lat,lon", "5,"]}
