"""Hand-worked cases: normalisation, storage order, numbering, CSV round trips, plans."""

from __future__ import annotations

import math
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from floodframe.operators import scaling as S
from floodframe.operators.ordinal import number_within_groups
from floodframe.plans import points as P
from floodframe.plans.sheets import normalize_sheet_lines
from floodframe.sources.tables import head_in_storage_order, with_storage_index


def _lines(spark, sheets):
    rows = [(path, i, line) for path, text in sheets.items() for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "file_path string, line_no bigint, line string")


def test_normalise_sheet_by_hand(spark):
    # Made-up sheet: rows 3 (empty name) and 4 (NA) are dropped before the ranges are taken.
    text = "id,name,dem,slope,const,flood\n1,a,10,6,7,0\n2,b,30,-2,7,1\n3,,1000,50,7,1\n4,d,NA,1,9,0\n5,e,50,4,7,1"
    out = normalize_sheet_lines(_lines(spark, {"s.csv": text})).collect()
    got = {(r["record_no"], r["column_name"]): (r["number"], r["text"]) for r in out}
    expected = {
        0: {"id": 0.0, "dem": 0.0, "slope": 1.0, "const": 0.0, "flood": 0.0, "name": "a"},
        1: {"id": 0.25, "dem": 0.5, "slope": 0.0, "const": 0.0, "flood": 1.0, "name": "b"},
        4: {"id": 1.0, "dem": 1.0, "slope": 0.75, "const": 0.0, "flood": 1.0, "name": "e"},
    }
    assert {k[0] for k in got} == set(expected)
    for rec, cols in expected.items():
        for col, want in cols.items():
            number, txt = got[(rec, col)]
            assert (txt if isinstance(want, str) else number) == want, (rec, col)


def test_normalise_booleans_and_infinities(spark):
    # Made-up sheet with a boolean column and a +inf maximum.
    text = "flag,x\nTrue,1\nFalse,inf\nTrue,3"
    out = normalize_sheet_lines(_lines(spark, {"b.csv": text})).collect()
    got = {(r["record_no"], r["column_name"]): r["number"] for r in out}
    assert [got[(i, "flag")] for i in range(3)] == [1.0, 0.0, 1.0]
    assert [got[(i, "x")] for i in range(3)] == [0.0, None, 0.0]


def test_storage_order_across_files(spark, tmp_path):
    df = spark.range(0, 1000).withColumnRenamed("id", "v")
    path = str(tmp_path / "t")
    df.repartition(5).sortWithinPartitions("v").write.parquet(path)
    idx = with_storage_index(spark, path).collect()
    files = sorted(os.listdir(path))
    assert sorted(r["row_index"] for r in idx) == list(range(1000))
    head = head_in_storage_order(spark, path, 7).orderBy("row_index").collect()
    full = sorted(idx, key=lambda r: r["row_index"])[:7]
    assert [r["v"] for r in head] == [r["v"] for r in full]
    assert [r["row_index"] for r in head] == list(range(7))
    assert any(f.endswith(".parquet") for f in files)


@pytest.mark.parametrize("n", [0, 1, 199, 200, 201, 1000, 5000])
def test_head_over_many_files_in_a_path_with_a_space(spark, tmp_path, n):
    # 25 files of 40 rows each (one empty file too), so the head spans several counting batches.
    path = str(tmp_path / "with space" / "t")
    spark.range(0, 1000).withColumnRenamed("id", "v").repartition(25).sortWithinPartitions("v") \
        .write.parquet(path)
    spark.range(0).withColumnRenamed("id", "v").coalesce(1).write.mode("append").parquet(path)
    idx = sorted(with_storage_index(spark, path).collect(), key=lambda r: r["row_index"])
    head = head_in_storage_order(spark, path, n).orderBy("row_index").collect()
    assert [(r["row_index"], r["v"]) for r in head] == [(r["row_index"], r["v"]) for r in idx[:n]]


@pytest.mark.parametrize("block_size,span", [(1, 1), (1, 7), (3, 2), (64, 4096), (1 << 16, 4096)])
def test_numbering_does_not_depend_on_blocks(spark, block_size, span):
    rows = [(f"f{g}", ln) for g in range(4) for ln in range(0, 200 * (g + 1), g + 1)]
    df = spark.createDataFrame(rows, "g string, ln bigint").repartition(7)
    got = number_within_groups(df, "g", "ln", "k", block_size=block_size, span=span)
    want = df.withColumn("k2", F.row_number().over(Window.partitionBy("g").orderBy("ln")) - 1)
    j = got.join(want, ["g", "ln"])
    assert j.count() == len(rows) and j.filter("k != k2").count() == 0


def test_extraction_plan_has_no_shuffle_and_prunes_columns(spark, small_dir):
    df = P.extracted_columns(P.points(spark, small_dir))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "NDVI_2019" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_scaling_is_one_aggregate(spark, small_dir):
    df = P.points(spark, small_dir)
    ranges = df.agg(*[F.min(S.as_double(df, c)) for c in S.numeric_columns(df)])
    plan = ranges._jdf.queryExecution().executedPlan().toString()
    assert plan.count("HashAggregate") == 2   # one partial, one final


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(-1e9, 1e9, allow_nan=False)), min_size=1, max_size=30))
def test_scaled_values_lie_in_unit_range_and_are_stable(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    once = S.minmax_scale(df)
    got = [r["x"] for r in once.collect()]
    assert all(v is None or 0.0 <= v <= 1.0 for v in got)
    twice = [r["x"] for r in S.minmax_scale(once).collect()]
    for a, b in zip(got, twice):
        assert (a is None and b is None) or abs(a - b) < 1e-9


def test_quotes_inside_fields_and_repeated_ndvi_names(spark):
    # Made-up lines: text after a closing quote, a blank before an opening one, a lone quote.
    from floodframe.functions import csvtext, names

    lines = {'"abc"def,x': ['"abc"def', "x"], ' "a,b",c': [' "a,b"', "c"], 'a",b': ['a"', "b"],
             '"a,""b""",': ['a,"b"', ""], ",": ["", ""], '"",x': ["", "x"]}
    rows = spark.createDataFrame([(line,) for line in lines], "line string")
    found = {row["line"]: row["fields"] for row in rows.select("line", csvtext.csv_fields(rows["line"]).alias("fields")).collect()}
    assert found == lines

    headers = [["ndvi", "lat", "ndvi"], ["NDVI_2024", "b", "NDVI_2024"], ["a"], []]
    table = spark.createDataFrame([(i, header) for i, header in enumerate(headers)], "i int, names array<string>")
    picks = {row["i"]: row["p"] for row in table.select("i", names.ndvi_position_expr(table["names"]).alias("p")).collect()}
    assert picks == {0: 2, 1: 0, 2: None, 3: None}
    assert [names.pick_ndvi_position(header) for header in headers] == [2, 0, None, None]


def test_only_plain_infinities_are_numbers(spark):
    from floodframe.functions import csvtext

    values = ["inf", "-inf", "Inf", "INF", "infinity", "-Infinity", "1e3", "x"]
    rows = spark.createDataFrame([(value,) for value in values], "v string")
    found = [row[0] for row in rows.select(csvtext.parse_double(rows["v"])).collect()]
    assert found == [float("inf"), float("-inf"), None, None, None, None, 1000.0, None]
