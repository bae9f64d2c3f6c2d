"""Jobs over files written by hand; points, logs and their values are made up."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from floodframe.plans import files


def test_features_and_scaling_take_a_csv_path(spark, tmp_path):
    path = tmp_path / "points.csv"
    path.write_text('lat,lon,dem,note,NDVI_2024\n1,10,5,"a, ""b""\nc",0.5\n3,20,5,x,\n2,30,5,y,0.25\n')
    out = files.extract_features_file(spark, str(path), str(tmp_path / "kept"))
    assert out.columns == ["lat", "lon", "dem", "NDVI"]
    assert sorted(map(tuple, out.collect())) == [(1, 10, 5, 0.5), (2, 30, 5, 0.25), (3, 20, 5, None)]
    scaled = files.normalize_file(spark, str(path))
    assert (tmp_path / "points_normalized.csv").is_dir()
    assert sorted(tuple(row) for row in scaled.collect()) == [(0, 0, 0, 'a, "b"\nc', 1), (1, 1, 0, "y", 0)]
    with pytest.raises(AnalysisException):
        files.extract_features_file(spark, str(tmp_path / "none.csv"), str(tmp_path / "out"))


@pytest.mark.parametrize("complete", [True, False])
def test_flood_table_finds_ranges_while_it_writes_the_complete_rows(spark, tmp_path, monkeypatch, complete):
    nan, inf = float("nan"), float("inf")
    rows = [(1.0, 5.0, -0.0), (3.0, 5.0, 2.0), (3.0, 5.0, 2.0), (2.0, 5.0, inf)] if complete else []
    rows += [(None, 9.0, 9.0), (9.0, nan, 9.0)]
    points = spark.createDataFrame(rows, "lat double, dem double, rainfall double")
    monkeypatch.setattr(files, "add_rainfall_file", lambda *_: points)

    def no_pass(*_):
        raise AssertionError("the written rows are read again for their ranges")

    monkeypatch.setattr(type(points), "agg", no_pass)
    found = files.flood_table_file(spark, "", "", str(tmp_path / "out"))
    assert found.columns == points.columns
    assert sorted(map(tuple, found.collect()), key=str) == (
        [(0.0, 0.0, 0.0), (0.5, 0.0, None), (1.0, 0.0, 0.0), (1.0, 0.0, 0.0)] if complete else [])


def test_logs_load_from_a_list_of_paths(spark, tmp_path):
    logs = {"PSO_rf_1.csv": "r2,mae,rmse,Fitness\n0.1,1,1,0.5\n\n0.2,1,1,NA\n0.2,1,1,0.75\n",
            "pso_rf_2.csv": "r2,mae,rmse,fitness\n0.1,1,1,0.25", "puma_svm_x.csv": "r2,mae,fitness\n1,1,1\n",
            "puma_xgb_+ä %.csv": "fitness,r2,mae,rmse\n", "other.csv": "r2,mae,rmse,fitness\n1,1,1,1\n",
            "pso_svm_0.csv": ""}
    for name, text in logs.items():
        (tmp_path / name).write_text(text)
    paths = [str(tmp_path / name) for name in ["pso_rf_2.csv", "gone.csv", *logs]]
    curves = str(tmp_path / "curves")
    found = {row["list_pos"]: row for row in files.run_report_files(spark, paths, curves).collect()}
    assert [found[i]["status"] for i in range(len(paths))] == [
        "loaded", "not_found", "loaded", "loaded", "missing_metrics", "empty", "unidentified", "read_error"]
    assert [i for i in found if found[i]["wins"]] == [3]
    assert tuple(found[2])[6:] == (3, 0.5, 0.75, 0.75, 0.25)
    assert found[5]["report_order"] == 5
    series = spark.read.parquet(curves).orderBy("metric_order").collect()
    assert [row["metric"] for row in series] == ["r2", "mae", "rmse", "fitness"]
