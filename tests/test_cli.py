"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

from floodframe.__main__ import jobs, main


def test_every_job_is_listed():
    names = set(jobs())
    assert {"flood_feature_table", "extract_features", "run_report", "csv_scan"} <= names
    assert all(not n.startswith("_") for n in names)


def test_runs_a_job(spark, small_dir, tmp_path):
    out = str(tmp_path / "ranges")
    assert main(["column_ranges", small_dir, out]) == 0
    back = spark.read.parquet(out)
    assert back.count() == 21 and back.columns == ["column_name", "min", "max"]
