"""Run-log jobs against their DuckDB statements, and hand-worked cases on made-up logs."""

from __future__ import annotations

import datetime as dt

import pytest

from floodframe.plans import runs as R
from tests.compare import assert_same, duck_connection

CASES = [
    (R.run_name_labels, R.NAME_LABELS_SQL),
    (R.run_metric_check, R.METRIC_CHECK_SQL),
    (R.run_load_audit, R.LOAD_AUDIT_SQL),
    (R.last_run_wins, R.WINNERS_SQL),
    (R.iteration_index, R.ITERATIONS_SQL),
    (R.run_log_scan, R.LOADABLE_RECORDS_SQL),
    (R.run_sample_counts, R.SAMPLE_COUNTS_SQL),
    (R.first_last_fitness, R.FIRST_LAST_FITNESS_SQL),
    (R.best_fitness, R.BEST_FITNESS_SQL),
    (R.fitness_summary, R.FITNESS_SUMMARY_SQL),
    (R.fitness_improvement, R.FITNESS_IMPROVEMENT_SQL),
    (R.metric_series_long, R.SERIES_LONG_SQL),
    (R.series_extents, R.SERIES_EXTENTS_SQL),
    (R.model_comparison, R.MODEL_COMPARISON_SQL),
    (R.metrics_overview, R.METRICS_OVERVIEW_SQL),
    (R.fitness_comparison, R.FITNESS_COMPARISON_SQL),
    (R.run_report, R.RUN_TABLE_SQL),
    (R.run_timeline, R.RUN_TIMELINE_SQL),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), duck_connection(tables), sql)


def _logs(spark, files):
    """Manifest and line tables from ``(path, present, text)``; the logs are made up."""
    manifest, lines = [], []
    for pos, (path, present, text) in enumerate(files):
        size = None if not present else len(text.encode())
        manifest.append((pos, path, present, size, dt.datetime(2024, 1, 1)))
        if present and text:
            for i, line in enumerate(text.split("\n")):
                lines.append((path, i, line))
    m = spark.createDataFrame(manifest, "list_pos bigint, file_path string, present boolean, "
                                        "size_bytes bigint, modified_at timestamp")
    lg = spark.createDataFrame(lines, "file_path string, line_no bigint, line string")
    return m, lg


FILES = [
    ("/r/pso_rf_a.csv", True, "r2,mae,rmse,fitness\n0.1,1,1,0.5\n0.2,1,1,0.875\n0.3,1,1,0.75"),
    ("C:\\r\\puma_svm_rf_a.csv", True, "r2,mae,rmse,fitness\n0,1,1,0.75\n\n0,1,1,0.25"),
    ("/r/PSO_SVM_a.csv", True, "R2,MAE,RMSE,FITNESS\n0,1,1,NA\n0,1,1,0.5\n0,1,1,0.625"),
    ("/r/puma_xgb_a.csv", True, "iteration,r2,mae,rmse,fitness\n7,0,1,1,0.25"),
    ("/r/pso_xgb_gone.csv", False, ""),
    ("/r/ga_rf_a.csv", True, "r2,mae,rmse,fitness\n0,1,1,1"),
    ("/r/pso_rf.csv", True, "r2,mae,rmse,fitness\n0,1,1,1"),
    ("/r/pso_xgb_zero.csv", True, ""),
    ("/r/pso_rf_b.csv", True, "r2,mae,rmse\n0,1,1"),
    ("/r/pso_rf_c.csv", True, "r2,mae,rmse,fitness"),
]


def test_audit_statuses(spark):
    m, lg = _logs(spark, FILES)
    got = {r["file_path"]: r["status"] for r in R.load_audit(m, lg).collect()}
    assert [got[p] for p, _, _ in FILES] == [
        "loaded", "loaded", "loaded", "loaded", "not_found", "unidentified", "unidentified",
        "read_error", "missing_metrics", "empty"]


def test_fitness_summary_by_hand(spark):
    m, lg = _logs(spark, FILES)
    got = {(r["model"], r["algorithm"]): (r["initial_fitness"], r["final_fitness"],
                                          r["best_fitness"], r["improvement"])
           for r in R.summary(R.run_table(m, lg)).collect()}
    assert got[("RF", "PSO")] == (0.5, 0.75, 0.875, 0.25)
    assert got[("RF", "PUMA")] == (0.75, 0.25, 0.75, -0.5)
    assert got[("SVM", "PSO")] == (None, 0.625, 0.625, None)
    assert got[("XGBoost", "PUMA")] == (0.25, 0.25, 0.25, 0.0)


def test_later_listed_file_wins_with_reordered_header(spark):
    files = FILES + [("/r/pso_rf_d.csv", True, "Fitness,RMSE,MAE,R2\n0.9,2,3,0.4")]
    m, lg = _logs(spark, files)
    w = {(r["model"], r["algorithm"]): r["file_path"] for r in R.winners(m, lg).collect()}
    assert w[("RF", "PSO")] == "/r/pso_rf_d.csv"
    run = R.run_table(m, lg).filter("model = 'RF' AND algorithm = 'PSO'").collect()
    assert [(r["r2"], r["mae"], r["rmse"], r["fitness"]) for r in run] == [(0.4, 3.0, 2.0, 0.9)]
