"""Comparison of optimiser runs (PSO, PUMA) tuning three models (RF, SVM, XGBoost).

Inputs are the manifest ``run_files`` (listed order in ``list_pos``) and the logs'
text as ``run_log_lines``.  The jobs audit every listed file, keep the last loadable
log per model and algorithm, and turn the winning logs into one run table
``(model, algorithm, iteration, r2, mae, rmse, fitness)`` from which every chart
table and the fitness summary are derived.

Per-file facts come from one grouped aggregate over the lines; the winners come
from a ``max_by`` aggregate (partial per task, so no window holds a hot group); the
records are numbered with :func:`~floodframe.operators.ordinal.number_within_groups`.
There are at most six winners (three models times two algorithms), which is what
makes broadcasting the winner table safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodframe.functions.csvtext import csv_fields, is_missing, parse_double
from floodframe.functions.runlabels import ALGORITHMS, METRICS, MODELS, declared_index, labels
from floodframe.session import checkpointed, new_output_dir
from floodframe.sources import csv_io
from floodframe.sources.lines import is_record_line
from floodframe.operators.ordinal import number_within_groups
from floodframe.sources.tables import read_table

AXIS_MARGIN = 0.02


def _manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_files")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_log_lines")


# ------------------------------------------------------------------ building blocks

def labelled_manifest(manifest: DataFrame) -> DataFrame:
    """Manifest rows plus ``file_name, algorithm, model``."""
    return manifest.withColumn("_l", labels(F.col("file_path"))).select(
        *manifest.columns, "_l.file_name", "_l.algorithm", "_l.model")


def missing_metrics(names) -> "F.Column":
    required = F.array(*[F.lit(m) for m in METRICS])
    return F.filter(required, lambda m: ~F.array_contains(names, m))


def file_facts(lines: DataFrame) -> DataFrame:
    """Per file: ``n_lines, n_records, names`` (lower-cased header) and ``missing`` metrics."""
    per_file = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.count_if(is_record_line(F.col("line_no"), F.col("line"))).cast("bigint").alias("n_records"),
        F.max(F.when(F.col("line_no") == 0, F.col("line"))).alias("_header"))
    names = F.when(F.col("_header").isNotNull(),
                   F.transform(csv_fields(F.col("_header")), lambda n: F.lower(n)))
    return per_file.select("file_path", "n_lines", "n_records", names.alias("names"),
                           F.when(F.col("_header").isNotNull(), missing_metrics(names)).alias("missing"))


def load_audit(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """One outcome per manifest row: not_found, unidentified, read_error, missing_metrics,
    empty or loaded (the first that applies)."""
    m = labelled_manifest(manifest)
    j = m.join(file_facts(lines), "file_path", "left")
    no_lines = F.coalesce(F.col("n_lines"), F.lit(0)) == 0
    status = (
        F.when(~F.col("present"), "not_found")
        .when(F.col("algorithm").isNull(), "unidentified")
        .when((F.col("size_bytes") == 0) | no_lines | F.col("names").isNull(), "read_error")
        .when(F.size("missing") > 0, "missing_metrics")
        .when(F.col("n_records") == 0, "empty")
        .otherwise("loaded")
    )
    empty = F.array().cast("array<string>")
    return j.withColumn("status", status).select(
        "list_pos", "file_path", "status", "algorithm", "model",
        F.when(F.col("status") == "missing_metrics", F.col("missing")).otherwise(empty).alias("missing"),
        F.when(F.col("status").isin("empty", "loaded"), F.col("n_records")).alias("n_records"),
        *[c for c in manifest.columns if c not in ("list_pos", "file_path")])


def loaded_rows(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    return load_audit(manifest, lines).filter(F.col("status") == "loaded")


def winners_from_audit(audit: DataFrame) -> DataFrame:
    """``model, algorithm, list_pos, file_path`` of the last loaded log per pair."""
    best = audit.filter(F.col("status") == "loaded").groupBy("model", "algorithm").agg(
        F.max_by(F.struct("list_pos", "file_path"), F.col("list_pos")).alias("w"))
    return best.select("model", "algorithm", "w.list_pos", "w.file_path")


def winners(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    return winners_from_audit(load_audit(manifest, lines))


def log_records(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Records of the logs: ``file_path, line_no, iteration, r2, mae, rmse, fitness``.

    Metric fields are bound by header name (lower-cased), never by position; empty
    fields and missing-value tokens are null.  ``files`` restricts the logs read.
    """
    recs = lines.filter(is_record_line(F.col("line_no"), F.col("line")))
    heads = lines.filter(F.col("line_no") == 0).select(
        "file_path", F.transform(csv_fields(F.col("line")), lambda n: F.lower(n)).alias("names"))
    if files is not None:
        recs = recs.join(files, "file_path", "left_semi")
        heads = heads.join(files, "file_path", "left_semi")
    numbered = number_within_groups(recs.select("file_path", "line_no", "line"),
                                    "file_path", "line_no", "iteration")
    j = numbered.join(heads, "file_path").withColumn("_f", csv_fields(F.col("line")))
    metric_cols = []
    for m in METRICS:
        pos = F.array_position(F.col("names"), m)
        raw = F.when(pos > 0, F.try_element_at(F.col("_f"), pos.cast("int")))
        metric_cols.append(F.when(~is_missing(raw), parse_double(F.trim(raw))).alias(m))
    return j.select("file_path", "line_no", "iteration", *metric_cols)


def run_table(manifest: DataFrame, lines: DataFrame, audit: DataFrame | None = None) -> DataFrame:
    """Winning records: ``model, algorithm, iteration, r2, mae, rmse, fitness``.

    At most six winners exist (three models, two algorithms).  Their paths become a
    filter on the scan, so only the winning logs are read.
    """
    a = audit if audit is not None else load_audit(manifest, lines)
    found = [row.asDict() for row in winners_from_audit(a).collect()]
    w = lines.sparkSession.createDataFrame(
        [(row["model"], row["algorithm"], row["file_path"]) for row in found],
        "model string, algorithm string, file_path string")
    recs = log_records(lines.filter(F.col("file_path").isin([row["file_path"] for row in found])))
    return recs.join(F.broadcast(w), "file_path").select("model", "algorithm", "iteration", *METRICS)


def long_series(runs: DataFrame) -> DataFrame:
    """``model, algorithm, metric, iteration, value``; null values kept."""
    return runs.unpivot(["model", "algorithm", "iteration"], METRICS, "metric", "value").select(
        "model", "algorithm", "metric", "iteration", "value")


def extents(runs: DataFrame) -> DataFrame:
    """Per (model, metric): iteration range widened 2% on each side and value range."""
    s = long_series(runs).groupBy("model", "metric").agg(
        F.min("iteration").alias("x_min"), F.max("iteration").alias("x_max"),
        F.min("value").alias("y_min"), F.max("value").alias("y_max"))
    span = (F.col("x_max") - F.col("x_min")).cast("double")
    return s.select("model", "metric", "x_min", "x_max",
                    (F.col("x_min") - F.lit(AXIS_MARGIN) * span).alias("x_lo"),
                    (F.col("x_max") + F.lit(AXIS_MARGIN) * span).alias("x_hi"),
                    "y_min", "y_max")


def comparisons(runs: DataFrame) -> DataFrame:
    """Comparison chart data of every model with runs: ``model`` plus the columns of
    :func:`comparison_for_model`."""
    ext = extents(runs).select("model", "metric", "x_lo", "x_hi")
    return long_series(runs).join(ext, ["model", "metric"]).select(
        "model", "metric", "algorithm", "iteration", "value", "x_lo", "x_hi")


def comparison_for_model(runs: DataFrame, model: str) -> DataFrame:
    return comparisons(runs.filter(F.col("model") == model)).drop("model")


def overview(runs: DataFrame) -> DataFrame:
    v = F.col("value")
    return long_series(runs).select(
        "model", "metric", F.concat_ws(" - ", F.col("model"), F.upper("metric")).alias("label"),
        "algorithm", "iteration", "value", ((v >= 0) & (v <= 1)).alias("in_unit_range"))


def fitness_side_by_side(runs: DataFrame) -> DataFrame:
    p = runs.groupBy("model", "iteration").pivot("algorithm", ALGORITHMS).agg(F.max("fitness"))
    return p.select("model", "iteration", F.col("PSO").alias("pso_fitness"),
                    F.col("PUMA").alias("puma_fitness"))


def summary(runs: DataFrame) -> DataFrame:
    s = runs.groupBy("model", "algorithm").agg(
        F.min_by("fitness", "iteration").alias("initial_fitness"),
        F.max_by("fitness", "iteration").alias("final_fitness"),
        F.max("fitness").alias("best_fitness"),
        F.count(F.lit(1)).cast("bigint").alias("n_records"))
    order = declared_index(F.col("model"), MODELS) * 2 + declared_index(F.col("algorithm"), ALGORITHMS)
    return s.select(order.alias("report_order"), "model", "algorithm", "initial_fitness",
                    "final_fitness", "best_fitness",
                    (F.col("final_fitness") - F.col("initial_fitness")).alias("improvement"),
                    "n_records")


# ------------------------------------------------------------------ jobs

def run_name_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = labelled_manifest(_manifest(spark, tables_dir))
    return m.select("list_pos", "file_path", "file_name", "algorithm", "model")


def run_metric_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    heads = _lines(spark, tables_dir).filter(F.col("line_no") == 0)
    names = F.transform(csv_fields(F.col("line")), lambda n: F.lower(n))
    return heads.select("file_path", missing_metrics(names).alias("missing")).withColumn(
        "accepted", F.size("missing") == 0)


def run_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = load_audit(_manifest(spark, tables_dir), _lines(spark, tables_dir))
    return a.select("list_pos", "file_path", "status", "algorithm", "model", "missing", "n_records")


def last_run_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return winners(_manifest(spark, tables_dir), _lines(spark, tables_dir))


def iteration_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of every log with a header, numbered from 0 in line order."""
    lines = _lines(spark, tables_dir)
    with_header = lines.filter(F.col("line_no") == 0).select("file_path")
    recs = lines.filter(is_record_line(F.col("line_no"), F.col("line"))).join(
        with_header, "file_path", "left_semi")
    return number_within_groups(recs.select("file_path", "line_no"), "file_path", "line_no",
                                "iteration")


def run_log_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of every loadable manifest row (a path listed twice appears twice)."""
    manifest, lines = _manifest(spark, tables_dir), _lines(spark, tables_dir)
    loaded = loaded_rows(manifest, lines).select("list_pos", "file_path", "model", "algorithm")
    recs = log_records(lines, loaded.select("file_path").distinct())
    return recs.join(loaded, "file_path").select(
        "list_pos", "file_path", "model", "algorithm", "iteration", *METRICS)


def run_table_for(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run table of the logs below ``tables_dir``."""
    return run_table(_manifest(spark, tables_dir), _lines(spark, tables_dir))


def run_sample_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_table_for(spark, tables_dir).groupBy("model", "algorithm").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_records"))


def first_last_fitness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary(run_table_for(spark, tables_dir)).select(
        "model", "algorithm", "initial_fitness", "final_fitness")


def best_fitness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_table_for(spark, tables_dir).groupBy("model", "algorithm").agg(
        F.max("fitness").alias("best_fitness"))


def fitness_summary(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Initial, final, best fitness and improvement per winning run; written as a table."""
    s = summary(run_table_for(spark, tables_dir)).drop("n_records")
    path = output_dir or new_output_dir(spark, "fitness_summary")
    csv_io.write_csv(s.orderBy("report_order"), path)
    return csv_io.read_csv(spark, path, s.schema)


def fitness_improvement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final minus initial fitness of each winning run (negative when it got worse)."""
    return summary(run_table_for(spark, tables_dir)).select("model", "algorithm", "improvement")


def metric_series_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return long_series(run_table_for(spark, tables_dir))


def series_extents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extents(run_table_for(spark, tables_dir))


def model_comparison(spark: SparkSession, tables_dir: str, model: str = "RF",
                     output_dir: str | None = None) -> DataFrame:
    """Write the comparison table of every model with runs and return the one of ``model``.

    The tables lie in ``model=<model>`` below ``output_dir``, which must be new.
    """
    charts = comparisons(run_table_for(spark, tables_dir))
    path = output_dir or new_output_dir(spark, "model_comparison")
    charts.write.partitionBy("model").parquet(path)
    return spark.read.schema(charts.schema).parquet(path).filter(F.col("model") == model).drop("model")


def metrics_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overview(run_table_for(spark, tables_dir))


def fitness_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fitness_side_by_side(run_table_for(spark, tables_dir))


def run_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded logs per model and algorithm in list order, with dates and the winner flagged."""
    audit = load_audit(_manifest(spark, tables_dir), _lines(spark, tables_dir))
    loaded = audit.filter(F.col("status") == "loaded")
    w = F.broadcast(winners_from_audit(audit).select(
        "model", "algorithm", F.col("list_pos").alias("_win_pos")))
    return loaded.join(w, ["model", "algorithm"]).select(
        "list_pos", "file_path", "model", "algorithm", "modified_at",
        (F.col("list_pos") == F.col("_win_pos")).alias("wins"))


def run_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load once, then write the audit, per-model comparisons, overview, fitness
    comparison and summary below ``output_dir``; returns the run table.

    The comparisons are one write partitioned by model, so every model with runs
    gets its own table (``model_comparison/model=<model>``) and models without
    runs get none.
    """
    manifest, lines = _manifest(spark, tables_dir), _lines(spark, tables_dir)
    out = output_dir or new_output_dir(spark, "run_report")
    audit = checkpointed(load_audit(manifest, lines))
    # Parquet keeps the list of missing metrics as a list.
    audit.select("list_pos", "file_path", "status", "algorithm", "model", "missing", "n_records").write.parquet(
        f"{out}/load_audit")
    runs = checkpointed(run_table(manifest, lines, audit))
    csv_io.write_csv(comparisons(runs), f"{out}/model_comparison", partition_by=["model"])
    csv_io.write_csv(overview(runs), f"{out}/metrics_overview")
    csv_io.write_csv(fitness_side_by_side(runs), f"{out}/fitness_comparison")
    csv_io.write_csv(summary(runs).drop("n_records").orderBy("report_order"), f"{out}/fitness_summary")
    return runs


# ------------------------------------------------------------------ SQL checks
# DuckDB statements over views ``run_files`` and ``run_log_lines``.

_SQL_FIELD_PATTERN = ',("(?:[^"]|"")*"|[^,]*)'
_SQL_NUMBER = r"[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|inf|Inf|INF|infinity|Infinity)"
_SQL_MISSING = ", ".join("'" + t + "'" for t in [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"])


def _sql_fields(line: str) -> str:
    return (f"list_transform(regexp_extract_all(',' || {line}, '{_SQL_FIELD_PATTERN}', 1), "
            "lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '\"') AND ends_with(x, '\"') "
            "THEN replace(substring(x, 2, length(x) - 2), '\"\"', '\"') ELSE x END)")


def _sql_metric(name: str) -> str:
    raw = f"CASE WHEN list_position(names, '{name}') > 0 THEN f[list_position(names, '{name}')] END"
    return (f"CASE WHEN ({raw}) IS NULL OR ({raw}) IN ({_SQL_MISSING}) THEN NULL "
            f"WHEN regexp_full_match(trim({raw}), '{_SQL_NUMBER}') THEN TRY_CAST(trim({raw}) AS DOUBLE) END")


RUN_AUDIT_CTE = f"""
labels AS (
  SELECT *, CASE WHEN algorithm0 IS NOT NULL AND model0 IS NOT NULL THEN algorithm0 END AS algorithm,
            CASE WHEN algorithm0 IS NOT NULL AND model0 IS NOT NULL THEN model0 END AS model
  FROM (SELECT *, CASE WHEN starts_with(ln, 'pso_') THEN 'PSO' WHEN starts_with(ln, 'puma_') THEN 'PUMA' END
                      AS algorithm0,
                  CASE WHEN contains(ln, '_rf_') THEN 'RF' WHEN contains(ln, '_svm_') THEN 'SVM'
                       WHEN contains(ln, '_xgb_') THEN 'XGBoost' END AS model0
        FROM (SELECT *, regexp_extract(file_path, '([^/\\\\]*)$', 1) AS file_name,
                     lower(regexp_extract(file_path, '([^/\\\\]*)$', 1)) AS ln FROM run_files) t0) t1),
facts AS (
  SELECT file_path, count(*) AS n_lines,
         count(*) FILTER (WHERE line_no > 0 AND length(line) > 0) AS n_records,
         max(CASE WHEN line_no = 0 THEN line END) AS header
  FROM run_log_lines GROUP BY file_path),
facts2 AS (
  SELECT *, CASE WHEN header IS NOT NULL THEN list_transform({_sql_fields('header')}, lambda n: lower(n)) END AS names
  FROM facts),
facts3 AS (
  SELECT *, list_filter(['r2', 'mae', 'rmse', 'fitness'], lambda m: NOT list_contains(names, m)) AS missing0
  FROM facts2),
audit0 AS (
  SELECT l.list_pos, l.file_path, l.algorithm, l.model, l.modified_at, f.n_records, f.missing0,
    CASE WHEN NOT l.present THEN 'not_found'
         WHEN l.algorithm IS NULL THEN 'unidentified'
         WHEN l.size_bytes = 0 OR coalesce(f.n_lines, 0) = 0 OR f.names IS NULL THEN 'read_error'
         WHEN len(f.missing0) > 0 THEN 'missing_metrics'
         WHEN f.n_records = 0 THEN 'empty'
         ELSE 'loaded' END AS status
  FROM labels l LEFT JOIN facts3 f ON f.file_path = l.file_path),
loaded AS (SELECT * FROM audit0 WHERE status = 'loaded'),
winners AS (
  SELECT model, algorithm, list_pos, file_path FROM (
    SELECT *, row_number() OVER (PARTITION BY model, algorithm ORDER BY list_pos DESC) AS rk FROM loaded)
  WHERE rk = 1)"""

RUN_RECORDS_CTE = RUN_AUDIT_CTE + f""",
recs AS (
  SELECT r.file_path, r.line_no,
         row_number() OVER (PARTITION BY r.file_path ORDER BY r.line_no) - 1 AS iteration,
         {_sql_fields('r.line')} AS f, f3.names
  FROM run_log_lines r JOIN facts3 f3 ON f3.file_path = r.file_path
  WHERE r.line_no > 0 AND length(r.line) > 0 AND f3.names IS NOT NULL),
parsed AS (
  SELECT file_path, line_no, CAST(iteration AS BIGINT) AS iteration,
         {_sql_metric('r2')} AS r2, {_sql_metric('mae')} AS mae,
         {_sql_metric('rmse')} AS rmse, {_sql_metric('fitness')} AS fitness
  FROM recs),
runs AS (
  SELECT w.model, w.algorithm, p.iteration, p.r2, p.mae, p.rmse, p.fitness
  FROM parsed p JOIN winners w ON w.file_path = p.file_path),
series AS (
  SELECT model, algorithm, 'r2' AS metric, iteration, r2 AS value FROM runs
  UNION ALL SELECT model, algorithm, 'mae', iteration, mae FROM runs
  UNION ALL SELECT model, algorithm, 'rmse', iteration, rmse FROM runs
  UNION ALL SELECT model, algorithm, 'fitness', iteration, fitness FROM runs),
extents AS (
  SELECT model, metric, min(iteration) AS x_min, max(iteration) AS x_max,
         min(iteration) - 0.02 * CAST(max(iteration) - min(iteration) AS DOUBLE) AS x_lo,
         max(iteration) + 0.02 * CAST(max(iteration) - min(iteration) AS DOUBLE) AS x_hi,
         min(value) AS y_min, max(value) AS y_max
  FROM series GROUP BY model, metric),
summary AS (
  SELECT model, algorithm,
         max(fitness) FILTER (WHERE iteration = 0) AS initial_fitness,
         max(fitness) FILTER (WHERE iteration = last_it) AS final_fitness,
         max(fitness) AS best_fitness, count(*) AS n_records
  FROM (SELECT *, max(iteration) OVER (PARTITION BY model, algorithm) AS last_it FROM runs)
  GROUP BY model, algorithm)"""

NAME_LABELS_SQL = ("WITH " + RUN_AUDIT_CTE +
                   " SELECT list_pos, file_path, file_name, algorithm, model FROM labels")

METRIC_CHECK_SQL = ("WITH " + RUN_AUDIT_CTE +
                    " SELECT file_path, missing0 AS missing, len(missing0) = 0 AS accepted "
                    "FROM facts3 WHERE names IS NOT NULL")

LOAD_AUDIT_SQL = ("WITH " + RUN_AUDIT_CTE + """
 SELECT list_pos, file_path, status, algorithm, model,
        CASE WHEN status = 'missing_metrics' THEN missing0 ELSE CAST([] AS VARCHAR[]) END AS missing,
        CASE WHEN status IN ('empty', 'loaded') THEN n_records END AS n_records
 FROM audit0""")

WINNERS_SQL = "WITH " + RUN_AUDIT_CTE + " SELECT model, algorithm, list_pos, file_path FROM winners"

ITERATIONS_SQL = ("WITH " + RUN_RECORDS_CTE +
                  " SELECT file_path, line_no, CAST(iteration AS BIGINT) AS iteration FROM recs")

LOADABLE_RECORDS_SQL = ("WITH " + RUN_RECORDS_CTE + """
 SELECT l.list_pos, l.file_path, l.model, l.algorithm, p.iteration, p.r2, p.mae, p.rmse, p.fitness
 FROM parsed p JOIN loaded l ON l.file_path = p.file_path""")

SAMPLE_COUNTS_SQL = ("WITH " + RUN_RECORDS_CTE +
                     " SELECT model, algorithm, CAST(count(*) AS BIGINT) AS n_records FROM runs "
                     "GROUP BY model, algorithm")

FIRST_LAST_FITNESS_SQL = ("WITH " + RUN_RECORDS_CTE +
                          " SELECT model, algorithm, initial_fitness, final_fitness FROM summary")

BEST_FITNESS_SQL = "WITH " + RUN_RECORDS_CTE + " SELECT model, algorithm, best_fitness FROM summary"

FITNESS_SUMMARY_SQL = ("WITH " + RUN_RECORDS_CTE + """
 SELECT CAST(list_position(['RF', 'SVM', 'XGBoost'], model) * 2 + list_position(['PSO', 'PUMA'], algorithm) - 3
             AS BIGINT) AS report_order,
        model, algorithm, initial_fitness, final_fitness, best_fitness,
        final_fitness - initial_fitness AS improvement
 FROM summary""")

FITNESS_IMPROVEMENT_SQL = ("WITH " + RUN_RECORDS_CTE +
                           " SELECT model, algorithm, final_fitness - initial_fitness AS improvement "
                           "FROM summary")

SERIES_LONG_SQL = ("WITH " + RUN_RECORDS_CTE +
                   " SELECT model, algorithm, metric, iteration, value FROM series")

SERIES_EXTENTS_SQL = ("WITH " + RUN_RECORDS_CTE +
                      " SELECT model, metric, x_min, x_max, x_lo, x_hi, y_min, y_max FROM extents")

MODEL_COMPARISON_SQL = ("WITH " + RUN_RECORDS_CTE + """
 SELECT s.metric, s.algorithm, s.iteration, s.value, e.x_lo, e.x_hi
 FROM series s JOIN extents e ON e.model = s.model AND e.metric = s.metric
 WHERE s.model = 'RF'""")

METRICS_OVERVIEW_SQL = ("WITH " + RUN_RECORDS_CTE + """
 SELECT model, metric, model || ' - ' || upper(metric) AS label, algorithm, iteration, value,
        value >= 0 AND value <= 1 AS in_unit_range
 FROM series""")

FITNESS_COMPARISON_SQL = ("WITH " + RUN_RECORDS_CTE + """
 SELECT model, iteration, max(fitness) FILTER (WHERE algorithm = 'PSO') AS pso_fitness,
        max(fitness) FILTER (WHERE algorithm = 'PUMA') AS puma_fitness
 FROM runs GROUP BY model, iteration""")

RUN_TABLE_SQL = ("WITH " + RUN_RECORDS_CTE +
                 " SELECT model, algorithm, iteration, r2, mae, rmse, fitness FROM runs")

RUN_TIMELINE_SQL = ("WITH " + RUN_AUDIT_CTE + """
 SELECT l.list_pos, l.file_path, l.model, l.algorithm, l.modified_at, l.list_pos = w.list_pos AS wins
 FROM loaded l JOIN winners w ON w.model = l.model AND w.algorithm = l.algorithm""")
