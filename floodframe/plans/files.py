"""Jobs that start from files: CSV tables of points, GeoTIFF rasters and optimiser logs.

Files are read in splits, so one large file is the work of many tasks.  A CSV is read as
text, and only the columns a job keeps become numbers.  Jobs that go over the rows more than
once write what they keep of them first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from floodframe.functions.csvtext import is_missing
from floodframe.functions.names import feature_read_plan
from floodframe.functions.runlabels import ALGORITHMS, METRICS, MODELS, declared_index
from floodframe.operators import scaling as S
from floodframe.plans import runs as R
from floodframe.plans.points import extracted_columns, normalized_output_path
from floodframe.plans.raster import enrich_points
from floodframe.session import materialized, new_output_dir
from floodframe.sources import csv_io, geotiff
from floodframe.sources.text_files import numbered_lines, read_csv_splits


def _present(value: Column) -> Column:
    return F.when(~is_missing(value) | (value == "NaN"), value)


def read_text_csv(spark: SparkSession, path: str,
                  columns: Callable[[list[str]], list[str]] | None = None) -> DataFrame:
    """A CSV file or folder with a header as text columns; missing-value tokens are null.

    ``columns`` picks the names to keep from those of the header.
    """
    text = read_csv_splits(spark, path, columns)
    return text.select(*[_present(S.qcol(c)).alias(c) for c in text.columns])


def _numbers(text: DataFrame) -> DataFrame:
    """Text columns as double; missing values and other text are null.

    One short expression goes over an array of all columns, and a generator makes columns of it
    again, so that filters and joins above use the numbers and do not repeat the conversion.
    """
    if not text.columns:
        return text
    numbers = text.select(F.transform(F.array(*[S.qcol(c) for c in text.columns]),
                                      lambda value: _present(value).try_cast("double")).alias("numbers"))
    return numbers.select(F.stack(F.lit(1), *[F.get("numbers", F.lit(i)) for i in range(len(text.columns))]).alias(
        *text.columns))


def _extracted(spark: SparkSession, csv_path: str) -> DataFrame:
    """Coordinates, terrain features and NDVI of a CSV of points, as numbers."""
    text = read_csv_splits(spark, csv_path, lambda names: list(
        dict.fromkeys(source for _, source, _ in feature_read_plan(names))))
    return _numbers(extracted_columns(text))


def extract_features_file(spark: SparkSession, csv_path: str, output_dir: str) -> DataFrame:
    """Cut a CSV of points to coordinates, terrain features and NDVI, written as CSV."""
    out = _extracted(spark, csv_path)
    csv_io.write_csv(out, output_dir)
    return csv_io.read_csv(spark, output_dir, out.schema)


def add_rainfall_file(spark: SparkSession, csv_path: str, raster_path: str, fill: float = 0.0) -> DataFrame:
    """The extracted features of a CSV of points with the rainfall of a GeoTIFF's cell under each."""
    points = _extracted(spark, csv_path)
    grids = geotiff.raster_grid_catalog(spark, [raster_path])
    cells = geotiff.raster_cell_scan(spark, [raster_path])
    return enrich_points(points, grids, cells, geotiff.raster_id_of(raster_path), fill=fill).drop(
        "grid_row", "grid_col", "inside")


def flood_table_file(spark: SparkSession, csv_path: str, raster_path: str,
                     output_dir: str | None = None) -> DataFrame:
    """The finished feature table from two files: complete rows, scaled to [0, 1], as CSV."""
    complete = S.drop_incomplete_rows(add_rainfall_file(spark, csv_path, raster_path))
    columns, ranges = S.numeric_columns(complete), Observation("ranges")
    written = materialized(complete.observe(ranges, *S.range_aggregates(complete, columns)), "complete-points")
    scaled = S.minmax_scale(written, columns, observed=ranges)
    path = output_dir or new_output_dir(spark, "flood_table")
    csv_io.write_csv(scaled, path)
    return csv_io.read_csv(spark, path, scaled.schema)


def normalize_file(spark: SparkSession, csv_path: str, output_dir: str | None = None) -> DataFrame:
    """Scale the numeric columns of a CSV's complete rows; written beside it as ``*_normalized.csv``.

    A column is numeric if all its values are numbers.
    """
    text = materialized(read_text_csv(spark, csv_path), "csv-text")
    numeric = text.agg(*[F.bool_and(S.qcol(c).try_cast("double").isNotNull() | S.qcol(c).isNull()).alias(c)
                         for c in text.columns]).first().asDict()
    typed = text.select(*[S.qcol(c).try_cast("double").alias(c) if numeric[c] else S.qcol(c) for c in text.columns])
    out = S.normalize(typed)
    path = output_dir or normalized_output_path(csv_path)
    csv_io.write_csv(out, path)
    return csv_io.read_csv(spark, path, out.schema)


# ------------------------------------------------------------------ optimiser logs

def _existing(spark: SparkSession, paths: list[str]) -> list[str]:
    """The paths that exist, found by halving the lists that Spark cannot open."""
    if not paths:
        return []
    try:
        spark.read.text(paths)
        return paths
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    half = len(paths) // 2
    return [] if len(paths) == 1 else _existing(spark, paths[:half]) + _existing(spark, paths[half:])


def _plain(path: Column) -> Column:
    """A path without its scheme, as listed paths and those of read files agree on."""
    return F.regexp_replace(path, "^[A-Za-z0-9+.-]+:/*", "/")


def log_tables(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, DataFrame]:
    """Manifest and line table of listed logs; a log has one line per optimiser iteration."""
    present = set(_existing(spark, sorted(set(paths))))
    manifest = spark.createDataFrame(
        [(i, path, path in present) for i, path in enumerate(paths)],
        "list_pos bigint, file_path string, present boolean").withColumn("size_bytes", F.lit(None).cast("bigint"))
    if not present:
        return manifest, spark.createDataFrame([], "file_path string, line_no bigint, line string")
    text = numbered_lines(spark, sorted(present)).select(
        _plain(F.url_decode(F.replace(F.col("file"), F.lit("+"), F.lit("%2B")))).alias("plain"), "line_no", "line")
    listed = manifest.filter("present").select("file_path", _plain(F.col("file_path")).alias("plain")).distinct()
    return manifest, materialized(text.join(listed, "plain").select("file_path", "line_no", "line"), "log-lines")


def run_report_files(spark: SparkSession, paths: list[str], curves_dir: str | None = None) -> DataFrame:
    """What became of each listed log, and its fitness; ``list_pos`` counts ``paths`` from 0.

    The winners' metric curves are written to ``curves_dir`` as Parquet, with the declared
    order of models and algorithms (``report_order``) and of metrics (``metric_order``).
    """
    manifest, lines = log_tables(spark, paths)
    audit = R.load_audit(manifest, lines)
    order = declared_index(F.col("model"), MODELS) * 2 + declared_index(F.col("algorithm"), ALGORITHMS)
    curves = R.long_series(R.run_table(manifest, lines, audit)).select(
        order.alias("report_order"), declared_index(F.col("metric"), METRICS).alias("metric_order"), "*")
    curves.write.parquet(curves_dir or new_output_dir(spark, "metric_curves"))
    fitness = R.log_records(lines).groupBy("file_path").agg(
        F.min_by("fitness", "iteration").alias("initial_fitness"),
        F.max_by("fitness", "iteration").alias("final_fitness"), F.max("fitness").alias("best_fitness"))
    wins = R.winners_from_audit(audit).select("list_pos", F.lit(True).alias("won"))
    loaded = F.col("status") == "loaded"
    rows = audit.join(fitness, "file_path", "left").join(wins, "list_pos", "left")
    values = [F.when(loaded, F.col(c)).alias(c)
              for c in ("n_records", "initial_fitness", "final_fitness", "best_fitness")]
    return rows.select("list_pos", order.cast("bigint").alias("report_order"), "model", "algorithm", "status",
                       F.coalesce("won", F.lit(False)).alias("wins"), *values,
                       F.when(loaded, F.col("final_fitness") - F.col("initial_fitness")).alias("improvement"))
