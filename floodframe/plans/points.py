"""Jobs over the wide per-point feature table (``feature_points``).

The table can be tens of terabytes, so every job here is either a projection
(scan -> project, no shuffle), a filter, or one aggregate followed by a projection.
Column lists are resolved on the driver from the schema; rows never are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floodframe.functions import names as N
from floodframe.operators import describe as D
from floodframe.operators import scaling as S
from floodframe.session import new_output_dir, table_path
from floodframe.sources import csv_io
from floodframe.sources.tables import head_in_storage_order, read_table

POINTS = "feature_points"

# Default target list of the ordered projection (names that are absent are skipped).
DEFAULT_TARGETS = ["lat", "lon", "NDVI_2024", "NDVI", "dem", "flood_2020", "slope"]
# Columns left unscaled by default when normalising: ids, codes, flags, coordinates.
DEFAULT_EXCLUDE = ["point_id", "lat", "lon", "lulc", "flowDir", "flood_2019", "flood_2022",
                   "survey_year"]
TEXT_TYPES = (T.StringType, T.VarcharType, T.CharType)


def points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, POINTS)


# ------------------------------------------------------------------ projections

def extracted_columns(df: DataFrame) -> DataFrame:
    """Coordinates, the required features and the NDVI pick renamed to ``NDVI``."""
    plan = N.feature_read_plan(df.columns)
    return df.select(*[S.qcol(src).alias(out) for out, src, _ in plan])


def extract_features(spark: SparkSession, tables_dir: str,
                     output_dir: str | None = None) -> DataFrame:
    """Cut the point table to the model's columns and write it as CSV with a header.

    Returns the written output read back.  A missing input raises PATH_NOT_FOUND.
    The plan is ``scan -> project -> write``: no shuffle, and the scan reads only the
    kept columns.
    """
    out = extracted_columns(points(spark, tables_dir))
    path = output_dir or new_output_dir(spark, "extract_features")
    csv_io.write_csv(out, path)
    return csv_io.read_csv(spark, path, out.schema)


def rows_written(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the feature extraction to CSV and report the rows written (counted during the write)."""
    out = extracted_columns(points(spark, tables_dir))
    path = output_dir or new_output_dir(spark, "extract_features")
    n = csv_io.write_csv_counted(out, path)
    return spark.range(1).select(F.lit(n).cast("bigint").alias("rows_written"))


@dataclass
class Preview:
    rows: DataFrame
    n_rows: int
    n_columns: int
    size_bytes: int

    @property
    def size_gib(self) -> float:
        return self.size_bytes / 1024 ** 3


def preview_extracted(spark: SparkSession, tables_dir: str, n: int = 10,
                      output_dir: str | None = None) -> Preview:
    """First ``n`` extracted rows in input order, their shape and the written output size."""
    path = table_path(tables_dir, POINTS)
    head = head_in_storage_order(spark, path, n)
    plan = N.feature_read_plan([c for c in head.columns if c != "row_index"])
    rows = head.select("row_index", *[S.qcol(src).alias(out) for out, src, _ in plan])
    rows = rows.orderBy("row_index")
    out_dir = output_dir or new_output_dir(spark, "extract_features")
    csv_io.write_csv(extracted_columns(points(spark, tables_dir)), out_dir)
    size = csv_io.folder_size_bytes(spark, out_dir).first()["size_bytes"]
    return Preview(rows, rows.count(), len(rows.columns) - 1, int(size))


def preview_table(spark: SparkSession, tables_dir: str, n: int = 10,
                  report_dir: str | None = None) -> DataFrame:
    """The first ``n`` rows of the extracted table in input order, with ``row_index``.

    ``report_dir``, which must be new, gets one row with the preview's ``n_rows`` and
    ``n_columns`` and the size of the written extract, ``size_bytes`` and ``size_gib``.
    """
    preview = preview_extracted(spark, tables_dir, n)
    report = spark.createDataFrame(
        [(preview.n_rows, preview.n_columns, preview.size_bytes, preview.size_gib)],
        "n_rows bigint, n_columns bigint, size_bytes bigint, size_gib double")
    report.write.json(report_dir or new_output_dir(spark, "preview_report"))
    return preview.rows


def ordered_projection(spark: SparkSession, tables_dir: str,
                       targets: list[str] | None = None) -> DataFrame:
    """Project onto ``targets`` in target order; absent names skipped, repeats kept once."""
    df = points(spark, tables_dir)
    present = set(df.columns)
    wanted = list(dict.fromkeys(t for t in (targets or DEFAULT_TARGETS) if t in present))
    return df.select(*[S.qcol(t) for t in wanted])


def lowercase_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = points(spark, tables_dir)
    return df.select(*[S.qcol(c).alias(c.lower()) for c in df.columns])


def drop_incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.drop_incomplete_rows(points(spark, tables_dir))


def numeric_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = points(spark, tables_dir)
    return df.select(*[S.qcol(c) for c in S.numeric_columns(df)])


def column_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.column_ranges(points(spark, tables_dir))


def constant_column_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which numeric columns normalisation turns into 0: constant over the complete rows.

    ``column_name, min, max, constant`` over the rows left after dropping incomplete
    ones; a constant column (min equal to max) is scaled to 0.0 instead of divided by zero.
    """
    ranges = S.column_ranges(S.drop_incomplete_rows(points(spark, tables_dir)))
    return ranges.withColumn("constant", F.col("min") == F.col("max"))


def union_batches(spark: SparkSession, tables_dir: str, batch_rows: int = 1_000_000) -> DataFrame:
    """The point table as the union of its storage-order batches, with ``batch`` numbers.

    Batch ``k`` holds rows ``k * batch_rows`` to ``(k + 1) * batch_rows - 1`` in storage
    order; every row belongs to exactly one batch, the last one may be partial, and no
    batch is empty.
    """
    from floodframe.sources.tables import with_storage_index

    indexed = with_storage_index(spark, table_path(tables_dir, POINTS), "_row_index")
    batch = F.floor(F.col("_row_index") / F.lit(batch_rows)).cast("bigint")
    return indexed.withColumn("batch", batch).drop("_row_index")


def minmax_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.minmax_scale(points(spark, tables_dir))


def normalize_table(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                    exclude: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Drop incomplete rows, scale every numeric column to [0, 1], write ``*_normalized`` CSV.

    ``output_path`` defaults to a folder named ``feature_points_normalized`` below the
    work folder, since input tables are often read-only; :func:`normalized_output_path`
    gives the name beside the input for callers that can write there.
    """
    df = points(spark, tables_dir)
    out = S.normalize(df, exclude=exclude)
    path = output_path or new_output_dir(spark, f"{POINTS}_normalized")
    csv_io.write_csv(out, path)
    return csv_io.read_csv(spark, path, out.schema)


def normalized_output_path(input_path: str) -> str:
    """The input path without its extension, plus ``_normalized.csv``."""
    stem = input_path.rsplit(".", 1)[0] if "." in input_path.rsplit("/", 1)[-1] else input_path
    return f"{stem}_normalized.csv"


def normalize_table_exclude(spark: SparkSession, tables_dir: str,
                            exclude: list[str] | None = None) -> DataFrame:
    """Normalise but keep ids, codes, flags and coordinates unscaled."""
    df = points(spark, tables_dir)
    return S.normalize(df, exclude=DEFAULT_EXCLUDE if exclude is None else exclude)


# ------------------------------------------------------------------ statistics

def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.describe_numeric(points(spark, tables_dir), exact=True)


def describe_numeric_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    return D.describe_numeric(points(spark, tables_dir), exact=False, accuracy=accuracy)


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, TEXT_TYPES)]


def describe_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = points(spark, tables_dir)
    return D.describe_text(df, text_columns(df))


def head_rows(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows in storage order with their ``row_index``."""
    head = head_in_storage_order(spark, table_path(tables_dir, POINTS), n)
    return head.select("row_index", *[S.qcol(c) for c in head.columns if c != "row_index"])


def _profile(df: DataFrame, n_rows: int) -> DataFrame:
    stats = D.describe_numeric(df, exact=True)
    spark = df.sparkSession
    roles = spark.createDataFrame([(c, N.column_role(c)) for c in df.columns],
                                  "column_name string, role string")
    return stats.join(F.broadcast(roles), "column_name").select(
        *stats.columns, "role",
        F.lit(n_rows).cast("bigint").alias("n_rows"),
        F.lit(len(df.columns)).cast("bigint").alias("n_columns"))


def profile_table(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    """Shape, column roles and statistics of every numeric column (first ``n`` rows if given)."""
    if n is None:
        df = points(spark, tables_dir)
    else:
        df = head_in_storage_order(spark, table_path(tables_dir, POINTS), n).drop("row_index")
    return _profile(df, df.count())


def profile_first_rows(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    return profile_table(spark, tables_dir, n=n)


def brief_stats(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Min, max and mean of the first three numeric columns over the first ``n`` rows."""
    head = head_in_storage_order(spark, table_path(tables_dir, POINTS), n).drop("row_index")
    cols = S.numeric_columns(head)[:3]
    entries = [F.struct(F.lit(i).alias("i"), F.lit(c).alias("column_name"),
                        S.as_double(head, c).alias("v")) for i, c in enumerate(cols)]
    long_df = head.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    return (long_df.groupBy("i", "column_name")
            .agg(F.min("v").alias("min"), F.max("v").alias("max"), D.finite_mean(F.avg("v"), F.min("v"), F.max("v")).alias("mean"))
            .orderBy("i").drop("i"))


# ------------------------------------------------------------------ sinks

def csv_sink(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the point table as CSV into a new folder and read it back in the input schema.

    The folder is the whole output: it holds exactly this write.  An existing folder
    is never removed; naming one is an error.
    """
    df = points(spark, tables_dir)
    path = output_dir or new_output_dir(spark, "csv_sink")
    csv_io.write_csv(df, path)
    return csv_io.read_csv(spark, path, df.schema)


def csv_append_sink(spark: SparkSession, tables_dir: str, batch_rows: int = 1_000_000,
                    output_dir: str | None = None) -> DataFrame:
    """Write the point table in batches of ``batch_rows`` in storage order.

    The first batch starts the output folder, which must be new (an existing folder
    is never removed); the remaining batches - including the last, partial one - are
    appended in one parallel write.  Reading the folder back gives every row
    exactly once.
    """
    from floodframe.sources.tables import with_storage_index

    path = output_dir or new_output_dir(spark, "csv_append_sink")
    source = table_path(tables_dir, POINTS)
    # The first batch reads only the files that hold its rows.
    first = head_in_storage_order(spark, source, batch_rows, "_row_index", few=False)
    csv_io.write_csv(first.drop("_row_index"), path)
    rest = with_storage_index(spark, source, "_row_index").filter(F.col("_row_index") >= F.lit(batch_rows))
    csv_io.write_csv(rest.drop("_row_index"), path, mode="append")
    return csv_io.read_csv(spark, path, points(spark, tables_dir).schema)


# ------------------------------------------------------------------ quarantine

def _reason(lat, lon):
    checks = []
    for kind, test in (
        ("null", lambda c: c.isNull()),
        ("nan", lambda c: F.isnan(c)),
        ("infinite", lambda c: F.abs(c) == F.lit(float("inf"))),
    ):
        checks.append((kind, test(lat) | test(lon)))
    out_of_range = (F.abs(lat) > 90) | (F.abs(lon) > 180)
    expr = None
    for kind, cond in checks:
        expr = F.when(cond, kind) if expr is None else expr.when(cond, kind)
    return expr.when(out_of_range, "out_of_range")


def invalid_coordinates(spark: SparkSession, tables_dir: str,
                        output_dir: str | None = None) -> DataFrame:
    """Rows whose coordinates cannot be placed on a raster, with the first reason.

    The quarantined rows are also written as a separate Parquet table.
    """
    df = points(spark, tables_dir)
    flagged = df.withColumn("reason", _reason(F.col("lat"), F.col("lon"))).filter(
        F.col("reason").isNotNull())
    path = output_dir or new_output_dir(spark, "invalid_coordinates")
    flagged.write.parquet(path)
    return spark.read.parquet(path)



# ------------------------------------------------------------------ SQL checks
# DuckDB statements over the table registered as view ``feature_points``; the tests
# compare each job with its statement.  They spell out the documented columns.

POINT_COLUMNS = [
    ("point_id", "bigint"), ("basin", "string"), ("lat", "double"), ("lon", "double"),
    ("lulc", "bigint"), ("Density_River", "double"), ("Density_Road", "double"),
    ("Distan2river_met", "double"), ("Distan2road_met", "double"), ("aspect", "double"),
    ("curvature", "double"), ("dem", "double"), ("flowDir", "bigint"), ("slope", "double"),
    ("twi", "double"), ("NDVI_2019", "double"), ("NDVI_2022", "double"), ("NDVI_2024", "double"),
    ("flood_2019", "bigint"), ("flood_2022", "bigint"), ("survey_year", "bigint"),
    ("rainfall", "double"), ("note", "string"),
]
_NUMERIC = [c for c, t in POINT_COLUMNS if t != "string"]


def _q(name: str) -> str:
    return '"' + name + '"'


def _value_sql(name: str, kind: str) -> str:
    """Column as DOUBLE with NaN as NULL."""
    if kind == "double":
        return f"CASE WHEN NOT isnan({_q(name)}) THEN {_q(name)} END"
    return f"CAST({_q(name)} AS DOUBLE)"


def _nan_null(expr: str) -> str:
    return f"CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END"


def quartile_sql(values: str, n: str, q: float) -> str:
    """Linear-interpolation quartile from a sorted DuckDB list, as ``lo + (hi - lo) * d``."""
    p = f"({q} * CAST({n} - 1 AS DOUBLE))"
    lo = f"{values}[CAST(floor({p}) AS BIGINT) + 1]"
    hi = f"{values}[CAST(ceil({p}) AS BIGINT) + 1]"
    mixed = f"{lo} + ({hi} - {lo}) * ({p} - floor({p}))"
    return (f"CASE WHEN {n} = 0 THEN NULL WHEN floor({p}) = ceil({p}) THEN {lo} "
            f"ELSE {_nan_null(mixed)} END")


def _repeatable_sql(expr: str) -> str:
    """Ten significant digits, as the jobs report means, deviations and quartiles."""
    return f"CASE WHEN isnan({expr}) THEN NULL ELSE CAST(printf('%.9e', {expr}) AS DOUBLE) END"


def _complete_sql() -> str:
    parts = []
    for c, t in POINT_COLUMNS:
        parts.append(f"{_q(c)} IS NOT NULL")
        if t == "double":
            parts.append(f"NOT isnan({_q(c)})")
    return " AND ".join(parts)


def _scaled_select_sql(source: str, exclude: list[str]) -> str:
    scaled = [(c, t) for c, t in POINT_COLUMNS if t != "string" and c not in exclude]
    ranges = ", ".join(
        f"min({_value_sql(c, t)}) AS lo_{i}, max({_value_sql(c, t)}) AS hi_{i}"
        for i, (c, t) in enumerate(scaled))
    index = {c: i for i, (c, _) in enumerate(scaled)}
    cols = []
    for c, t in POINT_COLUMNS:
        if c in index:
            i, v = index[c], _value_sql(c, t)
            ratio = f"(({v}) - r.lo_{i}) / (r.hi_{i} - r.lo_{i})"
            cols.append(f"CASE WHEN ({v}) IS NULL THEN NULL WHEN r.hi_{i} = r.lo_{i} THEN 0.0 "
                        f"ELSE {_nan_null(ratio)} END AS {_q(c)}")
        else:
            cols.append(f"s.{_q(c)}")
    return (f"WITH s AS ({source}), r AS (SELECT {ranges} FROM s) "
            f"SELECT {', '.join(cols)} FROM s, r")


def _describe_sql(columns: list[tuple[str, str]], source: str) -> str:
    parts = []
    for i, (c, t) in enumerate(columns):
        v = _value_sql(c, t)
        parts.append(
            f"SELECT '{c}' AS column_name, {i} AS column_position, CAST(n AS BIGINT) AS count, "
            f"{_repeatable_sql('mean')} AS mean, {_repeatable_sql('std')} AS std, mn AS min, "
            + ", ".join(f"{quartile_sql('l', 'n', q)} AS q{int(q * 100)}" for q in (0.25, 0.5, 0.75))
            + ", mx AS max FROM (SELECT count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, "
            "min(v) AS mn, max(v) AS mx, list_sort(list(v) FILTER (WHERE v IS NOT NULL)) AS l "
            f"FROM (SELECT {v} AS v FROM {source}) t) a")
    return " UNION ALL ".join(parts)


EXTRACTED_FEATURES_SQL = (
    "SELECT lat, lon, Density_River, Density_Road, survey_year, lulc, Distan2river_met, "
    "Distan2road_met, aspect, curvature, dem, flowDir, slope, twi, NDVI_2024 AS NDVI "
    "FROM feature_points")

ROWS_WRITTEN_SQL = "SELECT CAST(count(*) AS BIGINT) AS rows_written FROM feature_points"

POINT_TABLE_SQL = "SELECT * FROM feature_points"

ORDERED_PROJECTION_SQL = "SELECT lat, lon, NDVI_2024, dem, slope FROM feature_points"

LOWERCASED_POINTS_SQL = "SELECT " + ", ".join(
    f"{_q(c)} AS {_q(c.lower())}" for c, _ in POINT_COLUMNS) + " FROM feature_points"

COMPLETE_POINTS_SQL = f"SELECT * FROM feature_points WHERE {_complete_sql()}"

NUMERIC_POINTS_SQL = "SELECT " + ", ".join(_q(c) for c in _NUMERIC) + " FROM feature_points"

COLUMN_RANGES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, min({_value_sql(c, t)}) AS min, max({_value_sql(c, t)}) AS max "
    f"FROM feature_points" for c, t in POINT_COLUMNS if t != "string")

SCALED_POINTS_SQL = _scaled_select_sql("SELECT * FROM feature_points", [])

CONSTANT_COLUMNS_SQL = "SELECT *, min = max AS constant FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, min({_value_sql(c, t)}) AS min, max({_value_sql(c, t)}) AS max "
    f"FROM feature_points WHERE {_complete_sql()}" for c, t in POINT_COLUMNS if t != "string") + ") r"

NORMALIZED_POINTS_SQL = _scaled_select_sql(COMPLETE_POINTS_SQL, [])

NORMALIZED_POINTS_EXCLUDE_SQL = _scaled_select_sql(COMPLETE_POINTS_SQL, DEFAULT_EXCLUDE)

NUMERIC_SUMMARY_SQL = (
    "SELECT column_name, count, mean, std, min, q25, q50, q75, max FROM ("
    + _describe_sql([(c, t) for c, t in POINT_COLUMNS if t != "string"], "feature_points")
    + ") ORDER BY column_position")

POINT_PROFILE_SQL = (
    "WITH d AS (" + _describe_sql([(c, t) for c, t in POINT_COLUMNS if t != "string"], "feature_points")
    + ") SELECT column_name, count, mean, std, min, q25, q50, q75, max, "
    "CASE WHEN lower(column_name) LIKE '%lat%' OR lower(column_name) LIKE '%lon%' "
    "OR lower(column_name) LIKE '%x%' OR lower(column_name) LIKE '%y%' THEN 'coordinate' "
    "WHEN lower(column_name) LIKE '%flood%' THEN 'flood' "
    "WHEN lower(column_name) LIKE '%ndvi%' THEN 'ndvi' ELSE 'other' END AS role, "
    "(SELECT CAST(count(*) AS BIGINT) FROM feature_points) AS n_rows, "
    f"CAST({len(POINT_COLUMNS)} AS BIGINT) AS n_columns FROM d ORDER BY column_position")

TEXT_SUMMARY_SQL = """
WITH names AS (SELECT * FROM (VALUES ('basin', 0), ('note', 1)) t(column_name, column_position)),
pairs AS (SELECT 'basin' AS column_name, basin AS value FROM feature_points WHERE basin IS NOT NULL
          UNION ALL SELECT 'note', note FROM feature_points WHERE note IS NOT NULL),
freq AS (SELECT column_name, value, count(*) AS n FROM pairs GROUP BY column_name, value),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC) AS rk
           FROM freq)
SELECT names.column_name,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS count,
       CAST(count(value) AS BIGINT) AS n_unique,
       max(CASE WHEN rk = 1 THEN value END) AS top,
       CAST(max(CASE WHEN rk = 1 THEN n END) AS BIGINT) AS freq
FROM names LEFT JOIN ranked USING (column_name)
GROUP BY names.column_name, names.column_position ORDER BY names.column_position
"""

QUARANTINED_POINTS_SQL = """
SELECT * FROM (
  SELECT *, CASE
    WHEN lat IS NULL OR lon IS NULL THEN 'null'
    WHEN isnan(lat) OR isnan(lon) THEN 'nan'
    WHEN isinf(lat) OR isinf(lon) THEN 'infinite'
    WHEN abs(lat) > 90 OR abs(lon) > 180 THEN 'out_of_range' END AS reason
  FROM feature_points) t
WHERE reason IS NOT NULL
"""

# Storage-order statements need the row position inside the file, which a view does
# not expose; ``{points}`` is the path of a single-file point table.
_ORDERED_POINTS = ("(SELECT CAST(file_row_number AS BIGINT) AS row_index, * EXCLUDE (file_row_number) "
                   "FROM read_parquet('{points}', file_row_number = true))")

HEAD_ROWS_SQL_TEMPLATE = f"SELECT * FROM {_ORDERED_POINTS} WHERE row_index < 10"

UNION_BATCHES_SQL_TEMPLATE = (
    f"SELECT * EXCLUDE (row_index), CAST(row_index // 1000000 AS BIGINT) AS batch FROM {_ORDERED_POINTS}")

PREVIEW_SQL_TEMPLATE = (
    "SELECT row_index, lat, lon, Density_River, Density_Road, survey_year, lulc, Distan2river_met, "
    "Distan2road_met, aspect, curvature, dem, flowDir, slope, twi, NDVI_2024 AS NDVI "
    f"FROM {_ORDERED_POINTS} WHERE row_index < 10")

BRIEF_STATS_SQL_TEMPLATE = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, min(v) AS min, max(v) AS max, {_repeatable_sql('avg(v)')} AS mean FROM "
    f"(SELECT {_value_sql(c, t)} AS v FROM {_ORDERED_POINTS} WHERE row_index < 10) t"
    for c, t in [("point_id", "bigint"), ("lat", "double"), ("lon", "double")])

PROFILE_FIRST_ROWS_SQL_TEMPLATE = (
    "WITH head AS (SELECT * FROM " + _ORDERED_POINTS + " WHERE row_index < 1000), d AS ("
    + _describe_sql([(c, t) for c, t in POINT_COLUMNS if t != "string"], "head")
    + ") SELECT column_name, count, mean, std, min, q25, q50, q75, max, "
    "CASE WHEN lower(column_name) LIKE '%lat%' OR lower(column_name) LIKE '%lon%' "
    "OR lower(column_name) LIKE '%x%' OR lower(column_name) LIKE '%y%' THEN 'coordinate' "
    "WHEN lower(column_name) LIKE '%flood%' THEN 'flood' "
    "WHEN lower(column_name) LIKE '%ndvi%' THEN 'ndvi' ELSE 'other' END AS role, "
    "(SELECT CAST(count(*) AS BIGINT) FROM head) AS n_rows, "
    f"CAST({len(POINT_COLUMNS)} AS BIGINT) AS n_columns FROM d ORDER BY column_position")
