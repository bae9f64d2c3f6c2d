"""Jobs over raw CSV sheets stored as lines (``sheet_lines``).

A sheet's header is its line 0; the name rules (coordinates, roles, NDVI pick,
required features) are higher-order Column functions over the header's name
array, so every sheet is handled by the same expression however its header looks.
Records are parsed per row and joined to their sheet's header; per-sheet facts
(types, ranges, statistics) are grouped aggregates with partial aggregation, so a
sheet that holds most of the rows does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodframe.functions import names as N
from floodframe.functions.csvtext import (DECIMAL_PATTERN, INTEGER_PATTERN, MISSING_TOKENS,
                                          is_boolean_text, is_decimal_text, is_integer_text,
                                          is_missing, parse_boolean_number, parse_double)
from floodframe.operators.describe import describe_long
from floodframe.plans.points import quartile_sql
from floodframe.session import materialized, new_output_dir
from floodframe.sources import lines as L
from floodframe.sources.tables import read_table

DEFAULT_PRUNED_COLUMNS = ["lat", "lon", "dem", "slope"]
# Columns stacked from every wide sheet, bound by exact header name.
UNION_COLUMNS = ["lat", "lon", "dem", "slope", "twi", "NDVI"]
ROLE_SUMMARY_LIMIT = 10
# Records of an extracted sheet that one written part holds.
PART_RECORDS = 100_000


def sheet_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sheet_lines")


# ------------------------------------------------------------------ header catalogue

def csv_header_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.header_catalog(sheet_lines(spark, tables_dir))


def coordinate_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = L.header_catalog(sheet_lines(spark, tables_dir))
    return cat.filter(N.coordinate_flag(F.col("column_name"))).select(
        "file_path", "position", "column_name")


def column_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = L.header_catalog(sheet_lines(spark, tables_dir))
    return cat.select("file_path", "position", "column_name",
                      N.role_expr(F.col("column_name")).alias("role"))


def versioned_column_pick(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = L.headers(sheet_lines(spark, tables_dir))
    pick = N.ndvi_pick_expr(F.col("names"))
    return h.select("file_path", pick.alias("picked_column"),
                    N.ndvi_position_expr(F.col("names")).alias("picked_position"))


def required_column_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Presence of each required feature (exact case) per sheet; absent ones are warnings."""
    h = L.headers(sheet_lines(spark, tables_dir))
    req = F.array(*[F.lit(r) for r in N.REQUIRED_FEATURES])
    return h.select("file_path", "names", F.posexplode(req).alias("req_order", "column_name")).select(
        "file_path", F.col("req_order").cast("bigint").alias("req_order"), "column_name",
        F.array_contains("names", F.col("column_name")).alias("present"))


def feature_read_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = L.headers(sheet_lines(spark, tables_dir))
    return h.select("file_path", F.posexplode(N.feature_plan_expr(F.col("names"))).alias(
        "out_position", "p")).select(
        "file_path", F.col("out_position").cast("bigint").alias("out_position"),
        "p.out_name", "p.source_name", "p.source_position")


def column_role_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = L.headers(sheet_lines(spark, tables_dir))
    per_role = F.transform(
        F.array(*[F.lit(r) for r in N.ROLES]),
        lambda r: F.struct(r.alias("role"),
                           F.filter(F.col("names"), lambda n: N.role_expr(n) == r).alias("all")))
    e = h.select("file_path", F.explode(per_role).alias("e")).select("file_path", "e.role", "e.all")
    is_coord = F.col("role") == "coordinate"
    return e.filter(F.size("all") > 0).select(
        "file_path", "role", F.size("all").cast("bigint").alias("n_columns"),
        F.when(is_coord, F.col("all")).otherwise(F.slice("all", 1, ROLE_SUMMARY_LIMIT)).alias("names"),
        (~is_coord & (F.size("all") > ROLE_SUMMARY_LIMIT)).alias("more"))


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.record_counts(sheet_lines(spark, tables_dir))


def dataset_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes per sheet (UTF-8 plus one line break per line) and the total (file_path null)."""
    lines = sheet_lines(spark, tables_dir)
    sized = lines.rollup("file_path").agg(
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("size_bytes"))
    return sized.select("file_path", "size_bytes",
                        (F.col("size_bytes") / F.lit(float(1024 ** 3))).alias("size_gib"))


def sheet_schema_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = sheet_lines(spark, tables_dir)
    h = L.headers(lines)
    req = F.array(*[F.lit(r) for r in N.REQUIRED_FEATURES])
    audit = h.select(
        "file_path", F.size("names").cast("bigint").alias("n_columns"),
        F.filter("names", N.coordinate_flag).alias("coordinates"),
        N.ndvi_pick_expr(F.col("names")).alias("ndvi_column"),
        F.filter(req, lambda r: ~F.array_contains(F.col("names"), r)).alias("missing_required"))
    return audit.join(L.record_counts(lines), "file_path", "left").select(
        *audit.columns, F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"))


# ------------------------------------------------------------------ records

def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = L.cells(sheet_lines(spark, tables_dir))
    return c.select("file_path", "record_no", "position", "column_name",
                    F.when(~F.col("missing"), F.col("value")).alias("value"))


def csv_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One inferred type per sheet column (bigint, double, boolean, string) and its gap count."""
    lines = sheet_lines(spark, tables_dir)
    c = L.cells(lines, numbered=False)
    present = ~F.col("missing")
    v = F.col("value")
    agg = c.groupBy("file_path", "position").agg(
        F.count_if(F.col("missing")).cast("bigint").alias("n_missing"),
        F.bool_and(F.when(present, is_integer_text(v))).alias("_int"),
        F.bool_and(F.when(present, is_decimal_text(v))).alias("_dec"),
        F.bool_and(F.when(present, is_boolean_text(v))).alias("_bool"))
    cat = L.header_catalog(lines)
    j = cat.join(agg, ["file_path", "position"], "left")
    t = (F.when(F.col("_dec").isNull(), "double")
         .when(F.col("_int"), "bigint").when(F.col("_dec"), "double")
         .when(F.col("_bool"), "boolean").otherwise("string"))
    return j.select("file_path", "position", "column_name", t.alias("inferred_type"),
                    F.coalesce("n_missing", F.lit(0)).cast("bigint").alias("n_missing"))


def csv_pruned_scan(spark: SparkSession, tables_dir: str,
                    columns: list[str] | None = None) -> DataFrame:
    """Only the requested columns (exact names, first position) of every record."""
    wanted = F.array(*[F.lit(c) for c in (columns or DEFAULT_PRUNED_COLUMNS)])
    rec = L.records_with_header(sheet_lines(spark, tables_dir))
    picked = rec.select("file_path", "record_no", "fields", F.explode(
        F.filter(F.transform(wanted, lambda w: F.struct(
            w.alias("column_name"), F.array_position(F.col("names"), w).alias("pos"))),
            lambda s: s["pos"] > 0)).alias("p"))
    value = F.try_element_at(F.col("fields"), F.col("p.pos").cast("int"))
    return picked.select("file_path", "record_no", F.col("p.column_name").alias("column_name"),
                         F.when(~is_missing(value), value).alias("value"))


def wide_sheet(names) -> "F.Column":
    return F.exists(names, lambda n: F.lower(n).contains("lat") | F.lower(n).contains("lon"))


def union_sheets_by_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of all wide sheets stacked by column name into fixed double columns."""
    rec = L.records_with_header(sheet_lines(spark, tables_dir)).filter(wide_sheet(F.col("names")))
    cols = []
    for name in UNION_COLUMNS:
        pos = F.array_position(F.col("names"), F.lit(name))
        raw = F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))
        cols.append(F.when(~is_missing(raw), parse_double(raw)).alias(name))
    return rec.select("file_path", "record_no", *cols)


def extract_features_csv(spark: SparkSession, tables_dir: str,
                         output_dir: str | None = None) -> DataFrame:
    """Kept fields of every record under the feature-extraction rules, one row per field.

    Each sheet's kept columns are also written as CSV with the kept header, one
    folder per sheet below ``output_dir``; a sheet without records gets its header.
    """
    lines = sheet_lines(spark, tables_dir)
    rec = L.records_with_header(lines).withColumn("plan", N.feature_plan_expr(F.col("names")))
    long_df = rec.select("file_path", "record_no", "fields",
                         F.posexplode("plan").alias("out_position", "p")).select(
        "file_path", "record_no", F.col("out_position").cast("bigint").alias("out_position"),
        F.col("p.out_name").alias("out_name"),
        F.try_element_at(F.col("fields"), (F.col("p.source_position") + 1).cast("int")).alias("value"))
    out = output_dir or new_output_dir(spark, "extract_features_csv")
    write_extracted_sheets(lines, out)
    return long_df


def _csv_line(values: Column) -> Column:
    """Fields as one CSV line; null is an unquoted empty field, empty text a quoted one."""
    quoted = F.transform(values, lambda v: F.when(
        v.rlike('[",\r\n]|^$|^ | $'), F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(v))
    return F.array_join(quoted, ",", "")


def write_extracted_sheets(lines: DataFrame, output_dir: str, part_records: int = PART_RECORDS) -> None:
    """Write each sheet's kept columns as CSV under ``sheet=<path>/part=<number>``.

    All sheets are written by one job, whatever their headers.  A part holds up to
    ``part_records`` records and starts with the kept header, so no task holds more than
    a part of a large sheet.  Sheets that keep no column are left out.
    """
    heads = L.headers(lines).select("file_path", N.feature_plan_expr(F.col("names")).alias("plan")).filter(
        F.size("plan") > 0)
    parts = L.record_counts(lines).select("file_path", F.explode(F.sequence(
        F.lit(0), F.greatest(F.ceil(F.col("n_records") / part_records) - 1, F.lit(0)))).alias("part"))
    headers = heads.join(parts, "file_path").select(
        "file_path", "part", F.lit(-1).cast("bigint").alias("record_no"),
        _csv_line(F.transform("plan", lambda p: p["out_name"])).alias("line"))
    kept = L.records(lines).join(heads, "file_path").select(
        "file_path", F.floor(F.col("record_no") / part_records).alias("part"), "record_no",
        _csv_line(F.transform("plan", lambda p: F.try_element_at(
            F.col("fields"), (p["source_position"] + 1).cast("int")))).alias("line"))
    # Each part is one task's run of rows, its header first, so rows go to the file one by one.
    rows = headers.unionByName(kept).withColumnRenamed("file_path", "sheet").repartition("sheet", "part")
    rows.sortWithinPartitions("sheet", "part", "record_no").select("sheet", "part", F.col("line").alias("value")).write.partitionBy(
        "sheet", "part").text(output_dir)


# ------------------------------------------------------------------ statistics and scaling

def profile_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every numeric column of every sheet (exact quartiles)."""
    lines = sheet_lines(spark, tables_dir)
    # The sheets are parsed once; a column is numeric if every value that is not missing is a number.
    present = materialized(L.cells(lines, numbered=False).filter(~F.col("missing")).select(
        "file_path", "position", parse_double(F.col("value")).alias("value"),
        (~is_decimal_text(F.col("value"))).alias("text")), "sheet-values")
    texts = present.filter("text").select("file_path", "position").distinct()
    values = present.filter("not text").join(texts, ["file_path", "position"], "left_anti")
    stats = describe_long(values, ["file_path", "position"])
    cat = L.header_catalog(lines).select("file_path", "position", "column_name")
    return stats.join(cat, ["file_path", "position"]).select(
        "file_path", "column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def normalize_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sheet: drop records with any missing field, scale numeric and boolean columns."""
    return normalize_sheet_lines(sheet_lines(spark, tables_dir))


def normalize_sheet_lines(lines: DataFrame) -> DataFrame:
    """:func:`normalize_sheets` over any line table ``(file_path, line_no, line)``."""
    rec = L.records_with_header(lines)
    n = F.size("names")
    complete = rec.filter(
        (F.size("fields") >= n)
        & F.forall(F.slice("fields", 1, F.greatest(n, F.lit(1))), lambda f: ~is_missing(f)))
    cells = complete.select("file_path", "record_no", "fields",
                            F.posexplode("names").alias("position", "column_name")).select(
        "file_path", "record_no", "position", "column_name",
        F.try_element_at(F.col("fields"), (F.col("position") + 1).cast("int")).alias("value"))
    v = F.col("value")
    num, boo = parse_double(v), parse_boolean_number(v)
    stats = cells.groupBy("file_path", "position").agg(
        F.bool_and(is_decimal_text(v)).alias("_num"), F.bool_and(is_boolean_text(v)).alias("_bool"),
        F.min(num).alias("_nlo"), F.max(num).alias("_nhi"),
        F.min(boo).alias("_blo"), F.max(boo).alias("_bhi"))
    stats = stats.select(
        "file_path", "position", (F.col("_num") | F.col("_bool")).alias("_scaled"),
        F.when(F.col("_num"), F.col("_nlo")).otherwise(F.col("_blo")).alias("_lo"),
        F.when(F.col("_num"), F.col("_nhi")).otherwise(F.col("_bhi")).alias("_hi"),
        "_num")
    j = cells.join(stats, ["file_path", "position"])
    x = F.when(F.col("_num"), num).otherwise(boo)
    ratio = F.try_divide(x - F.col("_lo"), F.col("_hi") - F.col("_lo"))
    scaled = F.when(F.col("_hi") == F.col("_lo"), F.lit(0.0)).otherwise(F.when(~F.isnan(ratio), ratio))
    return j.select("file_path", "record_no", "column_name",
                    F.when(F.col("_scaled"), scaled).alias("number"),
                    F.when(~F.col("_scaled"), v).alias("text"))


# ------------------------------------------------------------------ SQL checks
# DuckDB statements over view ``sheet_lines``; record numbering uses a plain window,
# which is fine for test-sized inputs.

_SQL_FIELDS = (
    "list_transform(regexp_extract_all(',' || {line}, ',(\"(?:[^\"]|\"\")*\"|[^,]*)', 1), "
    "lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '\"') AND ends_with(x, '\"') "
    "THEN replace(substring(x, 2, length(x) - 2), '\"\"', '\"') ELSE x END)")
_SQL_MISSING = ", ".join("'" + t + "'" for t in MISSING_TOKENS)
_SQL_DECIMAL = DECIMAL_PATTERN.strip("^$")
_SQL_INTEGER = INTEGER_PATTERN.strip("^$")
_SQL_COORD = ("(contains(lower({n}), 'lat') OR contains(lower({n}), 'lon') "
              "OR contains(lower({n}), 'x') OR contains(lower({n}), 'y'))")
_SQL_ROLE = ("CASE WHEN " + _SQL_COORD + " THEN 'coordinate' WHEN contains(lower({n}), 'flood') "
             "THEN 'flood' WHEN contains(lower({n}), 'ndvi') THEN 'ndvi' ELSE 'other' END")
_SQL_REQUIRED = ", ".join(f"({i}, '{r}')" for i, r in enumerate(N.REQUIRED_FEATURES))
_SQL_PICK = ("coalesce(list_filter(names, lambda n: contains(lower(n), 'ndvi') AND contains(n, '2024'))[1], "
             "list_filter(names, lambda n: contains(lower(n), 'ndvi'))[-1])")
_SQL_NUMBER = ("CASE WHEN regexp_full_match({v}, '" + _SQL_DECIMAL + "') THEN "
               "CASE WHEN lower(ltrim({v}, '+')) IN ('inf', 'infinity') THEN 'inf'::DOUBLE "
               "WHEN lower({v}) IN ('-inf', '-infinity') THEN '-inf'::DOUBLE "
               "ELSE TRY_CAST({v} AS DOUBLE) END END")


def _nan_null(e: str) -> str:
    return f"CASE WHEN isnan({e}) THEN NULL ELSE {e} END"


def _repeatable(e: str) -> str:
    return f"CASE WHEN isnan({e}) THEN NULL ELSE CAST(printf('%.9e', {e}) AS DOUBLE) END"


SHEET_BASE_CTE = f"""
heads AS (SELECT file_path, {_SQL_FIELDS.format(line='line')} AS names FROM sheet_lines WHERE line_no = 0),
cat AS (SELECT file_path, CAST(unnest(range(len(names))) AS BIGINT) AS position,
               unnest(names) AS column_name, CAST(len(names) AS BIGINT) AS n_columns FROM heads),
recs AS (SELECT file_path, line_no,
                CAST(row_number() OVER (PARTITION BY file_path ORDER BY line_no) - 1 AS BIGINT) AS record_no,
                {_SQL_FIELDS.format(line='line')} AS f
         FROM sheet_lines WHERE line_no > 0 AND length(line) > 0),
rh AS (SELECT r.*, h.names FROM recs r JOIN heads h ON h.file_path = r.file_path),
cells AS (SELECT file_path, record_no, position, column_name, f[position + 1] AS value,
                 (f[position + 1] IS NULL OR f[position + 1] IN ({_SQL_MISSING})) AS missing
          FROM (SELECT file_path, record_no, f, CAST(unnest(range(len(names))) AS BIGINT) AS position,
                       unnest(names) AS column_name FROM rh) t),
picks AS (SELECT file_path, names, {_SQL_PICK} AS pick FROM heads)"""

FEATURE_PLAN_CTE = SHEET_BASE_CTE + f""",
coords AS (SELECT c.file_path, 0 AS grp, c.position AS ord, c.column_name AS out_name,
                  c.column_name AS source_name, c.position AS source_position
           FROM cat c JOIN picks p ON p.file_path = c.file_path
           WHERE {_SQL_COORD.format(n='c.column_name')} AND (p.pick IS NULL OR c.column_name <> p.pick)
             AND list_position(p.names, c.column_name) - 1 = c.position),
req AS (SELECT p.file_path, 1 AS grp, r.ord, r.name AS out_name, r.name AS source_name,
               CAST(list_position(p.names, r.name) - 1 AS BIGINT) AS source_position
        FROM picks p, (VALUES {_SQL_REQUIRED}) r(ord, name)
        WHERE list_contains(p.names, r.name) AND NOT {_SQL_COORD.format(n='r.name')}),
nd AS (SELECT file_path, 2 AS grp, 0 AS ord, 'NDVI' AS out_name, pick AS source_name,
              CAST(list_position(names, pick) - 1 AS BIGINT) AS source_position
       FROM picks WHERE pick IS NOT NULL),
plan AS (SELECT file_path, CAST(row_number() OVER (PARTITION BY file_path ORDER BY grp, ord) - 1 AS BIGINT)
                    AS out_position, out_name, source_name, source_position
         FROM (SELECT * FROM coords UNION ALL SELECT * FROM req UNION ALL SELECT * FROM nd) u)"""

HEADER_CATALOG_SQL = f"WITH {SHEET_BASE_CTE} SELECT file_path, position, column_name, n_columns FROM cat"

COORDINATE_COLUMNS_SQL = (f"WITH {SHEET_BASE_CTE} SELECT file_path, position, column_name FROM cat "
                          f"WHERE {_SQL_COORD.format(n='column_name')}")

COLUMN_ROLES_SQL = (f"WITH {SHEET_BASE_CTE} SELECT file_path, position, column_name, "
                    f"{_SQL_ROLE.format(n='column_name')} AS role FROM cat")

NDVI_PICK_SQL = (f"WITH {SHEET_BASE_CTE} SELECT file_path, pick AS picked_column, "
                 "CAST(CASE WHEN pick IS NOT NULL THEN list_position(names, pick) - 1 END AS BIGINT) "
                 "AS picked_position FROM picks")

REQUIRED_CHECK_SQL = (f"WITH {SHEET_BASE_CTE} SELECT h.file_path, CAST(r.ord AS BIGINT) AS req_order, "
                      "r.name AS column_name, list_contains(h.names, r.name) AS present "
                      f"FROM heads h, (VALUES {_SQL_REQUIRED}) r(ord, name)")

FEATURE_PLAN_SQL = (f"WITH {FEATURE_PLAN_CTE} SELECT file_path, out_position, out_name, source_name, "
                    "source_position FROM plan")

EXTRACTED_SHEET_FIELDS_SQL = (
    f"WITH {FEATURE_PLAN_CTE} SELECT rh.file_path, rh.record_no, p.out_position, p.out_name, "
    "rh.f[p.source_position + 1] AS value FROM rh JOIN plan p ON p.file_path = rh.file_path")

ROLE_SUMMARY_SQL = (
    f"WITH {SHEET_BASE_CTE} SELECT file_path, role, CAST(count(*) AS BIGINT) AS n_columns, "
    "CASE WHEN role = 'coordinate' THEN list(column_name ORDER BY position) "
    "ELSE list(column_name ORDER BY position)[1:10] END AS names, "
    "role <> 'coordinate' AND count(*) > 10 AS more "
    f"FROM (SELECT *, {_SQL_ROLE.format(n='column_name')} AS role FROM cat) t GROUP BY file_path, role")

ROW_COUNT_SQL = ("SELECT file_path, CAST(count(*) FILTER (WHERE line_no > 0 AND length(line) > 0) "
                 "AS BIGINT) AS n_records FROM sheet_lines GROUP BY file_path")

DATASET_SIZE_SQL = (
    "WITH s AS (SELECT file_path, CAST(sum(strlen(line) + 1) AS BIGINT) AS size_bytes "
    "FROM sheet_lines GROUP BY file_path), "
    "a AS (SELECT * FROM s UNION ALL SELECT NULL, CAST(sum(size_bytes) AS BIGINT) FROM s) "
    "SELECT file_path, size_bytes, size_bytes / 1073741824.0 AS size_gib FROM a")

SCHEMA_AUDIT_SQL = (
    f"WITH {SHEET_BASE_CTE} SELECT p.file_path, CAST(len(p.names) AS BIGINT) AS n_columns, "
    f"list_filter(p.names, lambda n: {_SQL_COORD.format(n='n')}) AS coordinates, p.pick AS ndvi_column, "
    "list_filter([" + ", ".join(f"'{r}'" for r in N.REQUIRED_FEATURES) + "], "
    "lambda r: NOT list_contains(p.names, r)) AS missing_required, "
    "CAST(coalesce(c.n, 0) AS BIGINT) AS n_records FROM picks p LEFT JOIN "
    "(SELECT file_path, count(*) AS n FROM recs GROUP BY file_path) c ON c.file_path = p.file_path")

CSV_SCAN_SQL = (f"WITH {SHEET_BASE_CTE} SELECT file_path, record_no, position, column_name, "
                "CASE WHEN missing THEN NULL ELSE value END AS value FROM cells")

COLUMN_TYPES_SQL = (
    f"WITH {SHEET_BASE_CTE} SELECT c.file_path, c.position, c.column_name, "
    "CASE WHEN a.dec IS NULL THEN 'double' WHEN a.int THEN 'bigint' WHEN a.dec THEN 'double' "
    "WHEN a.bool THEN 'boolean' ELSE 'string' END AS inferred_type, "
    "CAST(coalesce(a.n_missing, 0) AS BIGINT) AS n_missing FROM cat c LEFT JOIN ("
    "SELECT file_path, position, count(*) FILTER (WHERE missing) AS n_missing, "
    f"bool_and(regexp_full_match(value, '{_SQL_INTEGER}') AND TRY_CAST(value AS BIGINT) IS NOT NULL) "
    "FILTER (WHERE NOT missing) AS int, "
    f"bool_and(regexp_full_match(value, '{_SQL_DECIMAL}')) FILTER (WHERE NOT missing) AS dec, "
    "bool_and(value IN ('True', 'TRUE', 'true', 'False', 'FALSE', 'false')) FILTER (WHERE NOT missing) "
    "AS bool FROM cells GROUP BY file_path, position) a "
    "ON a.file_path = c.file_path AND a.position = c.position")

PRUNED_SCAN_SQL = (
    f"WITH {SHEET_BASE_CTE} SELECT file_path, record_no, name AS column_name, "
    f"CASE WHEN v IS NULL OR v IN ({_SQL_MISSING}) THEN NULL ELSE v END AS value FROM ("
    "SELECT rh.file_path, rh.record_no, w.name, rh.f[list_position(rh.names, w.name)] AS v "
    "FROM rh, (VALUES ('lat'), ('lon'), ('dem'), ('slope')) w(name) "
    "WHERE list_position(rh.names, w.name) > 0) t")


def _union_column_sql(name: str) -> str:
    v = f"f[list_position(names, '{name}')]"
    return (f"CASE WHEN list_position(names, '{name}') > 0 AND NOT coalesce({v} IN ({_SQL_MISSING}), true) "
            f"THEN {_SQL_NUMBER.format(v=v)} END AS \"{name}\"")


UNION_SHEETS_SQL = (
    f"WITH {SHEET_BASE_CTE} SELECT file_path, record_no, "
    + ", ".join(_union_column_sql(c) for c in UNION_COLUMNS)
    + " FROM rh WHERE list_bool_or(list_transform(names, "
      "lambda n: contains(lower(n), 'lat') OR contains(lower(n), 'lon')))")

SHEET_PROFILE_SQL = (
    f"WITH {SHEET_BASE_CTE} SELECT file_path, column_name, CAST(n AS BIGINT) AS count, "
    f"{_repeatable('mean')} AS mean, {_repeatable('std')} AS std, mn AS min, "
    + ", ".join(f"{quartile_sql('l', 'n', q)} AS q{int(q * 100)}" for q in (0.25, 0.5, 0.75))
    + ", mx AS max FROM (SELECT file_path, position, column_name, count(v) AS n, avg(v) AS mean, "
    "stddev_samp(v) AS std, min(v) AS mn, max(v) AS mx, list_sort(list(v)) AS l "
    f"FROM (SELECT c.file_path, c.position, c.column_name, {_SQL_NUMBER.format(v='c.value')} AS v "
    "FROM cells c JOIN (SELECT file_path, position FROM cells WHERE NOT missing "
    f"GROUP BY file_path, position HAVING bool_and(regexp_full_match(value, '{_SQL_DECIMAL}'))) n "
    "ON n.file_path = c.file_path AND n.position = c.position WHERE NOT c.missing) t "
    "GROUP BY file_path, position, column_name) a")

_SQL_BOOLEAN = "CASE WHEN {v} IN ('True', 'TRUE', 'true') THEN 1.0 WHEN {v} IN ('False', 'FALSE', 'false') THEN 0.0 END"

NORMALIZED_SHEETS_SQL = (
    f"WITH {SHEET_BASE_CTE}, "
    "complete AS (SELECT * FROM rh WHERE len(f) >= len(names) AND NOT coalesce(list_bool_or("
    f"list_transform(f[1:len(names)], lambda x: x IN ({_SQL_MISSING}))), false)), "
    "kept AS (SELECT file_path, record_no, position, column_name, f[position + 1] AS value FROM ("
    "SELECT file_path, record_no, f, CAST(unnest(range(len(names))) AS BIGINT) AS position, "
    "unnest(names) AS column_name FROM complete) t), "
    "stats AS (SELECT file_path, position, "
    f"bool_and(regexp_full_match(value, '{_SQL_DECIMAL}')) AS num, "
    "bool_and(value IN ('True', 'TRUE', 'true', 'False', 'FALSE', 'false')) AS bool, "
    f"min({_SQL_NUMBER.format(v='value')}) AS nlo, max({_SQL_NUMBER.format(v='value')}) AS nhi, "
    f"min({_SQL_BOOLEAN.format(v='value')}) AS blo, max({_SQL_BOOLEAN.format(v='value')}) AS bhi "
    "FROM kept GROUP BY file_path, position), "
    "prepared AS (SELECT k.*, s.num OR s.bool AS scaled, "
    f"CASE WHEN s.num THEN {_SQL_NUMBER.format(v='k.value')} ELSE {_SQL_BOOLEAN.format(v='k.value')} END AS x, "
    "CASE WHEN s.num THEN s.nlo ELSE s.blo END AS lo, CASE WHEN s.num THEN s.nhi ELSE s.bhi END AS hi "
    "FROM kept k JOIN stats s ON s.file_path = k.file_path AND s.position = k.position) "
    "SELECT file_path, record_no, column_name, "
    "CASE WHEN scaled THEN CASE WHEN hi = lo THEN 0.0 "
    f"ELSE {_nan_null('(x - lo) / (hi - lo)')} END END AS number, "
    "CASE WHEN NOT scaled THEN value END AS text FROM prepared")
