"""Point-table jobs against their DuckDB statements, on the small and the odd tables."""

from __future__ import annotations

import pytest

from floodframe.plans import points as P
from tests.compare import assert_same, duck_connection

CASES = [
    (P.extract_features, P.EXTRACTED_FEATURES_SQL),
    (P.rows_written, P.ROWS_WRITTEN_SQL),
    (P.ordered_projection, P.ORDERED_PROJECTION_SQL),
    (P.lowercase_columns, P.LOWERCASED_POINTS_SQL),
    (P.drop_incomplete_rows, P.COMPLETE_POINTS_SQL),
    (P.numeric_projection, P.NUMERIC_POINTS_SQL),
    (P.column_ranges, P.COLUMN_RANGES_SQL),
    (P.minmax_scale, P.SCALED_POINTS_SQL),
    (P.constant_column_zero, P.CONSTANT_COLUMNS_SQL),
    (P.normalize_table, P.NORMALIZED_POINTS_SQL),
    (P.normalize_table_exclude, P.NORMALIZED_POINTS_EXCLUDE_SQL),
    (P.describe_numeric, P.NUMERIC_SUMMARY_SQL),
    (P.describe_categorical, P.TEXT_SUMMARY_SQL),
    (P.profile_table, P.POINT_PROFILE_SQL),
    (P.csv_sink, P.POINT_TABLE_SQL),
    (P.csv_append_sink, P.POINT_TABLE_SQL),
    (P.invalid_coordinates, P.QUARANTINED_POINTS_SQL),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), duck_connection(tables), sql)


def test_union_batches_split_the_table_without_gaps(spark, small_dir):
    from floodframe.plans import points as P

    sizes = sorted((row["batch"], row["count"]) for row in P.union_batches(spark, small_dir, 100).groupBy("batch").count().collect())
    total = P.points(spark, small_dir).count()
    assert [batch for batch, _ in sizes] == list(range(-(-total // 100)))
    assert {size for _, size in sizes[:-1]} == {100}


def test_preview_writes_its_report(spark, small_dir, tmp_path):
    from floodframe.plans import points as P

    out = str(tmp_path / "report")
    rows = P.preview_table(spark, small_dir, report_dir=out)
    report = spark.read.json(out).first()
    assert (report["n_rows"], report["n_columns"]) == (rows.count(), len(rows.columns) - 1)
    assert report["size_bytes"] > 0


def test_a_missing_input_is_an_error(spark, tmp_path):
    import pytest
    from pyspark.errors import AnalysisException

    from floodframe.plans import points as P

    with pytest.raises(AnalysisException):
        P.extract_features(spark, str(tmp_path))
