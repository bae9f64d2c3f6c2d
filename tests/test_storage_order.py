"""Jobs that depend on storage order, against DuckDB's own row numbers of the file."""

from __future__ import annotations

import os

import pytest

from floodframe.plans import points as P
from floodframe.plans import raster as RP
from tests.compare import assert_same, duck_connection

CASES = [
    (P.head_rows, P.HEAD_ROWS_SQL_TEMPLATE),
    (P.union_batches, P.UNION_BATCHES_SQL_TEMPLATE),
    (P.preview_table, P.PREVIEW_SQL_TEMPLATE),
    (P.brief_stats, P.BRIEF_STATS_SQL_TEMPLATE),
    (P.profile_first_rows, P.PROFILE_FIRST_ROWS_SQL_TEMPLATE),
    (RP.raster_values_all_rasters, RP.ALL_RASTERS_SQL_TEMPLATE),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,template", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_file_order(spark, request, which, job, template):
    tables = request.getfixturevalue(which)
    sql = template.format(points=os.path.join(tables, "feature_points.parquet"))
    assert_same(job(spark, tables), duck_connection(tables), sql)


def test_small_batches_keep_every_row(spark, odd_dir, tmp_path):
    back = P.csv_append_sink(spark, odd_dir, batch_rows=777, output_dir=str(tmp_path / "out"))
    src = P.points(spark, odd_dir)
    assert back.count() == src.count()
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_sinks_never_remove_an_existing_folder(spark, odd_dir, tmp_path):
    target = tmp_path / "taken"
    target.mkdir()
    keep = target / "keep.txt"
    keep.write_text("earlier output")
    from pyspark.errors import AnalysisException

    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        P.csv_sink(spark, odd_dir, output_dir=str(target))
    assert keep.read_text() == "earlier output"
