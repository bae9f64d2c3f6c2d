"""The streaming enrichment gives the same rows as the batch job, file by file."""

from __future__ import annotations

import os

from floodframe.plans import raster as RP
from floodframe.streaming.enrich import start_point_enrichment


def test_stream_matches_batch(spark, small_dir, tmp_path):
    pts = spark.read.parquet(os.path.join(small_dir, "feature_points.parquet"))
    grids = spark.read.parquet(os.path.join(small_dir, "raster_grids.parquet"))
    cells = spark.read.parquet(os.path.join(small_dir, "raster_cells.parquet"))
    source = str(tmp_path / "incoming")
    pts.repartition(3).write.parquet(source)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    q = start_point_enrichment(spark, source, pts.schema, grids, cells, out, ckpt, available_now=True)
    q.awaitTermination(300)
    got = spark.read.parquet(out)
    want = RP.enrich_points(pts, grids, cells, RP.ANNUAL_RASTER)
    assert got.count() == pts.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert want.select(*got.columns).exceptAll(got).count() == 0


def test_stream_does_not_aggregate_cells_per_batch(spark, small_dir, tmp_path):
    from floodframe.streaming.enrich import enriched_point_stream

    pts = spark.read.parquet(os.path.join(small_dir, "feature_points.parquet"))
    grids = spark.read.parquet(os.path.join(small_dir, "raster_grids.parquet"))
    cells = spark.read.parquet(os.path.join(small_dir, "raster_cells.parquet"))
    source = str(tmp_path / "incoming")
    pts.limit(10).write.parquet(source)
    stream = enriched_point_stream(spark, source, pts.schema, grids, cells)
    assert stream.isStreaming
    assert "Aggregate" not in stream._jdf.queryExecution().analyzed().toString()
