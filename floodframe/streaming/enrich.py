"""Rainfall enrichment of point files as they arrive, with Structured Streaming.

New Parquet files of points landing in a folder are located on the raster and
joined to its deduplicated cells (a stream-static left join: the cell side is a
static table, so no state is kept).  The cells are deduplicated once, before the
stream starts, into a table in the shared work folder, so micro-batches do not
repeat that aggregation.  Each micro-batch is written as Parquet; the
checkpoint folder records which files were processed, so a restarted query
neither loses nor repeats files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from floodframe.operators import raster as R
from floodframe.plans.raster import ANNUAL_RASTER, enrich_points
from floodframe.session import materialized, new_output_dir


def enriched_point_stream(spark: SparkSession, source_dir: str, point_schema: T.StructType,
                          grids: DataFrame, cells: DataFrame, raster_id: str = ANNUAL_RASTER,
                          rounding: str = "trunc", fill: float = 0.0,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """The streaming DataFrame of enriched points (not started)."""
    reader = spark.readStream.schema(point_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source_dir)
    grid = R.load_grid(grids, raster_id)
    unique = materialized(R.unique_cells(cells, grid), "stream_cells")
    return enrich_points(stream, grid, unique, raster_id, rounding, fill)


def start_point_enrichment(spark: SparkSession, source_dir: str, point_schema: T.StructType,
                           grids: DataFrame, cells: DataFrame, output_dir: str,
                           checkpoint_dir: str | None = None, raster_id: str = ANNUAL_RASTER,
                           available_now: bool = False,
                           processing_time: str = "1 minute") -> StreamingQuery:
    """Start the enrichment: append each micro-batch to ``output_dir`` as Parquet.

    ``available_now=True`` processes the files present now and stops (useful for
    scheduled runs); otherwise a micro-batch runs every ``processing_time``.
    """
    df = enriched_point_stream(spark, source_dir, point_schema, grids, cells, raster_id)
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir or new_output_dir(spark, "enrich_checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time)
    return writer.start(output_dir)
