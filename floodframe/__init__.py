"""Spark jobs that prepare flood-susceptibility point tables and compare model-tuning runs.

The package is organised by layer:

* ``functions`` - Column expressions: CSV field splitting, column-name rules,
  affine pixel maths and log-file labels.  They run inside whole-stage codegen.
* ``sources`` - readers and writers: Parquet tables with their storage order,
  raw CSV sheets and optimiser logs stored as line tables, CSV sinks and
  GeoTIFF ingest.
* ``operators`` - reusable DataFrame -> DataFrame steps: scaling, statistics,
  raster lookup and ordinal numbering.
* ``plans`` - end-to-end jobs; each public ``(spark, tables_dir, ...)`` function
  reads the named tables below ``tables_dir`` and returns a DataFrame.
* ``streaming`` - Structured Streaming variants of the point enrichment.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
