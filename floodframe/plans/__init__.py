"""End-to-end jobs.  Public functions take ``(spark, tables_dir, ...)`` and return a DataFrame."""
