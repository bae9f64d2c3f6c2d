"""Session helpers: local sessions for tests and tools, and the shared work folder.

Intermediate tables (checkpoints) and job outputs go below the folder the cluster
names in ``spark.checkpoint.dir``.  A local session without that setting gets a
fresh temporary folder; a cluster session without it is an error, because a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, app_name: str = "floodframe",
                  shuffle_partitions: int | None = None,
                  driver_memory: str = "16g") -> SparkSession:
    """A local session tuned for small inputs: AQE on, UTC, no UI."""
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.default.parallelism", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.conf.get("spark.master", "").startswith("local")


def _context(spark: SparkSession):
    """The SparkContext, or None for a Spark Connect session."""
    try:
        return spark.sparkContext
    except Exception:  # Spark Connect sessions have no SparkContext
        return None


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables."""
    sc = _context(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc is not None and not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    if sc is None:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    current = sc.getCheckpointDir()
    if current:
        return current
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    scratch = tempfile.mkdtemp(prefix="floodframe-")
    sc.setCheckpointDir(scratch)
    return sc.getCheckpointDir() or scratch


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    work_dir(spark)


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder below the work folder for one job's output."""
    base = work_dir(spark)
    return f"{base.rstrip('/')}/outputs/{label}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialized(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table below the work folder and read it back.

    Used where a large intermediate is read more than once: the table is columnar
    and compressed, survives the loss of any executor, and later reads prune columns.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, f"tables/{label}")
    df.write.parquet(path)
    return spark.read.parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return os.path.join(tables_dir, f"{name}.parquet")
