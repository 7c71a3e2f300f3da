"""Shared storage for intermediate results, accessible to all executors and resilient to executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shoptide-")
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def run_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique path under the shared directory for one job run's tables and checkpoints."""
    return f"{shared_folder(spark)}/{unique_name(job_name)}"


def unique_name(prefix: str) -> str:
    """Generate a unique directory, view or table name to avoid collisions between concurrent runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, truncating its lineage."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return df.checkpoint()
