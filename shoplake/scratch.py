"""Reliable checkpointing, so intermediate results survive executor loss."""

import atexit
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_folder(spark: SparkSession) -> str:
    """Return the configured scratch directory, also using it for checkpoints if none is set.

    Only local-mode sessions fall back to a temporary directory, which is created here and deleted
    on process exit.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not scratch_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="shoplake-")
        atexit.register(shutil.rmtree, scratch_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory to avoid recomputation on reuse."""
    get_scratch_folder(rows.sparkSession)
    return rows.checkpoint()
