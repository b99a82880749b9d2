"""Scratch storage for intermediate results that must survive executor loss.

Results are stored under the shared directory set by `spark.checkpoint.dir`.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starsift.sources.files import resolve_hadoop_path
from starsift.sources.outputs import write_and_reload

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_scratch_dir(spark: SparkSession) -> str:
    """Return this application's checkpoint subdirectory, creating it on first use."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="starsift-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a scratch path for large temporary data and delete it when the block exits."""
    temp_dir = new_scratch_path(spark, purpose)
    try:
        yield temp_dir
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, temp_dir)
        fs.delete(hadoop_path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame for reuse by downstream steps that read most of its columns."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def stage_to_parquet(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame as Parquet for downstream steps that benefit from column pruning.

    The staging directory is deleted when the application exits.
    """
    staging_dir = new_scratch_path(df.sparkSession, "stage")
    staged_df = write_and_reload(df, staging_dir)
    fs, hadoop_path = resolve_hadoop_path(df.sparkSession, staging_dir)
    fs.deleteOnExit(hadoop_path)
    return staged_df
