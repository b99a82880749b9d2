"""Utilities for distributing this package to a Spark session's Python workers."""

import gc
import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable
from pathlib import Path

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from starsift.sources import files
from starsift.sources.scratch import is_local, get_scratch_dir

_contexts_with_package = weakref.WeakSet()
_lock = threading.Lock()


def _add_sources(archive: zipfile.ZipFile, directory: Traversable, prefix: str) -> None:
    for entry in directory.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())


def _get_package_staging_dir(spark: SparkSession) -> str:
    """Return a staging directory for `addFile`, which may refetch until the application ends."""
    if is_local(spark):
        return Path(SparkFiles.getRootDirectory(), "shipped").as_uri()
    return get_scratch_dir(spark)


def ship_package(spark: SparkSession) -> None:
    """Ship the package once per SparkContext so executors do not need it installed."""
    with _lock:
        if spark.sparkContext in _contexts_with_package:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            _add_sources(archive, resources.files(__package__), __package__)
        path = f"{_get_package_staging_dir(spark)}/{__package__}-workers.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _contexts_with_package.add(spark.sparkContext)


@cache
def speed_up_short_tasks() -> None:
    """Exclude a worker's loaded modules from the garbage collection that runs after every task.

    Scanning them takes about 30 ms, which is longer than a training pass over one block.
    """
    gc.freeze()


def arrow_udf(return_type: DataType | str) -> Callable:
    """Ship this package to the executors and return Spark's `arrow_udf` decorator."""
    ship_package(SparkSession.active())
    return F.arrow_udf(return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Ship this package to the executors and apply `func` to each non-empty Arrow batch."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (func(batch) for batch in batches if batch.num_rows)

    ship_package(df.sparkSession)
    return df.mapInArrow(map_partition, schema)
