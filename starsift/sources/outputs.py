"""Atomic, versioned job outputs.

A job writes to a new version directory under its output path and adds a commit marker once the
write is complete. Readers ignore uncommitted directories, so a failed job leaves the previous
version current, and a job can read its previous output while writing the next. An overwritten
table is read from its `latest` version; an append-only log is the union of the versions returned
by `list_published_versions`. Nothing is ever deleted.
"""

import logging
import math
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import islice, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from starsift.sources import files
from starsift.sources.tables import create_local_df

logger = logging.getLogger(__name__)

MERGED_APPENDS = 32
SMALL_APPEND_BYTES = 64 * 2**20

_MARKER = "_PUBLISHED"
_MERGED_FROM = "_MERGED_FROM"
_VERSION_NAME = re.compile(r"version=(\d{8})-[0-9a-f]{8}")


def _version_names(spark: SparkSession, output: str) -> list[str]:
    return list(
        filter(_VERSION_NAME.fullmatch, files.list_names(spark, output, "version=*"))
    )


def version_number(version: str) -> int:
    """Parse the version number from a version directory's name."""
    return int(_VERSION_NAME.fullmatch(version.rpartition("/")[2])[1])


def _min_included_version(spark: SparkSession, version: str) -> int:
    """Return the earliest version number compacted into `version`, or its own number if none."""
    metadata_path = f"{version}/{_MERGED_FROM}"
    return (
        files.read_json(spark, metadata_path)
        if files.exists(spark, metadata_path)
        else version_number(version)
    )


def _iter_active_versions(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield published versions, newest first, skipping those superseded by compaction."""
    compacted_from = math.inf
    for name in reversed(_version_names(spark, output)):
        version = f"{output}/{name}"
        number = version_number(name)
        if number < compacted_from and files.exists(spark, f"{version}/{_MARKER}"):
            yield version
            if (min_included := _min_included_version(spark, version)) < number:
                compacted_from = min_included


@contextmanager
def publish(
    spark: SparkSession, output: str, number: int | None = None
) -> Iterator[str]:
    """Yield a new version path to write to, and publish it if the block exits without an error.

    Version numbers passed explicitly as `number` must be increasing.
    """
    if number is None:
        number = max(map(version_number, _version_names(spark, output)), default=0) + 1
    version = f"{output}/version={number:08d}-{uuid.uuid4().hex[:8]}"
    yield version
    files.write_bytes(spark, f"{version}/{_MARKER}", b"")


def latest(spark: SparkSession, output: str) -> str | None:
    """Return the path of the latest published version, or None if there is none."""
    return next(_iter_active_versions(spark, output), None)


def require_latest_version(spark: SparkSession, output: str, what: str) -> str:
    """Return the latest published version's path, or raise FileNotFoundError mentioning `what`."""
    version = latest(spark, output)
    if version is None:
        raise FileNotFoundError(
            f"Cannot find {what} at {output}: no job has finished there"
        )
    return version


def list_published_versions(spark: SparkSession, output: str) -> list[str]:
    """Return the paths of all active published versions, oldest first."""
    return list(_iter_active_versions(spark, output))[::-1]


def resolve_input_path(spark: SparkSession, path: str, part: str, what: str) -> str:
    """Return the path of `part` in the latest version, or `path` itself if it is unversioned."""
    if not _version_names(spark, path):
        return files.require_path(spark, path, what)
    return files.require_path(
        spark, f"{require_latest_version(spark, path, what)}/{part}", what
    )


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_report(spark: SparkSession, version: str, report: dict) -> None:
    """Log a job's metrics and write them to `report.json` in the version directory."""
    logger.info("%s: %s", version, report)
    files.write_json(spark, f"{version}/report.json", report)


def read_report(spark: SparkSession, output: str) -> dict:
    """Read the metrics report from a job's latest successful run."""
    version = require_latest_version(spark, output, "a report")
    return files.read_json(spark, f"{version}/report.json")


def _read_versions(
    spark: SparkSession, log: str, versions: list[str], schema: StructType | str
) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("basePath", log)
        .parquet(*versions)
        .drop("version")
    )


def read_log(spark: SparkSession, log: str, schema: StructType | str) -> DataFrame:
    """Read all rows in a log, or return an empty DataFrame if the log does not exist yet."""
    versions = list_published_versions(spark, log)
    if not versions:
        return create_local_df(spark, [], schema)
    return _read_versions(spark, log, versions, schema)


def filter_unlogged_rows(df: DataFrame, log: str, key: str) -> DataFrame:
    """Return the rows whose integer key is not in the log, using an anti join.

    The log scan is limited to the key range of `df`, so Parquet statistics can skip old entries.
    """
    spark = df.sparkSession
    if latest(spark, log) is None:
        return df
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    logged_keys = read_log(spark, log, df.select(key).schema)
    return df.join(
        logged_keys.filter(col(key).between(min_key, max_key)), key, "left_anti"
    )


def append(
    df: DataFrame, log: str, partition_by: Sequence[str] = (), number: int | None = None
) -> None:
    """Atomically append rows to a log.

    After `MERGED_APPENDS` consecutive small appends, the next append compacts them into its own
    version, so the number of directories a reader opens grows with the log's size, not its age.
    """
    spark = df.sparkSession
    recent_versions = islice(_iter_active_versions(spark, log), MERGED_APPENDS)
    small_versions = list(
        takewhile(
            lambda path: files.get_size_bytes(spark, path) < SMALL_APPEND_BYTES,
            recent_versions,
        )
    )
    with publish(spark, log, number) as version:
        should_compact = len(small_versions) == MERGED_APPENDS
        if should_compact:
            existing_df = _read_versions(spark, log, small_versions, df.schema)
            df = df.unionByName(existing_df.hint("rebalance", *partition_by))
        df.write.partitionBy(*partition_by).parquet(version)
        if should_compact:
            files.write_json(
                spark,
                f"{version}/{_MERGED_FROM}",
                _min_included_version(spark, small_versions[-1]),
            )
