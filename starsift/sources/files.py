"""Hadoop FileSystem helpers for small files, such as reports and model metadata."""

import json
from typing import Any

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return the path if it exists, or raise FileNotFoundError mentioning `description`."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Cannot find {description} at {path}")
    return path


def list_names(spark: SparkSession, directory: str, pattern: str = "*") -> list[str]:
    """Return the sorted entry names matching a glob, or an empty list for a missing directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    apache = spark._jvm.org.apache
    statuses = fs.listStatus(hadoop_path, apache.hadoop.fs.GlobFilter(pattern))
    if not statuses:
        return []
    # Fetch all paths as one string; fetching each name would take three Py4J calls per entry.
    joined_paths = apache.commons.lang3.ArrayUtils.toString(
        apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    )
    parent = statuses[0].getPath().getParent().toString().removesuffix("/")
    return sorted(f",{joined_paths[1:-1]}".split(f",{parent}/")[1:])


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a new file, creating parent directories. Fails if the file exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read an entire file as bytes."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a value as single-line JSON, so `spark.read.json` can also read it."""
    write_bytes(spark, path, json.dumps(value).encode() + b"\n")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON file."""
    return json.loads(read_bytes(spark, path))
