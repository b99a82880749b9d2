"""Task-side I/O on a shared file system, for formats that Spark does not support.

A file is written to a temporary path, then renamed on completion to include its content hash. A
retried task therefore either rewrites an identical file or leaves the first attempt's file
untouched. The manifest that Spark commits alongside the files determines which ones are valid.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from starsift.sources.files import resolve_hadoop_path


def resolve_executor_uri(spark: SparkSession, path: str) -> str:
    """Resolve a Spark path to an absolute URI that pyarrow can open on any executor."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return re.sub(
        r"^s3[an]:",
        "s3:",
        file_system.makeQualified(hadoop_path).toUri().toASCIIString(),
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_file(path)


def repartition_by_file(manifest: DataFrame) -> DataFrame:
    """Range-partition a manifest with one row per `file` into as many partitions as it has rows."""
    return manifest.repartitionByRange(max(manifest.count(), 1), "file")


class OutputFile:
    """An output file that tracks its size and content hash. `name` is final after the last write."""

    def __init__(self, stream: pa.NativeFile, stem: str, suffix: str):
        self._stream = stream
        self._stem = stem
        self._suffix = suffix
        self._digest = xxhash.xxh3_64()
        self.size = 0

    @property
    def name(self) -> str:
        return f"{self._stem}-{self._digest.hexdigest()}{self._suffix}"

    def write(self, content: bytes) -> None:
        self._stream.write(content)
        self._digest.update(content)
        self.size += len(content)


@contextmanager
def new_file(folder_uri: str, number: int, suffix: str) -> Iterator[OutputFile]:
    """Open a numbered part file for the current task, and move it to its final path on success."""
    file_system, folder = FileSystem.from_uri(folder_uri)
    file_system.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    stem = f"part-{TaskContext.get().partitionId():06d}-{number:04d}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield (file := OutputFile(stream, stem, suffix))
    file_system.move(temp_path, f"{folder}/{file.name}")
