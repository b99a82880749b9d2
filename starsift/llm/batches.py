"""Helpers for processing text on Python workers in Arrow batches of bounded byte size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from starsift.workers import ship_package

BATCH_BYTES = 8_000_000
SLICE_BYTES = 2 * 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def text_or_empty(column: Column | str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    column = col(column) if isinstance(column, str) else column
    return coalesce(column.cast("string"), lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `BATCH_BYTES`, unless the session already sets a limit.

    Each running task holds several off-heap copies of a batch.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Allocators otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Ship this package to the workers and apply `func` to each partition's Arrow batches."""
    ship_package(df.sparkSession)
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
    text_col: str = "text",
) -> DataFrame:
    """Apply `func` to batches of a few megabytes of text. `text_col` must not contain nulls."""
    return map_partitions(
        df, lambda batches: map(func, slice_batches(batches, text_col)), schema
    )


def chunk_ranges(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield (start, stop) item ranges spanning at most `max_size`, or a single oversized item."""
    start = 0
    while start < len(offsets) - 1:
        stop = (
            int(np.searchsorted(offsets, int(offsets[start]) + max_size, "right")) - 1
        )
        yield start, (start := max(start + 1, stop))


def slice_batches(
    batches: Batches, text_col: str = "text", max_bytes: int = SLICE_BYTES
) -> Batches:
    """Yield non-empty slices with at most `max_bytes` in `text_col`, or a single oversized row."""
    for batch in batches:
        if batch.num_rows:
            for start, stop in chunk_ranges(
                get_text_buffers(batch[text_col])[1], max_bytes
            ):
                yield batch.slice(start, stop - start)
                release_memory()


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the array's data buffer and the value offsets into that view."""
    _, offsets_buffer, data = texts.buffers()
    dtype = (
        np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(offsets_buffer, dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def array_from_buffers(
    data: np.ndarray | bytes, offsets: np.ndarray, data_type: pa.DataType | None = None
) -> pa.Array:
    """Build an Arrow array from a data buffer and byte offsets. `data_type` defaults to binary."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type or pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to the parent list index of each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words in order, plus per-text counts."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    counts = words.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return words.flatten().dictionary_encode(), counts
