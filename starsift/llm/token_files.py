"""Bit-packed token id files, using the minimum bit width for the vocabulary.

A file is laid out as follows, with all numbers little-endian:

    header   "TOKPACK1", bits per id (uint32), ids per block (uint32)
    blocks   the concatenated token ids of all documents, LSB first; the last block may be shorter
    footer   a single-row Arrow stream: the byte offset and CRC-32 of each block, and the id and
             starting token offset of each document
    trailer  the byte offset of the footer (uint64)

A Parquet `manifest` lists each file with its global starting token offset.
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.llm.batches import (
    Batches,
    select_id_and_text,
    map_partitions,
    lengths_to_offsets,
    chunk_ranges,
    slice_batches,
)
from starsift.llm.frames import with_prefix_sums
from starsift.llm.task_files import (
    OutputFile,
    new_file,
    repartition_by_file,
    open_file,
    resolve_executor_uri,
)
from starsift.llm.tokenising import TOKEN_ID_DTYPE, Vocabulary, ids_to_binary_array
from starsift.sources import outputs
from starsift.sources.scratch import stage_to_parquet

IDS_PER_BLOCK = 2**16
IDS_PER_FILE = 2**26

_MAGIC = b"TOKPACK1"
_HEADER = struct.Struct("<8sII")
_TRAILER = struct.Struct("<Q")
_IDS_PER_BATCH = 2**21
# Eight ids of any bit width end on a byte boundary, so every eighth id has the same bit shift.
_LANES = 8


def _iter_lane_views(
    groups: np.ndarray, bit_width: int
) -> Iterator[tuple[np.ndarray, np.uint64]]:
    """Yield a 64-bit view starting at each lane's first byte, along with the lane's bit shift."""
    for lane in range(_LANES):
        byte_offset, shift = divmod(lane * bit_width, 8)
        yield groups[:, byte_offset : byte_offset + 8].view("<u8")[:, 0], np.uint64(
            shift
        )


def pack_bits(ids: np.ndarray, bit_width: int) -> bytes:
    """Bit-pack ids at a width of 1 to 32 bits, zero-padding to a multiple of eight ids."""
    if len(ids) and int(ids.max()) >> bit_width:
        raise ValueError(f"The id {ids.max()} does not fit {bit_width} bits")
    padded_ids = (
        np.pad(ids, (0, -len(ids) % _LANES)).astype(np.uint64).reshape(-1, _LANES)
    )
    groups = np.zeros((len(padded_ids), bit_width + 8), np.uint8)
    for lane, (view, shift) in enumerate(_iter_lane_views(groups, bit_width)):
        view |= padded_ids[:, lane] << shift
    return groups[:, :bit_width].tobytes()


def unpack_bits(packed: bytes, bit_width: int) -> np.ndarray:
    """Unpack ids written by `pack_bits`, including the padding."""
    groups = np.pad(
        np.frombuffer(packed, np.uint8).reshape(-1, bit_width), ((0, 0), (0, 8))
    )
    ids = np.empty((len(groups), _LANES), TOKEN_ID_DTYPE)
    for lane, (view, shift) in enumerate(_iter_lane_views(groups, bit_width)):
        ids[:, lane] = (view >> shift) & np.uint64(2**bit_width - 1)
    return ids.ravel()


class _TokenFileWriter:
    """Appends documents to a token file, buffering ids until a block is full."""

    def __init__(self, file: OutputFile, bit_width: int, block_ids: int):
        self._file = file
        self._bits = bit_width
        self._block_ids = block_ids
        file.write(_HEADER.pack(_MAGIC, bit_width, block_ids))
        self._pending = np.zeros(0, TOKEN_ID_DTYPE)
        self._block_offsets = [file.size]
        self._block_crcs = []
        self._doc_ids, self._sizes = [], []
        self.n_documents = self.n_tokens = 0

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        # Copy the ids, since a slice would keep the whole text batch in memory.
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._sizes.append(np.diff(offsets))
        self.n_documents += len(doc_ids)
        self.n_tokens += len(token_ids)
        self._pending = np.concatenate([self._pending, token_ids])
        while len(self._pending) >= self._block_ids:
            self._write_block()

    def finish(self) -> None:
        if len(self._pending):
            self._write_block()
        columns = {
            "block_offsets": pa.array(self._block_offsets, pa.int64()),
            "block_crcs": pa.array(self._block_crcs, pa.uint32()),
            "doc_ids": pa.concat_arrays(self._doc_ids),
            "doc_starts": pa.array(lengths_to_offsets(np.concatenate(self._sizes))),
        }
        footer = pa.table(
            {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in columns.items()
            }
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, footer.schema) as stream:
            stream.write(footer)
        self._file.write(sink.getvalue().to_pybytes() + _TRAILER.pack(self._file.size))

    def _write_block(self) -> None:
        token_ids, self._pending = np.split(self._pending, [self._block_ids])
        block = pack_bits(token_ids, self._bits)
        self._file.write(block)
        self._block_offsets.append(self._file.size)
        self._block_crcs.append(zlib.crc32(block))


class TokenFileReader:
    """Random-access token file reader. Document n spans tokens `doc_starts[n]:doc_starts[n + 1]`."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        magic, self.bits, self._block_ids = _HEADER.unpack(
            file.read_at(_HEADER.size, 0)
        )
        if magic != _MAGIC:
            raise ValueError("This is not a token file")
        footer_end = file.size() - _TRAILER.size
        (footer_start,) = _TRAILER.unpack(file.read_at(_TRAILER.size, footer_end))
        footer = pa.ipc.open_stream(
            file.read_at(footer_end - footer_start, footer_start)
        ).read_next_batch()
        self.doc_ids = footer["doc_ids"].values
        self.doc_starts, self._block_offsets, self._block_crcs = (
            footer[name].values.to_numpy()
            for name in ("doc_starts", "block_offsets", "block_crcs")
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in [start, stop), reading and verifying only the blocks needed."""
        if not 0 <= start <= stop <= self.doc_starts[-1]:
            raise IndexError(f"The file has no ids from {start} to {stop}")
        first_block, offset = divmod(start, self._block_ids)
        blocks = map(self._block, range(first_block, -(-stop // self._block_ids)))
        return np.concatenate([np.zeros(0, TOKEN_ID_DTYPE), *blocks])[
            offset : offset + stop - start
        ]

    def _block(self, block_index: int) -> np.ndarray:
        start, end = self._block_offsets[block_index : block_index + 2]
        block = self._file.read_at(end - start, start)
        if zlib.crc32(block) != self._block_crcs[block_index]:
            raise ValueError(f"Block {block_index} of a token file is damaged")
        return unpack_bits(block, self.bits)


def write_token_files(
    documents: DataFrame,
    vocabulary: Vocabulary,
    output_path: str,
    file_ids: int = IDS_PER_FILE,
    block_ids: int = IDS_PER_BLOCK,
) -> DataFrame:
    """Tokenize documents in ascending `doc_id` order, publish the files and return the manifest.

    Text is shuffled once, to range-partition by `doc_id`. Each task rolls over to a new file after
    the batch that reaches `file_ids` tokens, so documents never span files. Null or empty text is
    encoded as just the end-of-document token. Null ids sort first, and rows with the same id are
    all kept and ordered by text. Empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    bit_width = vocabulary.bits
    partitioned_df = select_id_and_text(documents).repartitionByRange("doc_id")
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text")
    with outputs.publish(spark, output_path) as version_path:
        folder_uri = resolve_executor_uri(spark, f"{version_path}/tokens")

        def write_partition(batches: Batches) -> Batches:
            remaining_batches = slice_batches(batches)
            for file_index, first_batch in enumerate(remaining_batches):
                with new_file(folder_uri, file_index, ".tok") as file:
                    writer = _TokenFileWriter(file, bit_width, block_ids)
                    for batch in chain([first_batch], remaining_batches):
                        writer.add(batch["doc_id"], *vocabulary.encode(batch["text"]))
                        if writer.n_tokens >= file_ids:
                            break
                    writer.finish()
                entry = {
                    "part": TaskContext.get().partitionId(),
                    "number": file_index,
                    "file": file.name,
                    "n_documents": writer.n_documents,
                    "n_tokens": writer.n_tokens,
                }
                yield pa.RecordBatch.from_pylist([entry])

        schema = "part long, number long, file string, n_documents long, n_tokens long"
        file_stats = stage_to_parquet(
            map_partitions(sorted_df, write_partition, schema)
        )
        manifest = with_prefix_sums(
            file_stats, ["part", "number"], {"start": col("n_tokens")}
        )
        return outputs.write_and_reload(
            manifest.drop("part", "number"), f"{version_path}/manifest"
        )


def read_token_files(spark: SparkSession, output_path: str) -> DataFrame:
    """Read each stored document as `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers. A corrupt block raises an error.
    """
    version_path = outputs.require_latest_version(spark, output_path, "token files")
    folder_uri = resolve_executor_uri(spark, f"{version_path}/tokens")

    def read_partition(batches: Batches) -> Batches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{folder_uri}/{entry['file']}") as source:
                reader = TokenFileReader(source)
                for start_doc, stop_doc in chunk_ranges(
                    reader.doc_starts, _IDS_PER_BATCH
                ):
                    offsets = reader.doc_starts[start_doc : stop_doc + 1]
                    yield pa.record_batch(
                        {
                            "doc_id": reader.doc_ids[start_doc:stop_doc],
                            "start": entry["start"] + offsets[:-1],
                            "n_tokens": np.diff(offsets),
                            "ids": ids_to_binary_array(
                                reader.ids(offsets[0], offsets[-1]),
                                offsets - offsets[0],
                            ),
                        }
                    )

    manifest = repartition_by_file(spark.read.parquet(f"{version_path}/manifest"))
    return map_partitions(
        manifest, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )
