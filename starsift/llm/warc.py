"""Read and write web archives in the IIPC Zstandard format for WARC 1.1 (`.warc.zst`).

Each file starts with a skippable frame containing a compression dictionary trained on the file's
first records. Each record is compressed as a separate frame, which allows random access by offset
while the dictionary captures common markup and headers. Duplicate payloads are stored once.
"""

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, sha2, unhex, when
from pyspark.sql.pandas.types import from_arrow_schema

from starsift.llm.batches import (
    SLICE_BYTES,
    Batches,
    map_partitions,
    slice_batches,
    text_or_empty,
)
from starsift.llm.task_files import (
    OutputFile,
    new_file,
    repartition_by_file,
    open_file,
    resolve_executor_uri,
)
from starsift.operators.joins import LookupTable
from starsift.sources import outputs

MIN_REVISIT_BYTES = 1000
FILE_BYTES = 128 * 2**20
SAMPLE_BYTES = 4 * 2**20
DICTIONARY_BYTES = 110 * 2**10

_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_FRAME_HEADER = struct.Struct("<II")
_SAMPLE_PER_DICTIONARY_BYTE = 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "response_id": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def _encode_target_uri(url: str | None) -> str:
    return _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url or "about:blank")


def _record_id(page: dict, content_hash: bytes, date: str) -> str:
    name = f"{page['page_id']} {_encode_target_uri(page['url'])} {content_hash.hex()} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _serialize_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n%b" % (len(payload), b"" if original else payload)
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, page["content"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, page["content"], date),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_text.encode(), block)


def _train_zstd_dictionary(
    records: list[bytes], level: int
) -> zstandard.ZstdCompressionDict | None:
    """Train a compression dictionary on `records`, or return None if the sample is too small."""
    dictionary_size = min(
        DICTIONARY_BYTES, sum(map(len, records)) // _SAMPLE_PER_DICTIONARY_BYTE
    )
    try:
        return zstandard.train_dictionary(
            dictionary_size, records, k=256, d=8, level=level
        )
    except zstandard.ZstdError:
        return None


def _write_file(
    file: OutputFile,
    records: Iterator[tuple],
    file_bytes: int,
    sample_bytes: int,
    level: int,
) -> pa.RecordBatch:
    """Write one archive from (page id, record) pairs and return its index entries."""
    sample, buffered_bytes = [], 0
    while buffered_bytes < sample_bytes and (entry := next(records, None)):
        sample.append(entry)
        buffered_bytes += len(entry[1])
    dictionary = _train_zstd_dictionary([record for _, record in sample], level)
    if dictionary:
        dictionary_compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        compressed_dictionary = dictionary_compressor.compress(dictionary.as_bytes())
        file.write(
            _FRAME_HEADER.pack(_DICTIONARY_FRAME_MAGIC, len(compressed_dictionary))
            + compressed_dictionary
        )
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    page_ids, offsets, lengths = [], [], []
    for page_id, record in chain(sample, records):
        page_ids.append(page_id)
        offsets.append(file.size)
        file.write(compressor.compress(record))
        lengths.append(file.size - offsets[-1])
        if file.size >= file_bytes and len(page_ids) >= len(sample):
            break
    return pa.record_batch(
        [page_ids, [file.name] * len(page_ids), offsets, lengths], _INDEX_SCHEMA
    )


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add an `original` column with the page each revisit refers to, or null for a response."""
    hashed_df = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    page_key = F.struct("page_id", "url")
    duplicate_hashes = (
        hashed_df.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max(page_key).alias("original"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    joined_df = LookupTable(duplicate_hashes).join(
        hashed_df, ["content"], ["page_id"], "left"
    )
    return joined_df.withColumn(
        "original", when(col("original") != page_key, col("original"))
    )


def write_archives(
    pages: DataFrame,
    output_path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
    sample_bytes: int = SAMPLE_BYTES,
    level: int = 3,
) -> DataFrame:
    """Publish one WARC record per (`page_id`, `url`, `html`) row and return the stored index.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the largest `page_id` gets
    the response record and the others get revisit records. Each task rolls over to a new file
    after `file_bytes`. A file's dictionary is trained on its first `sample_bytes` of records, and
    is omitted if there are too few. The index lists each record's `file`, `offset` and `length`.

    Null HTML becomes an empty payload, a missing URL becomes `about:blank`, and spaces and control
    characters in URLs are percent-encoded. Null ids are preserved and sort first. Duplicate rows
    produce identical records, and empty input produces no archive files.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with outputs.publish(spark, output_path) as version_path:
        folder_uri = resolve_executor_uri(spark, f"{version_path}/archives")

        def write_partition(batches: Batches) -> Batches:
            records = (
                (page["page_id"], _serialize_record(page, date))
                for batch in slice_batches(batches, "payload")
                for page in batch.to_pylist()
            )
            for file_index, first_record in enumerate(records):
                with new_file(folder_uri, file_index, ".warc.zst") as file:
                    remaining_records = chain([first_record], records)
                    index_entries = _write_file(
                        file, remaining_records, file_bytes, sample_bytes, level
                    )
                yield index_entries

        marked_pages = _mark_revisits(pages, min_revisit_bytes)
        index_df = map_partitions(
            marked_pages, write_partition, from_arrow_schema(_INDEX_SCHEMA)
        )
        return outputs.write_and_reload(index_df, f"{version_path}/index")


def _read_headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Skip the version or status line, then parse headers up to the next blank line."""
    stream.readline()
    lines = iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
    return dict(line.decode().split(": ", 1) for line in lines)


def read_records(uri: str, offset: int | None = None) -> Iterator[dict]:
    """Yield an archive's records, starting at the beginning or at an `offset` from the index.

    Raises ValueError if a response payload does not match its declared length and digest.
    """
    with open_file(uri) as file:
        magic, frame_size = _FRAME_HEADER.unpack(file.read(_FRAME_HEADER.size))
        dictionary, records_start = None, 0
        if magic == _DICTIONARY_FRAME_MAGIC:
            dictionary = zstandard.ZstdCompressionDict(
                zstandard.decompress(file.read(frame_size))
            )
            records_start = file.tell()
        file.seek(offset or records_start)
        frame_reader = zstandard.ZstdDecompressor(dictionary).stream_reader(
            file, read_across_frames=True
        )
        stream = io.BufferedReader(frame_reader)
        while headers := _read_headers(stream):
            block = io.BytesIO(stream.read(int(headers["Content-Length"])))
            stream.read(len(b"\r\n\r\n"))
            length = int(_read_headers(block)["Content-Length"])
            digest = base64.b32decode(
                headers["WARC-Payload-Digest"].removeprefix("sha1:")
            )
            payload = None if headers["WARC-Type"] == "revisit" else block.read()
            if payload is not None:
                if (len(payload), hashlib.sha1(payload).digest()) != (length, digest):
                    raise ValueError(
                        f"The record {headers['WARC-Record-ID']} of {uri} is damaged"
                    )
            page_id, refers_to = map(
                headers.get, ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
            )
            yield {
                "page_id": page_id and int(page_id),
                "url": headers["WARC-Target-URI"],
                "record_type": headers["WARC-Type"],
                "refers_to": refers_to and int(refers_to),
                "response_id": headers.get("WARC-Refers-To", headers["WARC-Record-ID"]),
                "payload_bytes": length,
                "payload_digest": digest.hex(),
                "payload": payload,
            }


def read_archives(spark: SparkSession, output_path: str) -> DataFrame:
    """Read all records from the latest published archives.

    A revisit record has a null `payload`, but carries the original's `payload_bytes` and
    `payload_digest` (SHA-1), with the original page id in `refers_to`. `response_id` identifies
    the record that contains the payload.
    """
    version_path = outputs.require_latest_version(spark, output_path, "web archives")
    folder_uri = resolve_executor_uri(spark, f"{version_path}/archives")

    def read_partition(batches: Batches) -> Batches:
        records, buffered_bytes = [], 0
        for file_name in chain.from_iterable(
            batch["file"].to_pylist() for batch in batches
        ):
            for record in read_records(f"{folder_uri}/{file_name}"):
                records.append(record)
                buffered_bytes += len(record["payload"] or b"") + 1024
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    file_names = spark.read.parquet(f"{version_path}/index").select("file").distinct()
    return map_partitions(
        repartition_by_file(file_names),
        read_partition,
        from_arrow_schema(_RECORD_SCHEMA),
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and `html` per record, resolving revisits to their response payloads."""
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'").drop("payload")
    referenced_payloads = (
        responses.join(revisits.select("response_id").distinct(), "response_id")
        .select("response_id", "payload")
        .dropDuplicates(["response_id"])
    )
    resolved_revisits = LookupTable(referenced_payloads).join(
        revisits, ["response_id"], ["page_id"]
    )
    return responses.unionByName(resolved_revisits).selectExpr(
        "page_id", "url", "string(payload) AS html"
    )
