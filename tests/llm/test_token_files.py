import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from starsift.llm import jobs
from starsift.llm.token_files import (
    TokenFileReader,
    pack_bits,
    read_token_files,
    unpack_bits,
    write_token_files,
)
from starsift.llm.tokenising import load_vocabulary
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, as_bytes, documents, prose, token_ids
from tests.support import assert_same_rows, read_table_rows


@pytest.fixture
def vocabulary(spark):
    return load_vocabulary(spark, jobs.STORAGE_TOKENIZER, 2)


def reference_token_layout(rows) -> list[tuple]:
    offset, result = 0, []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        ids = token_ids(jobs.STORAGE_TOKENIZER, text)
        result.append((doc_id, offset, len(ids), as_bytes(ids)))
        offset += len(ids)
    return result


@pytest.mark.parametrize("bits", range(1, 33))
def test_ids_are_packed_contiguously_at_any_bit_width(bits):
    ids = [
        0,
        2**bits - 1,
        *np.random.default_rng(bits).integers(2**bits, size=19).tolist(),
    ]
    packed = pack_bits(np.array(ids, np.uint32), bits)
    assert packed == sum(
        token_id << bits * i for i, token_id in enumerate(ids)
    ).to_bytes(3 * bits, "little")
    assert unpack_bits(packed, bits).tolist() == [*ids, 0, 0, 0]


def test_pack_bits_rejects_id_exceeding_bit_width():
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(np.array([8]), 3)


def test_edge_case_documents_round_trip_in_order_across_files(
    spark, vocabulary, output
):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    try:
        docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
        assert (
            write_token_files(
                docs_df, vocabulary, output, file_ids=20, block_ids=24
            ).count()
            > 2
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert_same_rows(
        read_token_files(spark, output), reference_token_layout(EDGE_CASE_DOCUMENTS)
    )
    write_token_files(documents(spark, []), vocabulary, output)
    assert read_token_files(spark, output).isEmpty()


def test_range_reads_only_access_overlapping_blocks(spark, vocabulary, output):
    write_token_files(
        documents(spark, [(1, prose(1, 200))]), vocabulary, output, block_ids=64
    )
    ids = token_ids(jobs.STORAGE_TOKENIZER, prose(1, 200))
    content = bytearray(next(Path(output).rglob("*.tok")).read_bytes())
    # Deliberately corrupt the first block.
    content[20] ^= 1
    reader = TokenFileReader(pa.BufferReader(content))
    assert reader.bits == 16 and reader.doc_starts.tolist() == [0, len(ids)]
    for start, stop in [(64, 64), (64, 128), (100, 101), (127, 300), (70, len(ids))]:
        assert reader.ids(start, stop).tolist() == ids[start:stop]
    with pytest.raises(ValueError, match="damaged"):
        reader.ids(63, 65)
    with pytest.raises(IndexError):
        reader.ids(70, len(ids) + 1)


def test_documents_table_round_trips(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    expected = [(*row, zlib.crc32(ids)) for *row, ids in reference_token_layout(rows)]
    assert_same_rows(jobs.store_token_ids(spark, data_dir), expected)
