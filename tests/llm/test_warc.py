import hashlib
import io
import struct
from pathlib import Path

import zstandard

from starsift.llm import jobs, warc
from starsift.sources.tables import create_local_df
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import assert_same_rows, read_table_rows

SCHEMA = "page_id long, url string, html string"
URL = "https://example.org/é"


def test_only_duplicate_payloads_of_at_least_1000_bytes_become_revisits(
    spark, tmp_path, nothing_is_small
):
    # The second-to-last payload is crafted to look like a WARC record boundary.
    payloads = (
        ["é" * 500] * 3 + ["x" * 999] * 2 + [None, "", "\r\n\r\nWARC/1.1\r\n\x00"]
    )
    rows = [
        (page_id, URL, html)
        for page_id, html in enumerate([*payloads, prose(1, 50_000)])
    ]
    rows += [rows[0], rows[2], (None, URL, "é" * 500)]
    url_cases = {
        None: "about:blank",
        "http://a/\r\nWARC-Type: x": "http://a/%0D%0AWARC-Type:%20x",
    }
    pages_df = with_conflicting_columns(
        create_local_df(spark, rows + [(20, url, "a") for url in url_cases], SCHEMA)
    )
    output = str(tmp_path / "a folder")
    warc.write_archives(pages_df, output, file_bytes=600, sample_bytes=1)
    records_df = warc.read_archives(spark, output)
    revisits_df = records_df.filter("record_type = 'revisit' OR refers_to IS NOT NULL")
    digest = hashlib.sha1("é".encode() * 500).hexdigest()
    assert_same_rows(
        revisits_df.select(
            "page_id", "refers_to", "payload_bytes", "payload_digest", "payload"
        ),
        [(page_id, 2, 1000, digest, None) for page_id in (0, 0, 1, None)],
    )
    expected = [(page_id, url, html or "") for page_id, url, html in rows]
    expected += [(20, url, "a") for url in url_cases.values()]
    assert_same_rows(warc.restore_pages(records_df), expected)
    warc.write_archives(pages_df.limit(0), output)
    assert warc.read_archives(spark, output).isEmpty()


def test_each_record_is_a_zstd_frame_using_the_header_dictionary(
    spark, data_dir, output
):
    index = warc.write_archives(
        jobs.read_corpus_table(spark, data_dir, "pages"), output
    ).collect()
    (path,) = Path(output).rglob("*.warc.zst")
    stream = io.BytesIO(path.read_bytes())
    size_without_dictionary = 0
    magic, size = struct.unpack("<II", stream.read(8))
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(stream.read(size)))
    assert magic == 0x184D2A5D and dictionary.dict_id()
    html_by_id = {
        page["page_id"]: page["html"].encode()
        for page in read_table_rows(data_dir, "pages")
    }
    for entry in sorted(index, key=lambda entry: entry.offset):
        assert stream.tell() == entry.offset
        frame = stream.read(entry.length)
        assert zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id()
        record = zstandard.ZstdDecompressor(dictionary).decompress(frame)
        header, block = record.removesuffix(b"\r\n\r\n").split(b"\r\n\r\n", 1)
        assert header.startswith(b"WARC/1.1\r\n") and header.endswith(
            b"Length: %d" % len(block)
        )
        assert block.split(b"\r\n\r\n", 1)[1] == html_by_id[entry.page_id]
        size_without_dictionary += len(zstandard.compress(record))
    assert not stream.read() and stream.tell() < 0.85 * size_without_dictionary
    middle_entry = index[len(index) // 2]
    assert (
        next(warc.read_records(path.as_uri(), middle_entry.offset))["payload"]
        == html_by_id[middle_entry.page_id]
    )


def test_pages_table_round_trips(spark, data_dir):
    html_by_id = {
        page["page_id"]: page["html"].encode()
        for page in read_table_rows(data_dir, "pages")
    }
    expected = [
        (page_id, len(payload), hashlib.sha1(payload).hexdigest(), "response", None)
        for page_id, payload in html_by_id.items()
    ]
    assert_same_rows(jobs.archive_pages(spark, data_dir), expected)
