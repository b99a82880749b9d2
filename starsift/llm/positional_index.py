"""A positional inverted index of a corpus, stored as Parquet, with phrase and proximity search.

The index is partitioned by document. Each task groups its texts into segments of a few megabytes,
assigns consecutive word positions within each segment, and stores one posting list per term.
Building requires no shuffle, and posting lists are bounded by the segment size even for very
common terms. The table has two row types:

    postings    `segment`, `term`, `size` (occurrences) and `gaps` (delta-encoded positions)
    documents   `segment`, `doc_id`, `size` (words) and `first` position; `term` is null
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    lit,
    regexp_extract_all,
    sequence,
    struct,
    translate,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starsift.functions.draws import random_int
from starsift.llm.batches import (
    Batches,
    array_from_buffers,
    select_id_and_text,
    map_partitions,
    lengths_to_offsets,
    get_text_buffers,
    slice_batches,
    split_words,
    text_or_empty,
)
from starsift.operators.joins import LookupTable
from starsift.sources import outputs
from starsift.sources.scratch import stage_to_parquet
from starsift.workers import ship_package

SEGMENT_BYTES = 8 * 2**20
PHRASES_PER_TASK = 1_000_000

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The same rule for UTF-8 bytes: lowercase ASCII letters and map ASCII non-word bytes to spaces.
_WORD_BYTES = bytes(
    b if b > 0x7F or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()
_GAP_DTYPE = np.dtype("<u4")

_INDEX_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.string(),
        "size": pa.int64(),
        "gaps": pa.binary(),
        "doc_id": pa.int64(),
        "first": pa.int64(),
    }
)
_MATCH_SCHEMA = pa.schema(
    {
        "query_id": pa.string(),
        "segment": pa.int64(),
        "first": pa.int64(),
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "n_matches": pa.int64(),
    }
)


def tokenize_for_index(text: Column | str) -> Column:
    """Lowercase ASCII letters and extract terms: runs of digits, a to z and non-ASCII characters."""
    lowercased = translate(
        text_or_empty(text), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )
    return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)


def _index_segment(segment_id: int, batch: pa.RecordBatch) -> Batches:
    def build_batch(**columns) -> pa.RecordBatch:
        n_rows = len(columns["size"])
        columns["segment"] = np.full(n_rows, segment_id)
        return pa.record_batch(
            [columns.get(f.name, pa.nulls(n_rows, f.type)) for f in _INDEX_SCHEMA],
            _INDEX_SCHEMA,
        )

    data, offsets = get_text_buffers(batch["text"])
    normalised = array_from_buffers(
        data.tobytes().translate(_WORD_BYTES), offsets, pa.string()
    )
    words, word_counts = split_words(normalised)
    yield build_batch(
        doc_id=batch["doc_id"],
        size=word_counts,
        first=lengths_to_offsets(word_counts)[:-1],
    )

    term_ids = words.indices.to_numpy().astype(np.int64)
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype(_GAP_DTYPE)
    term_counts = np.bincount(term_ids)
    term_offsets = lengths_to_offsets(term_counts)
    gaps = np.diff(positions, prepend=_GAP_DTYPE.type(0))
    gaps[term_offsets[:-1]] = positions[term_offsets[:-1]]
    posting_lists = array_from_buffers(gaps, term_offsets * _GAP_DTYPE.itemsize)
    yield build_batch(term=words.dictionary, size=term_counts, gaps=posting_lists)


def find_phrase(
    posting_lists: Sequence[np.ndarray], slop: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and stops of phrase matches, given the sorted positions of each word.

    The words must appear in order, with at most `slop` intervening words in total. Candidate starts
    come from the shortest posting list and are filtered against the others, shifted by their phrase
    offsets, from rarest to most common. Each remaining candidate is then matched word by word to
    find its earliest stop.
    """

    def seek(positions: np.ndarray, targets: np.ndarray) -> np.ndarray:
        return positions.take(positions.searchsorted(targets), mode="clip")

    rarest_offset, *other_offsets = sorted(
        range(len(posting_lists)), key=lambda offset: len(posting_lists[offset])
    )
    starts = np.unique(
        posting_lists[rarest_offset][:, None] - rarest_offset - np.arange(slop + 1)
    )
    for offset in other_offsets:
        displacement = seek(posting_lists[offset], starts + offset) - starts - offset
        starts = starts[(displacement >= 0) & (displacement <= slop)]
        if not len(starts):
            return starts, starts
    starts = stops = starts[seek(posting_lists[0], starts) == starts]
    for positions in posting_lists:
        next_positions = seek(positions, stops)
        starts = starts[next_positions >= stops]
        stops = next_positions[next_positions >= stops] + 1
    within_slop = stops - starts <= len(posting_lists) + slop
    return starts[within_slop], stops[within_slop]


def _search_segment(index: pa.Table, phrases: pa.Table, slop: int) -> pa.Table:
    if not phrases.num_rows:
        return _MATCH_SCHEMA.empty_table()
    postings = index.filter(index["term"].is_valid())
    gaps_by_term = dict(
        zip(postings["term"].to_pylist(), postings["gaps"].to_pylist(), strict=True)
    )
    documents = index.filter(index["term"].is_null()).sort_by(
        [("first", "ascending"), ("size", "ascending")]
    )
    doc_starts = documents["first"].to_numpy()

    @cache
    def decode_positions(term: str) -> np.ndarray:
        return np.cumsum(np.frombuffer(gaps_by_term[term], _GAP_DTYPE), dtype=np.int64)

    def merge_matches(
        query_id: str, matches: list[tuple[np.ndarray, np.ndarray]]
    ) -> pa.Table:
        starts, stops = map(np.concatenate, zip(*matches, strict=True))
        in_same_doc = doc_starts.searchsorted(
            starts, "right"
        ) == doc_starts.searchsorted(stops - 1, "right")
        starts = np.sort(starts[in_same_doc])
        stops = np.sort(stops[in_same_doc])
        span_start_idx = np.flatnonzero(starts >= np.append(0, stops)[:-1])
        match_counts = np.diff(span_start_idx, append=len(starts))
        matched_docs = documents.take(
            doc_starts.searchsorted(starts[span_start_idx], "right") - 1
        )
        base_offsets = matched_docs["first"].to_numpy()
        columns = [
            [query_id] * len(span_start_idx),
            matched_docs["segment"],
            base_offsets,
            matched_docs["doc_id"],
        ]
        bounds = [
            starts[span_start_idx] - base_offsets,
            stops[span_start_idx + match_counts - 1] - base_offsets,
        ]
        return pa.table([*columns, *bounds, match_counts], _MATCH_SCHEMA)

    matches_by_query = {}
    for batch in phrases.to_batches(max_chunksize=10_000):
        for phrase in batch.to_pylist():
            if all(word in gaps_by_term for word in phrase["words"]):
                match = find_phrase(
                    [decode_positions(word) for word in phrase["words"]], slop
                )
                if len(match[0]):
                    matches_by_query.setdefault(phrase["query_id"], []).append(match)
    span_tables = [merge_matches(*item) for item in matches_by_query.items()]
    return pa.concat_tables(
        [_MATCH_SCHEMA.empty_table(), *span_tables]
    ).combine_chunks()


@dataclass(frozen=True)
class PositionalIndex:
    """A materialized index that can be reused across searches."""

    rows: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        output_path: str | None = None,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> "PositionalIndex":
        """Index every word of every document, writing to `output_path` or by default to scratch space.

        A null text has no words. Duplicate rows are indexed as separate documents.
        """

        def index_partition(batches: Batches) -> Batches:
            base_segment_id = TaskContext.get().partitionId() << 32
            for i, batch in enumerate(slice_batches(batches, max_bytes=segment_bytes)):
                yield from _index_segment(base_segment_id + i, batch)

        index_df = map_partitions(
            select_id_and_text(documents),
            index_partition,
            from_arrow_schema(_INDEX_SCHEMA),
        )
        if output_path is None:
            return cls(stage_to_parquet(index_df))
        with outputs.publish(documents.sparkSession, output_path) as version:
            return cls(outputs.write_and_reload(index_df, f"{version}/index"))

    @classmethod
    def load(cls, spark: SparkSession, output_path: str) -> "PositionalIndex":
        """Load the latest index version that `build` published under `output_path`."""
        return cls(
            spark.read.parquet(
                f"{outputs.require_latest_version(spark, output_path, 'an index')}/index"
            )
        )

    @property
    def documents(self) -> DataFrame:
        """Each document's `doc_id` and `n_words`. (`segment`, `first`) is unique among those with words."""
        documents_df = self.rows.where("term IS NULL")
        return documents_df.selectExpr("segment", "first", "doc_id", "size AS n_words")

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of the phrases, each given as a `query_id` and a list of `words`.

        With `slop` 0 a phrase must match exactly; otherwise up to `slop` intervening words are
        allowed. A query may have multiple phrases. Its overlapping matches in a document are merged
        into one word span `[start, stop)` and counted in `n_matches`. A phrase that is empty or
        contains a null word matches nothing.

        Each phrase is routed only to the segments containing its rarest term, and only the posting
        lists of queried terms are shuffled. A task processes one segment and one bounded block of
        queries at a time, so neither side has to be small.
        """
        ship_package(phrases.sparkSession)
        phrases = stage_to_parquet(
            phrases.select(col("query_id").cast("string"), "words").distinct()
        )
        phrase_terms_df = phrases.withColumn("term", explode(array_distinct("words")))
        postings_df = LookupTable(phrase_terms_df.select("term").distinct()).join(
            self.rows, ["term"], ["segment"]
        )
        term_segments_df = stage_to_parquet(
            postings_df.select("term", "segment", "size")
        )
        frequencies = LookupTable(
            term_segments_df.groupBy("term").agg(F.sum("size").alias("frequency"))
        )
        # Nulls sort first, so a phrase with a term missing from the corpus is not routed to any segment.
        rarest_terms_df = (
            frequencies.join(phrase_terms_df, ["term"], ["words"], "left")
            .groupBy("query_id", "words")
            .agg(F.min(struct("frequency", "term"))["term"].alias("term"))
        )
        routed_df = LookupTable(rarest_terms_df).join(
            term_segments_df, ["term"], ["segment"]
        )
        n_blocks = 1 + phrases.count() // PHRASES_PER_TASK
        all_block_ids = explode(sequence(lit(0).cast("long"), lit(n_blocks - 1)))
        salted_df = routed_df.withColumn(
            "block", random_int(n_blocks, "query_id")
        ).drop("term", "size")
        return (
            postings_df.unionByName(self.rows.where("term IS NULL").drop("gaps"), True)
            .withColumn("block", all_block_ids)
            .groupBy("segment", "block")
            .cogroup(salted_df.groupBy("segment", "block"))
            .applyInArrow(
                lambda index, segment_phrases: _search_segment(
                    index, segment_phrases, slop
                ),
                from_arrow_schema(_MATCH_SCHEMA),
            )
        )
