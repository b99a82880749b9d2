"""Pack documents into training sequences using best-two-fit (Friesen and Langston, 1991).

Chunks of equal length are interchangeable, so the packing plan for a whole corpus depends only on
its length histogram, which has at most `capacity` rows. Spark computes the histogram, assigns row
numbers within each length, and joins each chunk to the placement planned for its row number.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from starsift.llm.batches import (
    select_id_and_text,
    map_text_batches,
    lengths_to_offsets,
    lengths_to_parent_indices,
)
from starsift.llm.frames import pack_row_struct
from starsift.llm.tokenising import Vocabulary, ids_to_binary_array
from starsift.operators.ordering import running_totals
from starsift.sources.scratch import stage_to_parquet
from starsift.sources.tables import create_local_df

MAX_SEQUENCE_LENGTH = 1024

_PIECES_PER_BUCKET = 50_000
_MIN_BUCKET_BITS = 8


def tokenize_and_split(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize documents into chunks of at most `capacity` tokens, with any partial chunk first.

    Returns `doc_id`, `piece`, `start`, `length` and `ids` (little-endian unsigned 32-bit integers).
    A null or empty text yields one chunk containing the end token. Duplicate rows yield duplicate
    chunks.
    """

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        token_ids, offsets = vocabulary.encode(batch["text"])
        doc_lengths = np.diff(offsets)
        chunk_counts = -(-doc_lengths // capacity)
        doc_indices = lengths_to_parent_indices(chunk_counts)
        chunk_indices = (
            np.arange(len(doc_indices)) - lengths_to_offsets(chunk_counts)[doc_indices]
        )
        end = (
            doc_lengths[doc_indices]
            - (chunk_counts[doc_indices] - 1 - chunk_indices) * capacity
        )
        start = np.maximum(end - capacity, 0)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": start,
                "length": end - start,
                "ids": ids_to_binary_array(token_ids, lengths_to_offsets(end - start)),
            }
        )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_text_batches(select_id_and_text(documents), chunk_batch, schema)


def _fill_greedily(length_counts: np.ndarray, capacity: int) -> list[int]:
    """Repeatedly take the longest chunk that fits, decrementing `length_counts` in place."""
    selected_lengths = []
    while len(candidates := np.flatnonzero(length_counts[: capacity + 1])):
        length = int(candidates[-1])
        copies = min(int(length_counts[length]), capacity // length)
        selected_lengths += [length] * copies
        length_counts[length] -= copies
        capacity -= length * copies
    return selected_lengths


def _find_best_fit_pair(
    length_counts: np.ndarray, gap: int, min_length: int
) -> list[int]:
    """Return the two available lengths that best fill `gap`, or []. Ties go to the most even pair."""
    lengths = min_length + np.flatnonzero(length_counts[min_length : gap + 1])
    smaller_idx = np.flatnonzero(2 * lengths <= gap)[::-1]
    larger_idx = np.searchsorted(lengths, gap - lengths[smaller_idx], "right") - 1
    pairs = lengths[np.column_stack([larger_idx, smaller_idx])]
    pairs = pairs[
        (larger_idx > smaller_idx) | (length_counts[lengths[smaller_idx]] > 1)
    ]
    return pairs[pairs.sum(axis=1).argmax()].tolist() if len(pairs) else []


def best_two_fit(
    histogram: Mapping[int, int], capacity: int, min_swap_length: int
) -> Iterator[tuple[list[int], int]]:
    """Yield each packing pattern as its chunk lengths and the number of sequences that use it.

    A sequence is filled greedily. If it contains several chunks, the smallest is replaced by the
    best-fitting pair of unpacked chunks of at least `min_swap_length` tokens each, provided this
    leaves less unused space. The pattern repeats while enough chunks remain.
    """
    length_counts = np.zeros(capacity + 1, np.int64)
    length_counts[list(histogram)] = list(histogram.values())
    while length_counts.any():
        remaining = length_counts.copy()
        lengths = _fill_greedily(remaining, capacity)
        required = Counter(lengths)
        *others, smallest = lengths
        pair = (
            _find_best_fit_pair(remaining, capacity - sum(others), min_swap_length)
            if others
            else []
        )
        if sum(pair) > smallest:
            lengths = others + pair
            required.update(pair)
        used = Counter(lengths)
        repeats = 1 + min(
            int(length_counts[length] - required[length]) // used[length]
            for length in used
        )
        length_counts[list(used)] -= repeats * np.array(list(used.values()))
        yield lengths, repeats


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[list[int], int]]:
    """Build two best-two-fit plans and return the one with fewer sequences.

    One swaps in chunks of any length. The other follows the published algorithm and swaps in only
    chunks longer than a sixth of the capacity, reserving smaller ones for later gaps.
    """
    plans = (
        list(best_two_fit(histogram, capacity, min_length))
        for min_length in (1, capacity // 6 + 1)
    )
    return min(plans, key=lambda plan: sum(repeats for _, repeats in plan))


def _iter_placements(plan: list[tuple[list[int], int]]) -> Iterator[tuple]:
    """Yield rows mapping ranges of row numbers within each length to sequences and offsets."""
    placed_counts, first_sequence_id = Counter(), 0
    for lengths, repeats in plan:
        offset = 0
        for length, copies in Counter(lengths).items():
            yield length, placed_counts[
                length
            ], copies * repeats, copies, first_sequence_id, offset
            placed_counts[length] += copies * repeats
            offset += copies * length
        first_sequence_id += repeats


def pack(chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign a `sequence_id` and an `offset` within it to rows with `doc_id`, `piece` and `length`.

    Both start at 0, leave no gaps and overwrite existing columns of the same name; other columns
    are preserved. Duplicate rows are placed separately. Raises `ValueError` if a length is null or
    outside the range 1 to `capacity`.
    """
    staged_df = stage_to_parquet(
        chunks.select(
            pack_row_struct(chunks, "sequence_id", "offset"),
            col("length").cast("long"),
            xxhash64("doc_id", "piece").alias("draw"),
        )
    )
    is_invalid = ~col("length").between(1, capacity)
    histogram = dict(
        staged_df.groupBy(when(~is_invalid, col("length"))).count().collect()
    )
    if None in histogram:
        raise ValueError(f"{histogram[None]} pieces do not have 1 to {capacity} tokens")
    placements_df = create_local_df(
        chunks.sparkSession,
        _iter_placements(plan_sequences(histogram, capacity)),
        "length long, skipped long, taken long, copies long, first_sequence long, base long",
    )
    # Lengths can be heavily skewed, so number the rows in buckets sized for the most common length.
    n_buckets = max(histogram.values(), default=0) // _PIECES_PER_BUCKET
    bucket = shiftright("draw", 64 - max(n_buckets.bit_length(), _MIN_BUCKET_BITS))
    numbered_df = running_totals(
        staged_df.withColumn("one", lit(1)),
        ["length"],
        "draw",
        bucket,
        {"number": "one"},
    )
    return (
        numbered_df.join(broadcast(placements_df), "length")
        .withColumn("nth", col("number") - 1 - col("skipped"))
        .filter("nth >= 0 AND nth < taken")
        .selectExpr(
            "row.*",
            "first_sequence + nth DIV copies AS sequence_id",
            "base + nth % copies * length AS offset",
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its token `ids` and its chunks' `doc_ids` and `offsets`."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
