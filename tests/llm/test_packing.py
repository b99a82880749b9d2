import math
import zlib
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starsift.llm import jobs, packing
from starsift.llm.tokenising import load_vocabulary
from starsift.sources.tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    as_bytes,
    documents,
    token_ids,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_table_rows


def reference_packing(rows, capacity: int) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        ids = token_ids(jobs.PACKING_TOKENIZER, text)
        start = 0
        for piece_index, stop in enumerate(range(len(ids), 0, -capacity)[::-1]):
            pieces.append(
                (doc_id, piece_index, start, stop - start, as_bytes(ids[start:stop]))
            )
            start = stop
    return pieces


def sequence_sizes(packed_rows: list) -> list[int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    sizes = Counter()
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sizes[row.sequence_id]
        sizes[row.sequence_id] += row.length
    assert sorted(sizes) == list(range(len(sizes)))
    return list(sizes.values())


def test_replaces_smallest_piece_with_better_fitting_pair():
    # Greedy packing alone produces 5+4, 4+3+2 and 2.
    plan = packing.plan_sequences(Counter([5, 4, 4, 3, 2, 2]), 10)
    assert plan == [([5, 3, 2], 1), ([4, 4, 2], 1)]


@given(
    st.lists(st.integers(1, 20), max_size=25),
    st.integers(1, 5),
    st.sampled_from([1, 4]),
)
def test_best_two_fit_matches_naive_implementation(lengths, copies, min_length):
    remaining, expected = sorted(lengths * copies, reverse=True), []
    while remaining:
        sequence = []
        for length in list(remaining):
            if sum(sequence) + length <= 20:
                sequence.append(length)
                remaining.remove(length)
        free_space, candidates = 20 - sum(sequence[:-1]), [
            length for length in remaining if length >= min_length
        ]
        pairs = [
            pair
            for pair in combinations(candidates, 2)
            if sequence[-1] < sum(pair) <= free_space
        ]
        if len(sequence) > 1 and pairs:
            pair = max(pairs, key=lambda pair: (sum(pair), pair[1]))
            remaining = sorted(
                (Counter([*remaining, sequence.pop()]) - Counter(pair)).elements(),
                reverse=True,
            )
            sequence += pair
        expected.append(sequence)
    plan = packing.best_two_fit(Counter(lengths * copies), 20, min_length)
    assert [pattern for pattern, repeats in plan for _ in range(repeats)] == expected


def test_plan_size_is_bounded_for_a_trillion_pieces():
    histogram = {length: 10**9 + length**3 for length in range(1, 1025)}
    assert len(packing.plan_sequences(histogram, 1024)) < 4 * 1024


def test_packs_edge_case_documents_without_losing_tokens(spark):
    vocabulary = load_vocabulary(spark, jobs.PACKING_TOKENIZER, 2)
    pieces_df = packing.tokenize_and_split(
        documents(spark, EDGE_CASE_DOCUMENTS), vocabulary, 32
    )
    packed_df = packing.pack(with_conflicting_columns(pieces_df), 32)
    rows = packed_df.collect()
    assert_same_rows(
        (row[:5] for row in rows), reference_packing(EDGE_CASE_DOCUMENTS, 32)
    )
    assert max(sequence_sizes(rows)) == 32
    sequences = dict(
        packing.assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )
    assert packing.pack(
        packing.tokenize_and_split(documents(spark, []), vocabulary)
    ).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 1025])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 to 1024 tokens"):
        packing.pack(
            create_local_df(
                spark, [(1, 0, length)], "doc_id long, piece int, length long"
            )
        )


def test_pack_documents_job_uses_near_optimal_sequence_count(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    packed_rows = jobs.pack_documents(spark, data_dir).collect()
    expected = [
        (*piece, zlib.crc32(ids)) for *piece, ids in reference_packing(rows, 1024)
    ]
    assert_same_rows((row[:5] for row in packed_rows), expected)
    sizes = sequence_sizes(packed_rows)
    assert max(sizes) == 1024 and len(sizes) <= 1.02 * math.ceil(sum(sizes) / 1024)
