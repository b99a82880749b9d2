import random
from itertools import combinations, pairwise, product

import numpy as np
import pytest

from starsift.llm import hamming, jobs
from starsift.llm.components import (
    condensed,
    connected_components,
    reduce_to_star_edges,
)
from starsift.llm.simhash import find_near_duplicate_groups
from starsift.sources.tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    reference_connected_components,
    reference_simhash,
    prose,
)
from tests.support import assert_same_rows, read_table_rows


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def clustered_fingerprints() -> list[int]:
    """Generate small random clusters, plus one dense cluster varying only in the low 12 bits."""
    rng = random.Random(5)

    def flip_random_bits(value: int, bits: int) -> int:
        return value ^ sum(
            1 << bit for bit in rng.sample(range(bits), rng.randint(0, 5))
        )

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(100))]
    values = [flip_random_bits(centre, 64) for centre in centres for _ in range(5)]
    return list(
        map(signed, values + [flip_random_bits(centres[-1], 12) for _ in range(400)])
    )


def test_threshold_allocation_minimises_cost_for_required_sum():
    costs = np.random.default_rng(1).random((3, 5, 40))
    feasible = [
        alloc for alloc in product(range(-1, 4), repeat=3) if sum(alloc) == 3 - 3 + 1
    ]
    for query, actual in enumerate(hamming.allocate_thresholds(costs).T):
        expected = min(
            feasible, key=lambda alloc: costs[range(3), np.add(alloc, 1), query].sum()
        )
        assert tuple(actual) == expected


def test_correlated_bits_share_a_partition():
    group_ids = np.arange(64) % 4
    groups = hamming.group_correlated_bits(
        (group_ids[:, None] == group_ids) * 0.9, tuple(range(64)), 4
    )
    assert sorted(groups) == [tuple(range(group_id, 64, 4)) for group_id in range(4)]


def test_skewed_fingerprints_skip_partition_with_shared_bits(spark):
    random_values = np.random.default_rng(2).integers(-(2**63), 2**63 - 1, 6000)
    skewed_values = random_values[:3000] >> 22 << 22 | 0x2AAAAA
    values = np.concatenate([skewed_values, random_values[3000:]])
    df = create_local_df(spark, zip(values.tolist()), "fingerprint long")
    layout = hamming.Layout.fit(df, len(values), distance=3, partitions=3)
    thresholds = layout.thresholds(skewed_values)
    assert (thresholds[list(layout.groups).index(tuple(range(22)))] == -1).all()
    assert (thresholds.sum(axis=0) == 1).all()


@pytest.mark.parametrize("distance, partitions", [(3, None), (3, 2), (5, 4)])
def test_hamming_edges_match_brute_force(spark, monkeypatch, distance, partitions):
    monkeypatch.setattr(hamming, "BLOCK_SIZE", 16)
    values = clustered_fingerprints()
    pairs = combinations(sorted(set(values), reverse=True), 2)
    expected = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance]
    df = create_local_df(spark, zip([*values, None]), "fingerprint long")
    assert_same_rows(
        hamming.find_hamming_edges(df, distance, partitions).distinct(), expected
    )


def test_skewed_cell_is_split_into_bounded_tiles_without_losing_edges(
    spark, monkeypatch
):
    monkeypatch.setattr(hamming, "BLOCK_SIZE", 64)
    monkeypatch.setattr(hamming, "_VISITORS_PER_MEMBER", 1)
    values = [
        signed(2**63 | n << 27) for n in random.Random(3).sample(range(2**11), 600)
    ]
    df = create_local_df(spark, zip(values), "fingerprint long")
    tiles_df = hamming._build_tiles(
        df, hamming.Layout.fit(df, len(values), distance=3, partitions=3)
    )
    sizes_df = tiles_df.groupBy("part", "cell", "member_block", "visitor_block").count()
    max_member_block, max_visitor_block, max_tile_size = (
        sizes_df.groupBy().max(*sizes_df.columns[2:]).first()
    )
    assert max_member_block > 0 and max_visitor_block > 0 and max_tile_size < 3 * 64
    pairs = combinations(sorted(values, reverse=True), 2)
    expected = [(a, b) for a, b in pairs if (a ^ b).bit_count() <= 3]
    assert_same_rows(hamming.find_hamming_edges(df, 3).distinct(), expected)


def test_finds_connected_components_of_chains_stars_and_cliques(spark, monkeypatch):
    edges = [*pairwise(range(120)), *((500, leaf) for leaf in range(501, 700))]
    edges += [*combinations(range(-30, 0), 2), (900, 901), (901, 900)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    star_edges = list(zip(*reduce_to_star_edges(*np.array(edges).T), strict=True))
    assert (
        reference_connected_components(expected, star_edges) == expected
        and len(star_edges) == len(expected) - 4
    )
    monkeypatch.setattr("starsift.llm.components.EDGES_IN_MEMORY", 100)
    reduced_edges = np.hstack(
        list(condensed(batch.T for batch in np.array_split(edges, 40)))
    ).T
    assert reference_connected_components(
        expected, reduced_edges
    ) == expected and 2 * len(reduced_edges) < len(edges)
    labels = dict(
        connected_components(
            create_local_df(spark, edges, "one long, other long")
        ).collect()
    )
    assert {node: expected[label] for node, label in labels.items()} == expected
    assert len(set(labels.values())) == 4


def reference_duplicate_groups(rows) -> list[tuple]:
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    ids = [doc_id for doc_id in fingerprints if doc_id is not None]
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    group_ids = reference_connected_components(ids, edges)
    return [(doc_id, fingerprints[doc_id], group_ids.get(doc_id)) for doc_id, _ in rows]


def test_groups_match_brute_force_for_edge_cases_and_sliding_windows(
    spark, nothing_is_small
):
    words = prose(20, 900).split()
    window_docs = [
        (100 + step, " ".join(words[3 * step : 600 + 3 * step])) for step in range(60)
    ]
    rows = (
        EDGE_CASE_DOCUMENTS
        + window_docs
        + [(200 + n, prose(21, 50)) for n in range(40)]
    )
    expected = [
        (doc_id, signed(value), group_id)
        for doc_id, value, group_id in reference_duplicate_groups(rows)
    ]
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 20
    assert_same_rows(find_near_duplicate_groups(documents(spark, rows)), expected)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_groups_match_brute_force_for_documents_table(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    expected = [
        (doc_id, f"{value:016x}", group_id)
        for doc_id, value, group_id in reference_duplicate_groups(rows)
    ]
    assert_same_rows(jobs.group_near_duplicates(spark, data_dir), expected)
