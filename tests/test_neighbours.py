import pickle

import numpy as np
import pyarrow as pa
import pytest

from starsift.matrices import to_list_array
from starsift.operators import neighbours
from starsift.sources.tables import create_local_df
from starsift.workers import ship_package
from tests.support import assert_same_rows, traffic, measure_peak_memory

SCHEMA = "review_id long, scope string, embedding array<float>, wanted boolean"


@pytest.fixture
def small_blocks(monkeypatch):
    """Lower the size limits so small inputs trigger multi-block search and a sampled audit."""
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 40)
    monkeypatch.setattr(neighbours, "AUDIT_ROWS", 150)


def clustered_points() -> list[tuple]:
    """Generate clustered points, rounded to force ties; a third of one scope are duplicates."""
    rng = np.random.default_rng(5)
    centres = rng.normal(scale=4, size=(12, 6))
    vectors = np.round(
        2 * (centres[rng.integers(12, size=900)] + rng.normal(size=(900, 6)))
    )
    vectors[:600:3] = 0
    scopes = ["big"] * 600 + ["other"] * 296 + ["tiny"] * 3 + ["alone"]
    ids = rng.permutation(900).tolist()
    return [
        (review_id, scope, vector, review_id % 10 > 0)
        for review_id, scope, vector in zip(ids, scopes, vectors.tolist(), strict=True)
    ]


def brute_force_neighbours(points: list[tuple]) -> list[tuple]:
    ids, scopes, vectors, query_mask = map(np.array, zip(*points, strict=True))
    rows = []
    for i in np.flatnonzero(query_mask):
        candidate_mask = (scopes == scopes[i]) & (ids != ids[i])
        distances = np.linalg.norm(vectors[candidate_mask] - vectors[i], axis=1)
        top_k = sorted(
            zip(distances.tolist(), ids[candidate_mask].tolist(), strict=True)
        )[:5]
        rows += [
            (*points[i][:2], rank, neighbour_id, dist)
            for rank, (dist, neighbour_id) in enumerate(top_k, 1)
        ]
    return rows


def test_single_block_search_matches_brute_force(spark):
    points = clustered_points()
    actual_df = neighbours.nearest_neighbours(create_local_df(spark, points, SCHEMA), 5)
    assert_same_rows(actual_df, brute_force_neighbours(points))


def test_multi_block_search_is_exact_with_ties_and_duplicates(spark, small_blocks):
    points = clustered_points()
    actual_df = neighbours.nearest_neighbours(create_local_df(spark, points, SCHEMA), 5)
    assert_same_rows(actual_df, brute_force_neighbours(points))


def test_approximate_search_is_complete_and_meets_minimum_recall(spark, small_blocks):
    points = clustered_points()
    actual = neighbours.nearest_neighbours(
        create_local_df(spark, points, SCHEMA), 5, 0.96
    ).collect()
    exact = brute_force_neighbours(points)
    assert_same_rows((row[:3] for row in actual), (row[:3] for row in exact))
    assert len({(row.review_id, row.neighbour_id) for row in actual}) == len(actual)
    kth_distances = {review_id: distance for review_id, *_, distance in exact}
    for scope in ("big", "other", "tiny"):
        hits = [
            row.distance <= kth_distances[row.review_id]
            for row in actual
            if row.scope == scope
        ]
        assert np.mean(hits) >= 0.9


def test_search_is_exact_beyond_float32_precision_and_range(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(300, 6)) * 1e-4 + rng.choice([-1, 1], size=(300, 1))
    vectors[[0, -1]] = [[0] * 6, [3e38] * 6]
    points = [
        (review_id, "with outlier" if review_id > 150 else "tight", vector, True)
        for review_id, vector in enumerate(vectors.astype(np.float32).tolist())
    ]
    actual_df = neighbours.nearest_neighbours(create_local_df(spark, points, SCHEMA), 5)
    assert_same_rows(actual_df, brute_force_neighbours(points))


def test_empty_input_returns_no_neighbours(spark):
    assert neighbours.nearest_neighbours(
        create_local_df(spark, [], SCHEMA), 5
    ).isEmpty()


def scattered_points(num_points: int, dimensions: int) -> list[tuple]:
    vectors = (
        np.random.default_rng(9)
        .normal(size=(num_points, dimensions))
        .astype(np.float32)
    )
    return [
        (review_id, "all", vector, True)
        for review_id, vector in enumerate(vectors.tolist())
    ]


def test_exact_search_shuffles_each_vector_once_regardless_of_block_count(
    spark, small_blocks
):
    points = scattered_points(400, 384)
    with traffic(spark) as io_metrics:
        actual = neighbours.nearest_neighbours(
            create_local_df(spark, points, SCHEMA), 5
        ).collect()
    assert_same_rows(actual, brute_force_neighbours(points))
    assert 0 < io_metrics["shuffled"] < 2 * len(points) * 384 * 4


def test_exact_search_persists_small_blocks(spark):
    ship_package(spark)
    points_df = spark.range(30_000).selectExpr(
        "id AS review_id",
        "'all' AS scope",
        "array(float(id)) AS embedding",
        "true AS wanted",
    )
    blocks = neighbours._persist_blocks(points_df, 30_000, 5)
    block_sizes = [pickle.loads(block).num_rows for block in blocks.collect()]
    blocks.unpersist()
    assert sum(block_sizes) == 30_000 and max(block_sizes) < 9000


def test_approximate_search_does_not_shuffle_vectors_per_probed_cell(spark):
    points = scattered_points(900, 384)
    with traffic(spark) as io_metrics:
        actual = neighbours.nearest_neighbours(
            create_local_df(spark, points, SCHEMA), 5, 0.96
        ).collect()
    assert len(actual) == 5 * len(points)
    assert 0 < io_metrics["shuffled"] < 10 * len(points) * 384 * 4


def test_exact_search_reads_blocks_only_for_query_points(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 200)
    points = [
        (*point[:3], point[0] < 20 or None) for point in scattered_points(400, 384)
    ]
    with traffic(spark) as io_metrics:
        actual = neighbours.nearest_neighbours(
            create_local_df(spark, points, SCHEMA), 5
        ).collect()
    assert_same_rows(actual, brute_force_neighbours(points))
    assert 0 < io_metrics["read"] < 3 * len(points) * 384 * 4
    assert neighbours.nearest_neighbours(
        create_local_df(spark, points[-9:], SCHEMA), 5
    ).isEmpty()


def make_embedding_block(vectors: np.ndarray, first_id: int = 0) -> pa.Table:
    return pa.table(
        {
            "review_id": first_id + np.arange(len(vectors)),
            "scope": ["all"] * len(vectors),
            "cell_rank": np.zeros(len(vectors), np.int32),
            "embedding": to_list_array(vectors.astype(np.float32)),
        }
    )


def test_full_block_comparison_avoids_float64_copies():
    block = make_embedding_block(np.random.default_rng(2).normal(size=(8192, 384)))
    actual, peak_bytes = measure_peak_memory(
        neighbours._find_nearest_in_block, block, block, 5
    )
    assert actual.num_rows == 5 * block.num_rows
    assert peak_bytes < 4 * block.nbytes


def test_block_search_prunes_beyond_current_top_k_but_keeps_ties():
    query_block = make_embedding_block(np.zeros((1, 5)))
    first_block = make_embedding_block(np.eye(5), 100)
    top_k = neighbours._top_k_local(
        [neighbours._find_nearest_in_block(query_block, first_block, 5)], 5
    )
    second_block = make_embedding_block(np.diag([3, 1, 0.5, 2, 4]), 10)
    actual = neighbours._find_nearest_in_block(query_block, second_block, 5, top_k)
    assert actual["neighbour_id"].to_pylist() == [12, 11]
    assert (
        neighbours._find_nearest_in_block(
            query_block, second_block, 5, top_k[:4]
        ).num_rows
        == 5
    )
