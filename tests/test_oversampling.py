from collections import Counter

import numpy as np
import pytest

from starsift.operators import neighbours
from starsift.operators.imbalance import Oversampler
from starsift.plans import features_sql
from starsift.sources.tables import create_local_df
from tests.support import assert_same_rows, run_duckdb_query, read_table_rows, traffic


def make_examples(spark, class_sizes: dict[str, int], apart: float):
    rng = np.random.default_rng(3)
    rows = [
        (label, rng.normal(class_index * apart, size=3).tolist())
        for class_index, (label, size) in enumerate(class_sizes.items())
        for _ in range(size)
    ]
    rows_with_ids = [(review_id, *row) for review_id, row in enumerate(rows)]
    return create_local_df(
        spark, rows_with_ids, "review_id long, label string, embedding array<float>"
    )


@pytest.fixture(scope="module")
def links(data_dir) -> dict[tuple, int]:
    columns = ["label", "review_id", "neighbour_id", "place", "distance"]
    return {
        row[:3]: row[3]
        for row in run_duckdb_query(data_dir, features_sql.NEAREST_SAME_CLASS, columns)
    }


def assert_between_neighbours(rows, data_dir, neighbour_ranks):
    vectors = {
        row["review_id"]: row["embedding"]
        for row in read_table_rows(data_dir, "review_vectors")
    }
    for row in rows:
        base = np.array(vectors[row.base_id])
        neighbour = np.array(vectors[row.neighbour_id])
        assert np.allclose(
            row.embedding, base + row.gap * (neighbour - base), rtol=0, atol=1e-6
        )
    rank_counts = Counter(
        neighbour_ranks[row.label, row.base_id, row.neighbour_id] for row in rows
    )
    gap_bin_counts = Counter(row.gap // 0.2 for row in rows)
    for counts in (rank_counts, gap_bin_counts):
        assert len(counts) == 5 and min(counts.values()) > len(rows) / 7
    for label, size in Counter(row.label for row in rows).items():
        assert {row.synthetic_no for row in rows if row.label == label} == set(
            range(1, size + 1)
        )


def test_adasyn_falls_back_to_smote_for_well_separated_classes(spark, request):
    examples_df = make_examples(spark, {"POSITIF": 60, "SPAM": 6}, apart=100)
    result = Oversampler(examples_df).apply("adasyn")
    assert result.report()["fell_back"] and result.strategy == "smote"
    expected = result.synthetic.collect()
    assert len(expected) == 54
    request.getfixturevalue("nothing_is_small")
    assert_same_rows(
        Oversampler(examples_df.repartition(3)).apply("smote").synthetic, expected
    )


@pytest.mark.parametrize(
    "sizes", [{"NEUTRE": 9, "POSITIF": 30, "SPAM": 5}, {"SPAM": 9}, {}]
)
def test_skips_oversampling_when_minority_class_is_too_small_or_absent(spark, sizes):
    result = Oversampler(make_examples(spark, sizes, apart=1)).apply("adasyn")
    assert (result.strategy, result.rows_after) == ("none", sizes)
    assert result.training_set().count() == sum(sizes.values())


def test_adasyn_shuffle_size_does_not_scale_with_block_count(spark, monkeypatch):
    vectors = np.random.default_rng(3).normal(size=(240, 384)).tolist()
    rows = [
        (n, "POSITIF" if n % 3 else "SPAM", vector) for n, vector in enumerate(vectors)
    ]
    examples_df = create_local_df(
        spark, rows, "review_id long, label string, embedding array<float>"
    )
    with traffic(spark) as single_block_metrics:
        expected = Oversampler(examples_df).apply("adasyn").synthetic.collect()
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 40)
    with traffic(spark) as multi_block_metrics:
        assert_same_rows(Oversampler(examples_df).apply("adasyn").synthetic, expected)
    assert 0 < multi_block_metrics["shuffled"] < 1.5 * single_block_metrics["shuffled"]
