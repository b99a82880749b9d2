from collections import Counter

import pytest
from pyspark.sql.functions import col

from starsift.operators import sampling
from starsift.plans import ingestion
from starsift.sources import outputs
from starsift.sources.tables import create_local_df
from tests.support import assert_same_rows


def reviews(spark, stratum_sizes: dict, column_ddl: str):
    strata = [name for name, size in stratum_sizes.items() for _ in range(size)]
    return create_local_df(spark, enumerate(strata), f"review_id long, {column_ddl}")


def test_quotas_use_largest_remainder_and_break_ties_by_name():
    sizes = {"NEGATIF": 113_737, "NEUTRE": 56_921, "POSITIF": 113_522, "SPAM": 15_221}
    quotas = sampling.allocate_proportional_quotas(sizes, 239_520)
    assert list(quotas.values()) == [90_989, 45_537, 90_817, 12_177]
    assert sampling.allocate_proportional_quotas({"b": 3, "a": 3}, 3) == {
        "a": 2,
        "b": 1,
    }


def test_split_is_exact_random_and_independent_of_row_order(spark):
    df = reviews(spark, {"POSITIF": 9000, "NEUTRE": 998, "SPAM": 2}, "label string")
    split_rows = sampling.split_train_test(df).collect()
    assert_same_rows(
        sampling.split_train_test(df.repartition(5, col("review_id") % 13)), split_rows
    )
    test_rows = [row for row in split_rows if row.split == "test"]
    assert Counter(row.label for row in test_rows) == {"POSITIF": 1800, "NEUTRE": 200}
    assert all(
        160 < size < 240
        for size in Counter(row.review_id // 1000 for row in test_rows).values()
    )
    assert sampling.split_train_test(df, seed=7).collect() != split_rows


def test_split_raises_for_label_with_single_review(spark):
    with pytest.raises(ValueError, match="SPAM"):
        sampling.split_train_test(
            reviews(spark, {"POSITIF": 9, "SPAM": 1}, "label string")
        )


@pytest.mark.parametrize(
    "limit, expected", [(54, {1: 3, 5: 10}), (103, {1: 3, 5: 100}), (4, {})]
)
def test_balanced_sample_does_not_redistribute_unused_quota(spark, limit, expected):
    sample_df = sampling.sample_balanced(
        reviews(spark, {1: 3, 5: 100}, "rating int"), limit
    )
    assert Counter(row.rating for row in sample_df.collect() if row.sampled) == expected


def test_empty_input_returns_empty_output(spark):
    empty_df = create_local_df(spark, [], "review_id long, rating int, label string")
    assert sampling.sample_proportionally(empty_df, 10).isEmpty()
    assert sampling.assign_folds(sampling.split_train_test(empty_df)).isEmpty()


def test_folds_are_contiguous_with_larger_folds_first(spark):
    folds_df = sampling.assign_folds(
        reviews(spark, {"a": 8, "b": 2, "c": 1}, "label string")
    )
    assert [row.fold for row in folds_df.collect()] == [0, 0, 0, 1, 1, 1, 2, 2, 0, 1, 0]


def test_sampled_ingestion_writes_only_the_sample(spark, data_dir, output):
    rows = ingestion.ingest_reviews_sampled(spark, data_dir, output).collect()
    sampled_rows = [row for row in rows if row.sampled]
    expected = {
        rating: min(n, 1000)
        for rating, n in Counter(row.rating for row in rows).items()
    }
    assert Counter(row.rating for row in sampled_rows) == expected
    written_df = ingestion.read_labelled(spark, output).select(
        "review_id", "rating", "label"
    )
    assert_same_rows(written_df, (row[:3] for row in sampled_rows))
    assert outputs.read_report(spark, output)["per_label"] == Counter(
        row.label for row in sampled_rows
    )


def test_proportional_sample_preserves_rating_distribution(spark, data_dir):
    rows = ingestion.proportional_sample(spark, data_dir).collect()
    sample_counts = Counter(row.rating for row in rows if row.sampled)
    assert sample_counts.total() == 5000
    for rating, size in Counter(row.rating for row in rows).items():
        assert abs(sample_counts[rating] - size * 5000 / len(rows)) < 1
