"""Test the query plan properties that determine whether a job scales."""

import pytest

from starsift.models.scoring import classify
from starsift.operators import reviews, sampling
from starsift.plans import drift, monitoring, scoring
from starsift.sources.tables import read_table, ensure_parallelism


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_labelling_pushes_down_filter_and_prunes_columns(
    spark, small_data_dir, plan_of
):
    plan = plan_of(
        reviews.label_reviews(read_table(spark, small_data_dir, "raw_reviews"))
    )
    assert "GreaterThanOrEqual(rating,1.0), LessThan(rating,6.0)" in plan
    assert (
        "struct<review_id:bigint,rating:double,text:string,verified_purchase:boolean>"
        in plan
    )


def test_cleaning_runs_once_and_split_does_not_shuffle(spark, small_data_dir, plan_of):
    labelled_df = reviews.label_reviews(
        read_table(spark, small_data_dir, "raw_reviews")
    )
    valid_df = reviews.clean_reviews(labelled_df).filter(reviews.is_long_enough("text"))
    plan = plan_of(sampling.split_train_test(valid_df))
    assert plan.count("[^a-z]+") == 1 and "Exchange" not in plan


def test_scoring_uses_single_arrow_pass_without_shuffle(spark, small_data_dir, plan_of):
    raw_df = read_table(spark, small_data_dir, "raw_reviews")
    plan = plan_of(
        classify(
            raw_df, scoring.load_deployed_model(spark, small_data_dir), ["review_id"]
        )
    )
    assert plan.count("class_probabilities(") == 1 and "Exchange" not in plan


def test_input_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert ensure_parallelism(df) is df


@pytest.mark.parametrize(
    "query",
    [
        drift.text_only_drift,
        monitoring.latency_quantiles,
        monitoring.scrape_counter_rates,
    ],
)
def test_window_queries_avoid_single_partition_and_cross_joins(
    spark, small_data_dir, plan_of, query
):
    plan = plan_of(query(spark, small_data_dir))
    assert "Window" in plan
    assert not any(
        node in plan for node in ("SinglePartition", "NestedLoop", "Cartesian")
    )
