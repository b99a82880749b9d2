"""Test the distributed learners against dense, single-process reference implementations."""

import math
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from starsift.matrices import (
    BandedMatrix,
    SharedMatrix,
    SparseMatrix,
    compact,
    get_matrix_for_fit,
    to_matrix,
)
from starsift.models import boosting, linear
from starsift.models.features import Tfidf
from starsift.models.training_set import Block, TrainingSet, reduce_blocks, training_set
from starsift.workers import ship_package
from tests.support import traffic


def sparse(matrix: np.ndarray) -> SparseMatrix:
    return SparseMatrix(*np.nonzero(matrix), matrix[matrix != 0], matrix.shape)


def softmax(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores) / np.exp(scores).sum(axis=1, keepdims=True)


def balanced_sample_weights(labels: np.ndarray) -> np.ndarray:
    return len(labels) / (len(set(labels)) * np.bincount(labels)[labels])


@pytest.fixture(scope="module")
def problem() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(11)
    features = rng.random((600, 6)) * 0.5 * (rng.random((600, 6)) < 0.5)
    scores = features @ rng.normal(scale=4, size=(6, 4)) + rng.gumbel(size=(600, 4))
    return features, scores.argmax(axis=1)


def make_training_set(spark, features, labels, convert=sparse) -> TrainingSet:
    ship_package(spark)
    block_indices = np.array_split(np.arange(len(labels)), 4)
    blocks = [
        Block(convert(features[rows]), labels[rows], rows % 3) for rows in block_indices
    ]
    return TrainingSet(
        spark.sparkContext.parallelize(blocks, 2), np.bincount(labels, minlength=4)
    )


def run_gradient_descent(gradient_fn, shape: tuple, learning_rate: float) -> np.ndarray:
    """Run gradient descent with an L2 penalty on all weights except the intercept row."""
    weights = np.zeros(shape)
    for _ in range(20_000):
        penalty = weights * (np.arange(shape[0]) > 0)[:, None]
        weights -= learning_rate * (gradient_fn(weights) + penalty)
    return weights


@pytest.mark.parametrize("convert", [sparse, np.asarray])
def test_logistic_regression_converges_to_regularised_optimum(spark, problem, convert):
    features, labels = problem
    design = np.insert(features, 0, 1, axis=1)
    sample_weights = balanced_sample_weights(labels)[:, None]
    expected = run_gradient_descent(
        lambda w: design.T
        @ (sample_weights * (softmax(design @ w) - np.eye(4)[labels])),
        (7, 4),
        3e-3,
    )
    (model,) = linear.fit_logistic(make_training_set(spark, features, labels, convert))
    assert np.allclose(model.weights, expected, atol=0.03)


def test_class_without_examples_is_never_predicted(spark, problem):
    features, labels = problem
    (model,) = linear.fit_logistic(make_training_set(spark, features, labels % 2 * 2))
    probabilities = model.probabilities(features)
    assert not probabilities[:, [1, 3]].any() and np.allclose(
        probabilities.sum(axis=1), 1
    )


def test_fold_svm_converges_to_optimum_excluding_held_out_fold(spark, problem):
    features, labels = problem
    fold_weights = linear.fit_fold_svms(
        make_training_set(spark, features, labels), folds=3
    )
    train_mask = np.arange(len(labels)) % 3 != 1
    design = np.insert(features[train_mask], 0, 1, axis=1)
    signs = np.eye(4)[labels[train_mask]] * 2 - 1
    gradient_scale = -2 * balanced_sample_weights(labels[train_mask])[:, None] * signs
    expected = run_gradient_descent(
        lambda w: design.T @ (gradient_scale * np.maximum(0, 1 - signs * (design @ w))),
        (7, 4),
        1e-3,
    )
    assert np.allclose(fold_weights[:, 4:8], expected, atol=0.05)


@pytest.mark.parametrize("terms", [0, 6])
def test_fit_handles_single_class_and_empty_vocabulary(spark, problem, terms):
    features = problem[0][:, :terms]
    data = make_training_set(spark, features, np.full(len(features), 2))
    svm_model = linear.CalibratedMargins(
        linear.fit_fold_svms(data, 3), np.ones(12), np.zeros(12)
    )
    for model in (
        *linear.fit_logistic(data),
        svm_model,
        *boosting.fit_boosted_trees(data, 2),
    ):
        assert (model.probabilities(sparse(features)).argmax(axis=1) == 2).all()


@pytest.mark.parametrize("tasks", [12, 40])
def test_reduce_blocks_returns_one_sum_to_driver_regardless_of_task_count(spark, tasks):
    ship_package(spark)
    blocks = spark.sparkContext.parallelize(range(30), tasks)
    with traffic(spark) as io_metrics:
        (total,) = reduce_blocks(blocks, lambda block: (np.full(100_000, block),))
    assert (total == sum(range(30))).all()
    assert 0 < io_metrics["returned"] < 2 * total.nbytes


@pytest.mark.parametrize("shape", [(900, 70), (3, 6000), (5, 0)])
def test_compacted_matrix_is_banded_and_matches_dense_multiplication(shape):
    rng = np.random.default_rng(7)
    nonzero_mask = rng.random(shape) < np.linspace(0, 1, shape[0])[:, None]
    dense = rng.random(shape, np.float32) * nonzero_mask
    compacted = compact(sparse(dense))
    assert isinstance(compacted, BandedMatrix)
    for matrix, expected in ((compacted, dense), (compacted.T, dense.T)):
        weights = rng.normal(size=(expected.shape[1], 12))
        assert np.allclose(matrix @ weights, expected @ weights, rtol=0, atol=1e-10)
    assert all(map(np.array_equal, get_matrix_for_fit(compacted, 0), sparse(dense)))


def test_accounting_for_unigram_bigram_overlap_speeds_up_convergence(monkeypatch):
    rng = np.random.default_rng(12)
    words = [f"w{i}" for i in range(30)]
    terms = words + [f"{first} {second}" for first in words for second in words]
    tfidf = Tfidf(pa.array(terms), np.repeat([2.0, 6.0], [30, 900]))
    token_ids = (31 ** rng.random((20_000, 20))).astype(int) - 1
    noise = (rng.random(20_000) < 0.5) * rng.integers(4, size=20_000)
    labels = (token_ids.max(axis=1) + noise) % 4
    features = tfidf.to_matrix(pa.array(np.array(words)[token_ids].tolist()))
    block = Block(compact(features), labels, labels * 0)
    passes = []

    def aggregate_locally(data, summarise):
        passes.append(data.overlaps is not None)
        return summarise(block)

    monkeypatch.setattr(TrainingSet, "total", aggregate_locally)
    monkeypatch.setattr(linear, "_CORRELATED_FEATURES", 30)
    baseline_data = TrainingSet(None, np.bincount(labels))
    (baseline_model,) = linear.fit_logistic(baseline_data, c=10)
    (overlap_model,) = linear.fit_logistic(
        replace(baseline_data, overlaps=tfidf.overlaps()), c=10
    )
    assert passes.count(True) < 0.75 * passes.count(False)
    expected = baseline_model.probabilities(block.features)
    assert np.abs(overlap_model.probabilities(block.features) - expected).mean() < 0.001


def test_large_dataset_uses_longer_optimiser_history_and_fewer_passes(monkeypatch):
    rng = np.random.default_rng(13)
    features = (rng.normal(size=(1000, 20)) * 0.7 ** np.arange(20)) @ rng.random(
        (20, 20)
    )
    labels = (features @ rng.normal(size=(20, 4)) + rng.gumbel(size=(1000, 4))).argmax(
        axis=1
    )
    block = Block(features, labels, labels * 0)
    num_copies = 500
    passes = []

    def aggregate_replicated_block(data, summarise):
        passes.append(data.class_sizes.sum())
        return tuple(num_copies * value for value in summarise(block))

    monkeypatch.setattr(TrainingSet, "total", aggregate_replicated_block)
    monkeypatch.setattr(linear, "_CORRELATED_FEATURES", 2)
    (small_fit,) = linear.fit_logistic(TrainingSet(None, np.bincount(labels)))
    (large_fit,) = linear.fit_logistic(
        TrainingSet(None, num_copies * np.bincount(labels))
    )
    assert passes.count(num_copies * len(labels)) < 0.75 * passes.count(len(labels))
    assert (
        np.abs(
            large_fit.probabilities(features) - small_fit.probabilities(features)
        ).mean()
        < 0.01
    )


def test_batched_fits_do_not_increase_partition_count(spark):
    examples_df = spark.range(20_000).selectExpr(
        "array(float(id)) AS features", "'SPAM' AS label"
    )
    num_cores = spark.sparkContext.defaultParallelism
    with training_set(examples_df, to_matrix, range(20 * num_cores)) as data:
        assert data.blocks.getNumPartitions() <= num_cores
        assert data.total(lambda block: (len(block.codes),)) == (20_000,)


def test_wide_rows_are_cached_in_small_blocks(spark):
    examples_df = spark.range(5000).selectExpr(
        "array_repeat(float(id), 384) AS features", "'SPAM' AS label", "id AS fold"
    )
    with training_set(examples_df, to_matrix) as data:
        blocks = data.blocks.collect()
    assert max(block.features.nbytes for block in blocks) < 4 * 2**20
    assert all((block.features == block.folds[:, None]).all() for block in blocks)
    assert sorted(np.concatenate([block.folds for block in blocks])) == list(
        range(5000)
    )


def greedy_tree(split_masks, gradients, hessians, node_mask, depth) -> np.ndarray:
    """Return each row's leaf value, using an exhaustive split search at every node."""

    def node_score(mask):
        return gradients[mask].sum() ** 2 / (hessians[mask].sum() + 1)

    splits = [(node_mask & mask, node_mask & ~mask) for mask in split_masks if depth]
    splits = [
        split for split in splits if min(hessians[mask].sum() for mask in split) >= 1
    ]
    best_split = max(
        splits, key=lambda split: sum(map(node_score, split)), default=None
    )
    if (
        best_split is None
        or sum(map(node_score, best_split)) <= node_score(node_mask) + 1e-6
    ):
        return node_mask * -gradients[node_mask].sum() / (hessians[node_mask].sum() + 1)
    return sum(
        greedy_tree(split_masks, gradients, hessians, mask, depth - 1)
        for mask in best_split
    )


def test_boosting_matches_exact_greedy_reference(spark):
    rng = np.random.default_rng(4)
    levels = rng.choice([0.1, 0.3, 0.7], (900, 120)) * rng.uniform(0.5, 1, 120)
    features = levels * (rng.random((900, 120)) < 0.5)
    # The last term is uninformative on its own, but highly predictive after a split on the first.
    has_first = features[:, 0] > 0
    has_last = features[:, -1] > 0
    draws = rng.random(900)
    labels = np.select(
        [draws < 0.55, draws < 0.8],
        [has_first ^ has_last, has_first],
        2 + (draws < 0.9),
    )
    split_masks = [
        column > threshold
        for column in features.T
        for threshold in np.unique(column)[:-1]
    ]
    scores = np.zeros((len(labels), 4))
    root_mask = np.ones(len(labels), bool)
    for _ in range(3):
        p = softmax(scores)
        weights = balanced_sample_weights(labels)[:, None]
        gradients = weights * (p - np.eye(4)[labels])
        hessians = weights * 2 * p * (1 - p)
        for label in range(4):
            leaf_values = greedy_tree(
                split_masks, gradients[:, label], hessians[:, label], root_mask, 4
            )
            scores[:, label] += 0.1 * leaf_values
    (model,) = boosting.fit_boosted_trees(
        make_training_set(spark, features, labels), 3, max_depth=4
    )
    probabilities = model.probabilities(sparse(features))
    assert np.allclose(probabilities, softmax(scores))
    assert np.mean(probabilities[:, :2].argmax(axis=1) == has_first ^ has_last) > 0.9


@pytest.mark.parametrize(
    "learn", [linear.fit_logistic, partial(boosting.fit_boosted_trees, iterations=2)]
)
def test_batched_fits_match_separate_fits(spark, problem, learn):
    features, labels = problem
    scales = np.array([[1, 1, 1, 1, 1, 0], [0, 2, 1, 1, 0.5, 1]]).T

    def to_shared_matrix(rows: np.ndarray) -> SharedMatrix:
        return SharedMatrix(sparse(rows), np.full((len(rows), 2), [1, 2]), scales)

    _, batched_model = learn(
        replace(
            make_training_set(spark, features, labels, to_shared_matrix),
            left_out=[-1, 1],
        )
    )
    scaled_features = 2 * features * scales[:, 1]
    train_mask = np.arange(len(labels)) % 3 != 1
    (separate_model,) = learn(
        make_training_set(spark, scaled_features[train_mask], labels[train_mask])
    )
    expected = separate_model.probabilities(sparse(scaled_features))
    assert np.allclose(
        batched_model.probabilities(sparse(scaled_features)), expected, atol=0.003
    )


def test_boosting_recovers_from_full_cache_eviction(spark, problem, monkeypatch):
    monkeypatch.setattr(boosting, "_ITERATIONS_PER_CHECKPOINT", 4)
    (expected,) = boosting.fit_boosted_trees(make_training_set(spark, *problem), 7)

    def unpersist_then_reduce(*args):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        return reduce_blocks(*args)

    monkeypatch.setattr(boosting, "reduce_blocks", unpersist_then_reduce)
    (actual,) = boosting.fit_boosted_trees(make_training_set(spark, *problem), 7)
    assert np.array_equal(actual.values, expected.values)


@pytest.fixture(scope="module")
def wide_problem() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(6)
    features = 0.5 * (rng.random((600, 3000)) < 0.2)
    return features, (features[:, ::750] + rng.random((600, 4))).argmax(axis=1)


def test_boosting_collects_splits_instead_of_histograms(spark, wide_problem):
    with traffic(spark) as io_metrics:
        boosting.fit_boosted_trees(
            make_training_set(spark, *wide_problem), 2, max_depth=4
        )
    assert 0 < io_metrics["returned"] < 500_000


def test_grouped_histogram_aggregation_produces_same_trees(
    spark, wide_problem, monkeypatch
):
    (expected,) = boosting.fit_boosted_trees(
        make_training_set(spark, *wide_problem), 2, max_depth=4
    )
    monkeypatch.setattr(boosting, "_ENTRIES_PER_GROUP", 80_000)
    (actual,) = boosting.fit_boosted_trees(
        make_training_set(spark, *wide_problem), 2, max_depth=4
    )
    assert np.array_equal(actual.questions, expected.questions)
    assert np.allclose(actual.values, expected.values, rtol=0, atol=1e-12)
