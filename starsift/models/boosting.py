"""Multi-class gradient-boosted trees on sparse, non-negative features such as TF-IDF weights.

MLlib's boosted trees only support binary classification and store every row densely. Here trees
grow level-wise from sparse histograms of all terms, and one distributed pass grows one level for
all classes and folds. Rows are not subsampled. Each task builds histograms for one lane (a range
of one fit's terms) over a bounded row group. Histograms are merged and searched per lane on the
executors, and only each leaf's best split is returned to the driver.

A split key (`question` in field and parameter names) encodes the test `term weight >= threshold`
as one integer. The high bits hold the term index and the low bits hold the leading bits of the
float32 threshold, so keys sort by term, then threshold.
Gradient statistics are packed into complex numbers so that one sum aggregates both derivatives of
the loss: the gradient is the real part and the Hessian is the imaginary part.
"""

import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import SparkSession

from starsift.functions.labels import CLASSES
from starsift.matrices import SparseMatrix, log_softmax, get_matrix_for_fit
from starsift.models.training_set import (
    Block,
    TrainingSet,
    balanced_weights,
    reduce_blocks,
)
from starsift.sources.files import resolve_hadoop_path
from starsift.sources.scratch import get_scratch_dir

_WEIGHT_BITS = 14
_ENTRIES_PER_GROUP = 10_000_000
# A row's scores and derivatives count as this many entries towards the size of its group.
_ENTRIES_PER_ROW = 8
_ENTRIES_PER_BATCH = 32_000
_MIN_ROWS_PER_BIN = 16
_LEAF_L2_PENALTY = 1.0
_MIN_LEAF_HESSIAN = 1.0
_MIN_GAIN = 1e-6
_TIE_TOLERANCE = 1e-9
_ITERATIONS_PER_CHECKPOINT = 20

# Sorted unique keys and the sum for each key.
Histogram = tuple[np.ndarray, np.ndarray]


def _encode_split_keys(features: SparseMatrix) -> np.ndarray:
    """Encode each matrix entry as the highest split key it satisfies for its term."""
    leading_bits = (
        features.values.astype(np.float32).view(np.int32) >> 31 - _WEIGHT_BITS
    )
    return features.columns.astype(np.int64) << _WEIGHT_BITS | leading_bits


def _run_boundaries(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, plus the end offset of the last."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return is_boundary.nonzero()[0]


def _build_histogram(
    keys: np.ndarray, values: np.ndarray, kind: str | None = None
) -> Histogram:
    order = keys.argsort(kind=kind)
    keys = keys[order]
    starts = _run_boundaries(keys)[:-1]
    return keys[starts], np.add.reduceat(values[order], starts)


def _merge_histograms(
    first: list[Histogram], second: list[Histogram]
) -> list[Histogram]:
    return [
        _build_histogram(
            np.concatenate([a[0], b[0]]), np.concatenate([a[1], b[1]]), "stable"
        )
        for a, b in zip(first, second, strict=True)
    ]


class _Answers(NamedTuple):
    """An inverted index of a block's rows by the highest split key they satisfy for each term."""

    questions: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray
    row_count: int

    @classmethod
    def index(
        cls, questions: np.ndarray, rows: np.ndarray, row_count: int
    ) -> "_Answers":
        order = questions.argsort(kind="stable")
        bounds = _run_boundaries(questions[order])
        return cls(questions[order[bounds[:-1]]], bounds, rows[order], row_count)

    def leaves(self, sources: np.ndarray, questions: np.ndarray) -> np.ndarray:
        """Assign rows to leaves. Split n moves matching rows from leaf `sources[n]` to n + 1."""
        next_terms = (questions >> _WEIGHT_BITS) + 1 << _WEIGHT_BITS
        spans = self.bounds[
            self.questions.searchsorted([questions, next_terms])
        ].T.tolist()
        leaves = np.zeros(self.row_count, np.intp)
        for leaf, (source, span) in enumerate(
            zip(sources.tolist(), spans, strict=True), start=1
        ):
            rows = self.rows[slice(*span)]
            leaves[rows[leaves.take(rows) == source]] = leaf
        return leaves


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble stored as flat node arrays, with each tree starting at its root.

    A tree begins with all rows in leaf 0. Its n-th node after the root moves the rows of leaf
    `sources` that satisfy the split key in `questions` into the new leaf n. Each row then adds its
    final leaf's `values` to the score of class `codes`. Roots have the split key -1.
    """

    codes: np.ndarray
    sources: np.ndarray
    questions: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, nodes: list[tuple[int, int, int, float]]) -> "BoostedTrees":
        """Build the ensemble from (class code, source leaf, split key, value) tuples."""
        table = np.array(nodes, dtype=np.float64).reshape(-1, 4)
        return cls(*table[:, :3].astype(np.int64).T, table[:, 3])

    def scores(self, row_index: _Answers) -> np.ndarray:
        """Sum each row's leaf values per class."""
        totals = np.zeros((len(CLASSES), row_index.row_count))
        for root, end in pairwise(
            [*np.flatnonzero(self.questions < 0), len(self.questions)]
        ):
            leaves = row_index.leaves(
                self.sources[root + 1 : end], self.questions[root + 1 : end]
            )
            totals[self.codes[root]] += self.values[root:end].take(leaves)
        return totals.T

    def probabilities(self, features: SparseMatrix) -> np.ndarray:
        """Return the class probabilities of each row."""
        row_index = _Answers.index(
            _encode_split_keys(features), features.rows, features.shape[0]
        )
        return np.exp(log_softmax(self.scores(row_index)))


def _get_training_entries(
    block: Block, fit: int, left_out: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split key and row of each of a fit's entries outside the held-out fold."""
    features = get_matrix_for_fit(block.features, fit)
    train_mask = block.folds[features.rows] != left_out
    return _encode_split_keys(features)[train_mask], features.rows[train_mask]


def _quantile_split_candidates(
    questions: np.ndarray, counts: np.ndarray, max_bins: int
) -> np.ndarray:
    """Return candidate split keys per term: one for presence and one per weight quantile."""
    bounds = _run_boundaries(questions >> _WEIGHT_BITS)
    cum_counts = np.append(0, counts.cumsum())
    term_ids = np.arange(len(bounds) - 1).repeat(np.diff(bounds))
    row_counts = np.diff(cum_counts[bounds])[term_ids]
    num_bins = np.clip(row_counts // _MIN_ROWS_PER_BIN, 1, max_bins)
    bin_ids = (cum_counts[:-1] - cum_counts[bounds[term_ids]]) * num_bins // row_counts
    lower_edges = np.where(
        bin_ids > 0, questions, questions >> _WEIGHT_BITS << _WEIGHT_BITS
    )
    return lower_edges[_run_boundaries(term_ids * max_bins + bin_ids)[:-1]]


def _term_range_bounds(
    questions: np.ndarray, counts: np.ndarray, num_ranges: int
) -> np.ndarray:
    """Return the bounds of `num_ranges` ranges of whole terms, roughly balanced by entry count."""
    terms = questions >> _WEIGHT_BITS
    starts = counts.cumsum().searchsorted(
        np.arange(num_ranges + 1) * counts.sum() // num_ranges, "right"
    )
    return np.append(terms, terms.max(initial=0) + 1)[starts] << _WEIGHT_BITS


class _SplitRequest(NamedTuple):
    """A tree's current splits and, per open leaf, the leaves that supply its split candidates."""

    code: int
    splits: list[tuple[int, int]]
    open_leaves: dict[int, list[int]]


class _Split(NamedTuple):
    """A leaf's gradient statistics, its best split if any, and the matching rows' statistics."""

    total: complex
    merit: float = 0.0
    question: int = -1
    moved: complex = 0j


class _State(NamedTuple):
    """Training state for one lane and row group, including the current ensemble scores.

    Leaf assignment needs all terms, but histograms cover only the split keys in the `own` slice.
    """

    lane: int
    fit: int
    answers: _Answers
    own: slice
    codes: np.ndarray
    class_weights: np.ndarray
    scores: np.ndarray | float = 0.0
    derivatives: np.ndarray | None = None

    def advance(self, trees: BoostedTrees) -> "_State":
        scores = self.scores + trees.scores(self.answers)
        p = np.exp(log_softmax(scores)).T
        one_hot = self.codes == np.arange(len(CLASSES))[:, None]
        derivatives = self.class_weights[self.codes] * (p - one_hot + 2j * p * (1 - p))
        return self._replace(
            scores=scores, derivatives=np.ascontiguousarray(derivatives)
        )

    def count(self, requests: list[_SplitRequest]) -> Iterator[Histogram]:
        """Yield a gradient histogram per open leaf, with the leaf total first under key -1."""
        split_keys = np.append(-1, self.answers.questions[self.own])
        bounds = self.answers.bounds[self.own.start : self.own.stop + 1]
        rows = self.answers.rows[bounds[0] : bounds[-1]]
        bin_ids = np.arange(1, len(split_keys), dtype=np.int32).repeat(np.diff(bounds))
        for code, splits, open_leaves in requests:
            leaves = self.answers.leaves(
                *np.array(splits[1:], np.int64).reshape(-1, 2).T
            )
            offsets = leaves * len(split_keys)
            derivatives = self.derivatives[code]
            sums = np.zeros((len(splits), len(split_keys)), complex)
            # Unpickled arrays have their own dtype instance, which makes `add.at` 10x slower.
            derivatives = derivatives.view(sums.dtype)
            np.add.at(sums.ravel(), offsets, derivatives)
            for start in range(0, len(rows), _ENTRIES_PER_BATCH):
                batch = slice(start, start + _ENTRIES_PER_BATCH)
                row_ids = rows[batch].astype(np.intp)
                np.add.at(
                    sums.ravel(),
                    offsets.take(row_ids) + bin_ids[batch],
                    derivatives.take(row_ids),
                )
            is_populated = sums != 0
            is_populated[:, 0] = True
            for leaf, related_leaves in open_leaves.items():
                populated_bins = is_populated[related_leaves].any(axis=0).nonzero()[0]
                yield split_keys[populated_bins], sums[leaf].take(populated_bins)


def _init_states(data: TrainingSet, max_bins: int) -> tuple[RDD, int]:
    """Return an RDD of states, with one partition per row group and lane, and the lane count."""
    fits = list(enumerate(data.left_out))
    sc = data.blocks.context

    def count_weights(block: Block) -> list[Histogram]:
        return [
            np.unique(_get_training_entries(block, *fit)[0], return_counts=True)
            for fit in fits
        ]

    histograms = reduce_blocks(data.blocks, count_weights, _merge_histograms)
    candidates = sc.broadcast(
        [_quantile_split_candidates(*hist, max_bins) for hist in histograms]
    )
    class_sizes = data.sizes_per_fit()
    num_entries = (
        max(counts.sum() for _, counts in histograms)
        + _ENTRIES_PER_ROW * data.class_sizes.sum()
    )
    num_groups = math.ceil(num_entries / _ENTRIES_PER_GROUP)
    num_tasks = min(data.blocks.getNumPartitions(), sc.defaultParallelism)
    num_ranges = max(1, num_tasks // (num_groups * len(fits)))
    bounds = [_term_range_bounds(*hist, num_ranges) for hist in histograms]
    num_lanes = num_ranges * len(fits)

    def replicate_to_lanes(indexed_block: tuple[Block, int]) -> Iterator[tuple]:
        block, block_id = indexed_block
        for fit, fold in fits:
            split_keys, rows = _get_training_entries(block, fit, fold)
            bin_ids = (
                candidates.value[fit].searchsorted(split_keys, "right") - 1
            ).astype(np.int32)
            train_mask = block.folds != fold
            part = (
                block_id,
                bin_ids,
                train_mask.cumsum(dtype=np.int32)[rows] - 1,
                block.codes[train_mask],
            )
            for range_id in range(num_ranges):
                yield block_id % num_groups * num_lanes + fit * num_ranges + range_id, part

    def build_state(partition_id: int, records: Iterator[tuple]) -> Iterator[_State]:
        if parts := sorted((part for _, part in records), key=operator.itemgetter(0)):
            _, bin_ids, rows, codes = zip(*parts, strict=True)
            fit, range_id = divmod(partition_id % num_lanes, num_ranges)
            *offsets, row_count = np.cumsum([0, *map(len, codes)]).tolist()
            rows = np.concatenate(list(map(operator.add, rows, offsets)))
            row_index = _Answers.index(np.concatenate(bin_ids), rows, row_count)
            row_index = row_index._replace(
                questions=candidates.value[fit][row_index.questions]
            )
            lane_slice = slice(
                *row_index.questions.searchsorted(bounds[fit][range_id : range_id + 2])
            )
            codes = np.concatenate(codes)
            class_weights = balanced_weights(class_sizes[fit])
            state = _State(
                partition_id % num_lanes,
                fit,
                row_index,
                lane_slice,
                codes,
                class_weights,
            )
            yield state.advance(BoostedTrees.of([]))

    partitioned = (
        data.blocks.zipWithIndex()
        .flatMap(replicate_to_lanes)
        .partitionBy(num_groups * num_lanes, int)
    )
    return partitioned.mapPartitionsWithIndex(build_state), num_lanes


def _advance_state(trees: list[BoostedTrees], state: _State) -> _State:
    return state.advance(trees[state.fit])


def _newton_gain(sums: np.ndarray | complex) -> np.ndarray | float:
    """Return the second-order estimate of the loss reduction from a Newton step."""
    return sums.real**2 / (abs(sums.imag) + _LEAF_L2_PENALTY)


def _find_best_split(histogram: Histogram) -> _Split:
    """Return a leaf's highest-gain split, breaking ties by lowest split key."""
    total = complex(histogram[1][0])
    split_keys = histogram[0][1:]
    sums = histogram[1][1:]
    bounds = _run_boundaries(split_keys >> _WEIGHT_BITS)
    prefix_sums = np.concatenate([[0], sums]).cumsum()
    right_sums = prefix_sums[bounds[1:]].repeat(np.diff(bounds)) - prefix_sums[:-1]
    valid = (
        np.minimum(right_sums.imag, total.imag - right_sums.imag) >= _MIN_LEAF_HESSIAN
    ).nonzero()[0]
    valid_right_sums = right_sums[valid]
    gains = _newton_gain(valid_right_sums) + _newton_gain(total - valid_right_sums)
    if (max_gain := gains.max(initial=0)) <= _newton_gain(total) + _MIN_GAIN:
        return _Split(total)
    best = valid[(gains >= max_gain * (1 - _TIE_TOLERANCE)).argmax()]
    return _Split(
        total, float(max_gain), int(split_keys[best]), complex(right_sums[best])
    )


class _Tree:
    """A tree under construction: its splits, per-leaf gradient statistics and open leaves."""

    def __init__(self, fit: int, code: int):
        self.fit, self.code = fit, code
        self.splits, self.open_leaves = [(-1, -1)], [0]
        # Each root-to-leaf path records the child taken per split: (l)ower or (h)igher Hessian sum.
        self._totals, self._paths = [0j], [""]

    def request(self) -> _SplitRequest:
        """Build the next split request. The higher-Hessian child reuses its parent's thresholds."""

        def get_related_leaves(leaf: int) -> list[int]:
            prefix = self._paths[leaf].rstrip("h")
            return [
                other
                for other, path in enumerate(self._paths)
                if path.startswith(prefix)
            ]

        return _SplitRequest(
            self.code,
            self.splits,
            {leaf: get_related_leaves(leaf) for leaf in self.open_leaves},
        )

    def split(self, candidates_by_leaf: Iterator[tuple[_Split, ...]]) -> None:
        """Consume one tuple of candidates per open leaf, ordered by term, and apply the best."""
        leaves, self.open_leaves = self.open_leaves, []
        for leaf, candidates in zip(leaves, candidates_by_leaf, strict=False):
            max_gain = max(split.merit for split in candidates)
            best = next(
                split
                for split in candidates
                if split.merit >= max_gain * (1 - _TIE_TOLERANCE)
            )
            self._totals[leaf] = best.total - best.moved
            if best.question < 0:
                continue
            self._totals.append(best.moved)
            self._paths.append(self._paths[leaf])
            smaller, larger = sorted(
                (len(self.splits), leaf), key=lambda n: self._totals[n].imag
            )
            self._paths[smaller] += "l"
            self._paths[larger] += "h"
            self.splits.append((leaf, best.question))
            self.open_leaves += [smaller, larger]

    def nodes(self, learning_rate: float) -> list[tuple]:
        newton_steps = (
            -total.real / (total.imag + _LEAF_L2_PENALTY) for total in self._totals
        )
        return [
            (self.code, *split, learning_rate * step)
            for split, step in zip(self.splits, newton_steps, strict=True)
        ]


def _find_splits(
    states: RDD, num_lanes: int, requests: list[list[_SplitRequest]]
) -> list[list[_Split]]:
    """Find each lane's best split for every open leaf of its fit, in a single pass."""

    def build_histograms(state: _State) -> tuple[int, Iterator[Histogram]]:
        return state.lane, state.count(requests[state.fit])

    def find_lane_splits(record: tuple) -> dict[int, list[_Split]]:
        lane, histograms = record
        return {lane: list(map(_find_best_split, histograms))}

    histogram_rdd = states.map(build_histograms)
    needs_merge = states.getNumPartitions() > num_lanes
    if needs_merge:
        histogram_rdd = histogram_rdd.mapValues(list).reduceByKey(
            _merge_histograms, num_lanes, int
        )
    splits_by_lane = reduce_blocks(
        histogram_rdd, find_lane_splits, operator.or_, num_lanes
    )
    if needs_merge:
        histogram_rdd.cleanShuffleDependencies()
    return [splits_by_lane[lane] for lane in range(num_lanes)]


def _grow_trees(
    states: RDD, num_lanes: int, num_fits: int, max_depth: int
) -> list[_Tree]:
    """Greedily grow one tree per fit and class, using at most one pass per level."""
    trees = [
        [_Tree(fit, code) for code in range(len(CLASSES))] for fit in range(num_fits)
    ]
    for _ in range(max_depth):
        requests = [
            [tree.request() for tree in fit_trees if tree.open_leaves]
            for fit_trees in trees
        ]
        if not any(requests):
            break
        splits_by_fit = batched(
            _find_splits(states, num_lanes, requests), num_lanes // num_fits
        )
        for fit_trees, splits_by_lane in zip(trees, splits_by_fit, strict=True):
            candidates_by_leaf = zip(*splits_by_lane, strict=True)
            for tree in fit_trees:
                tree.split(candidates_by_leaf)
    return [tree for fit_trees in trees for tree in fit_trees]


def fit_boosted_trees(
    data: TrainingSet,
    iterations: int = 200,
    max_depth: int = 6,
    learning_rate: float = 0.1,
    max_bins: int = 16,
) -> list[BoostedTrees]:
    """Train one tree per fit, class and iteration on the class-balanced softmax loss.

    Every node considers all terms, each with up to `max_bins` thresholds at quantiles of its
    weights. Training uses no randomness. Row scores are cached and periodically checkpointed to
    bound recomputation after an executor is lost.
    """
    fits = range(len(data.left_out))
    initial_states, num_lanes = _init_states(data, max_bins)
    cached, checkpointed = [], []

    def persist_states(states: RDD, iteration: int) -> None:
        cached.append(states.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            states.checkpoint()
            checkpointed.append(states)

    def release_states(num_to_keep: int) -> None:
        while len(cached) > num_to_keep:
            cached.pop(0).unpersist()
        while len(checkpointed) > num_to_keep:
            if checkpoint_file := checkpointed.pop(0).getCheckpointFile():
                file_system, path = resolve_hadoop_path(spark, checkpoint_file)
                file_system.delete(path, True)

    spark = SparkSession.active()
    get_scratch_dir(spark)
    nodes = [[] for _ in fits]
    try:
        persist_states(initial_states, 0)
        for iteration in range(1, iterations + 1):
            new_nodes = [[] for _ in fits]
            for tree in _grow_trees(cached[-1], num_lanes, len(fits), max_depth):
                new_nodes[tree.fit] += (tree_nodes := tree.nodes(learning_rate))
                nodes[tree.fit] += tree_nodes
            release_states(1)
            persist_states(
                cached[0].map(
                    partial(_advance_state, list(map(BoostedTrees.of, new_nodes)))
                ),
                iteration,
            )
    finally:
        release_states(0)
    return list(map(BoostedTrees.of, nodes))
