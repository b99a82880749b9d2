"""Training data cached across the cluster as matrix blocks, for iterative algorithms."""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starsift.functions.labels import CLASSES, encode_label
from starsift.matrices import Matrix, compact
from starsift.sources.scratch import get_scratch_dir
from starsift.workers import map_batches, speed_up_short_tasks

NO_FOLD = -1

_MIN_ROWS_PER_TASK = 5000
_MAX_ROWS_PER_TASK = 200_000
_MAX_BLOCK_BYTES = 3 * 2**20
_REDUCE_FAN_IN = 32
_COLLECTED_SUMMARIES = 5


class Block(NamedTuple):
    """A few megabytes of training rows: their features, class codes and folds."""

    features: Matrix
    codes: np.ndarray
    folds: np.ndarray


class OverlappingFeatureGroups(NamedTuple):
    """Groups of near-collinear features, whose weights can shift with little effect on the scores.

    Each row of `groups` assigns every feature to a group. `steps` holds, per feature and fit, the
    change in the feature's weight for a step along the direction of one of its groups.
    """

    groups: np.ndarray
    steps: np.ndarray


def add_parts(first: tuple, second: tuple) -> tuple:
    """Add two tuples of numbers or arrays element-wise."""
    return tuple(a + b for a, b in zip(first, second, strict=True))


def reduce_blocks(
    blocks: RDD,
    summarise: Callable,
    merge: Callable = add_parts,
    max_collected: int = _COLLECTED_SUMMARIES,
) -> Any:
    """Summarise every block in one pass and tree-reduce the summaries with bounded fan-in.

    With more than `max_collected` partitions, the summaries are merged into one on the executors,
    in a deterministic order. `treeReduce` would collect more of them to the driver as the partition
    count grows.
    """

    def reduce_partition(partition_id: int, summaries: Iterator) -> Iterator[tuple]:
        speed_up_short_tasks()
        for first in summaries:
            yield partition_id, reduce(merge, summaries, first)

    def sort_by_partition(indexed_summaries: Iterator[tuple]) -> Iterator:
        return (summary for _, summary in sorted(indexed_summaries, key=itemgetter(0)))

    merged = blocks.map(summarise).mapPartitionsWithIndex(reduce_partition)
    if (num_partitions := blocks.getNumPartitions()) > max_collected:
        while num_partitions > 1:
            num_partitions = math.ceil(num_partitions / _REDUCE_FAN_IN)
            shuffled = merged.partitionBy(
                num_partitions, lambda partition_id: partition_id // _REDUCE_FAN_IN
            )
            merged = shuffled.mapPartitions(sort_by_partition).mapPartitionsWithIndex(
                reduce_partition
            )
    return reduce(merge, sort_by_partition(merged.collect()))


def balanced_weights(class_sizes: np.ndarray) -> np.ndarray:
    """Return class weights inversely proportional to class frequency, or 0 for absent classes."""
    present = class_sizes > 0
    return present * class_sizes.sum() / np.maximum(present.sum() * class_sizes, 1)


@dataclass(frozen=True)
class TrainingSet:
    """Cached blocks, row counts per class, and the held-out fold for each fit.

    The blocks are an RDD because a fit takes up to hundreds of passes, and query planning would
    cost more than each pass itself. Lost blocks are recomputed from the source DataFrame.
    """

    blocks: RDD
    class_sizes: np.ndarray
    left_out: Sequence[int] = (NO_FOLD,)
    overlaps: OverlappingFeatureGroups | None = None

    def total(self, summarise: Callable[[Block], tuple]) -> tuple:
        """Apply `summarise` to every block and sum the results."""
        return reduce_blocks(self.blocks, summarise)

    def sizes_per_fit(self) -> np.ndarray:
        """Return the number of training rows per class for each fit."""
        held_out_folds = list(self.left_out)
        if held_out_folds == [NO_FOLD]:
            return self.class_sizes[None]

        def count_by_class(block: Block) -> tuple:
            train_codes = (block.codes[block.folds != fold] for fold in held_out_folds)
            return tuple(
                np.bincount(codes, minlength=len(CLASSES)) for codes in train_codes
            )

        return np.array(self.total(count_by_class))


def _choose_task_count(num_rows: int, num_fits: int, num_cores: int) -> int:
    """Choose the number of tasks per pass.

    Every task sends a gradient per pass, so only large datasets justify more tasks than cores.
    """
    # More tasks cut a pass's compute time but add overhead; the square root balances the two.
    target_tasks = min(math.sqrt(num_rows * num_fits / _MIN_ROWS_PER_TASK), num_cores)
    num_tasks = math.ceil(max(target_tasks, num_rows / _MAX_ROWS_PER_TASK))
    return num_tasks if num_tasks <= num_cores else num_tasks + -num_tasks % num_cores


@contextmanager
def training_set(
    examples: DataFrame,
    to_features: Callable[[pa.Array], Matrix],
    left_out: Sequence[int] = (NO_FOLD,),
    overlaps: OverlappingFeatureGroups | None = None,
) -> Iterator[TrainingSet]:
    """Cache rows with `features`, `label` and an optional `fold`, and unpersist them on exit."""
    get_scratch_dir(examples.sparkSession)
    label_counts = dict(examples.groupBy("label").count().collect())
    if not label_counts:
        raise ValueError("There are no training rows")
    num_cores = examples.sparkSession.sparkContext.defaultParallelism
    num_tasks = _choose_task_count(sum(label_counts.values()), len(left_out), num_cores)

    def to_block(batch: pa.RecordBatch) -> Block:
        features, codes, folds = batch.columns
        return Block(compact(to_features(features)), codes.to_numpy(), folds.to_numpy())

    def serialise_blocks(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows_per_block = math.ceil(
            batch.num_rows / math.ceil(batch.nbytes / _MAX_BLOCK_BYTES)
        )
        chunks = (
            batch.slice(start, rows_per_block)
            for start in range(0, batch.num_rows, rows_per_block)
        )
        return pa.record_batch(
            {"block": [pickle.dumps(to_block(chunk)) for chunk in chunks]}
        )

    fold = col("fold") if "fold" in examples.columns else lit(0)
    encoded = examples.select(
        "features", encode_label("label").alias("code"), fold.alias("fold")
    )
    serialised = map_batches(
        encoded.repartition(num_tasks), serialise_blocks, "block binary"
    )
    blocks = serialised.rdd.map(lambda row: pickle.loads(row.block))
    blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        class_sizes = np.array([label_counts.get(name, 0) for name in CLASSES])
        yield TrainingSet(blocks, class_sizes, left_out, overlaps)
    finally:
        blocks.unpersist()
