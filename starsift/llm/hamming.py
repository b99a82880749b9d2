"""Hamming distance self-join of 64-bit fingerprints, using the general pigeonhole principle.

The bits are split into m partitions, each with a threshold of at least -1, such that the thresholds
sum to distance - m + 1. Any fingerprint within the distance is then within the threshold on at
least one partition (Qin et al., "GPH: Similarity Search in Hamming Space", 2018). Each query
fingerprint uses the thresholds with the lowest estimated cost, avoiding hot buckets where possible.
The statistics only affect performance: inaccurate estimates never cause a pair to be missed.

A few bits of each partition identify a cell, and the rest identify a bucket within that cell. Each
fingerprint is a member of its own cell, and Spark replicates it as a query to every cell within its
threshold. Bucket probes are generated locally in each cell, so they are never shuffled.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    posexplode,
    sequence,
    when,
)

from starsift.functions.draws import random_int
from starsift.llm.batches import (
    Batches,
    map_partitions,
    lengths_to_offsets,
    chunk_ranges,
)
from starsift.llm.components import Edges
from starsift.operators.joins import LookupTable
from starsift.sources.scratch import stage_to_parquet
from starsift.workers import map_batches

BLOCK_SIZE = 2**15

_BITS = 64
_GROUP_BITS = 16
_MIN_PARTITION_BITS = 21
_MIN_CELL_BITS = 4
_VISITORS_PER_MEMBER = 16
# Sentinel `spare` value that marks a fingerprint as a cell member rather than a query (visitor).
_MEMBER = -1
# Shuffling a fingerprint to a cell costs about as much as this many probes or candidate checks.
_CELL_PROBE_COST = 100
_PROBE_BUDGET_PER_TASK = 200_000
_VALUES_PER_BATCH = 500_000


def _bit_mask(bits: tuple[int, ...]) -> int:
    """Return a signed 64-bit integer with the given bits set."""
    return sum(-(1 << bit) if bit == _BITS - 1 else 1 << bit for bit in bits)


def _extract_bits(values: np.ndarray, bits: tuple[int, ...]) -> np.ndarray:
    return sum((values >> bit & 1) << position for position, bit in enumerate(bits))


@cache
def _flip_masks(bits: tuple[int, ...], threshold: int) -> np.ndarray:
    """Return all XOR masks that flip at most `threshold` of the given bits."""
    subsets = (
        subset for count in range(threshold + 1) for subset in combinations(bits, count)
    )
    return np.fromiter(map(_bit_mask, subsets), np.int64)


def _count_flip_masks(bits: tuple[int, ...], distance: int) -> np.ndarray:
    """Count the masks that `_flip_masks` returns for each threshold from 0 to `distance`."""
    return np.cumsum([math.comb(len(bits), count) for count in range(distance + 1)])


def _split_into_chunks(values: np.ndarray, fanout: int) -> list[np.ndarray]:
    """Split values into chunks whose size stays bounded when replicated `fanout` times."""
    chunk_size = max(_VALUES_PER_BATCH // fanout, 1)
    return [
        values[start : start + chunk_size]
        for start in range(0, len(values), chunk_size)
    ]


def _bit_correlations(fingerprints: DataFrame, count: int) -> np.ndarray:
    """Compute the absolute correlation between each pair of bits across all fingerprints."""

    def count_cooccurrences(batch: pa.RecordBatch) -> pa.RecordBatch:
        bits = (
            batch["fingerprint"].to_numpy() >> np.arange(_BITS)[:, None] & 1
        ).astype(bool)
        bitmaps = np.packbits(bits, axis=1)
        pair_counts = [
            np.bitwise_count(bitmap & bitmaps).sum(axis=1, dtype=np.int64)
            for bitmap in bitmaps
        ]
        return pa.record_batch(
            {"cell": np.arange(_BITS**2), "both": np.concatenate(pair_counts)}
        )

    partial_counts = map_batches(
        fingerprints, count_cooccurrences, "cell long, both long"
    )
    totals = (
        partial_counts.groupBy("cell")
        .agg(F.sum("both").alias("both"))
        .toArrow()
        .sort_by("cell")
    )
    moments = totals["both"].to_numpy().reshape(_BITS, _BITS) / count
    covariances = moments - np.outer(moments.diagonal(), moments.diagonal())
    std_devs = np.sqrt(np.maximum(covariances.diagonal(), 1e-12))
    return np.abs(covariances) / np.outer(std_devs, std_devs)


def group_correlated_bits(
    correlations: np.ndarray, bits: tuple[int, ...], n_groups: int
) -> list[tuple]:
    """Split bits evenly into groups, each built greedily from the most correlated remaining pair."""
    unassigned, groups = list(bits), []
    affinity = correlations * (1 - np.eye(len(correlations)))
    for remaining in range(n_groups, 0, -1):
        size = math.ceil(len(unassigned) / remaining)
        group = [
            unassigned.pop(
                affinity[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < size:
            group.append(
                unassigned.pop(affinity[np.ix_(unassigned, group)].sum(axis=1).argmax())
            )
        groups.append(tuple(sorted(group)))
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds, per partition and query, that guarantee full recall.

    Uses dynamic programming. `costs[p, t + 1, q]` is the cost of threshold t on partition p for
    query q, for t from -1 up to the search distance.
    """
    n_partitions, n_choices, n_queries = costs.shape
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        total_costs = np.full((n_choices, n_choices, n_queries), np.inf)
        for choice in range(n_choices):
            total_costs[choice:, choice] = (
                min_costs[: n_choices - choice] + cost[choice]
            )
        min_costs = total_costs.min(axis=1)
        backpointers.append(total_costs.argmin(axis=1))
    allocations = np.empty((n_partitions, n_queries), np.int64)
    allocations[0] = n_choices - 1
    for partition in range(n_partitions - 1, 0, -1):
        allocations[partition] = backpointers[partition - 1][
            allocations[0], np.arange(n_queries)
        ]
        allocations[0] -= allocations[partition]
    return allocations - 1


@dataclass(frozen=True)
class Layout:
    """The bit partitions and the statistics used to estimate their candidate counts.

    A partition consists of groups of at most 16 bits. `shares[group][d, v]` is the exact fraction
    of fingerprints that differ from value v in d bits of that group, and `shares` takes a few
    megabytes at most. A partition's `cell_bits` are its least correlated bits, because those
    spread skewed data across the most cells.
    """

    count: int
    distance: int
    groups: dict[tuple, list[tuple]]
    shares: dict[tuple, np.ndarray]
    cell_bits: dict[tuple, tuple]

    @classmethod
    def fit(
        cls, fingerprints: DataFrame, count: int, distance: int, partitions: int
    ) -> "Layout":
        correlations = _bit_correlations(fingerprints, count)
        groups = {
            bits: group_correlated_bits(
                correlations, bits, math.ceil(len(bits) / _GROUP_BITS)
            )
            for bits in group_correlated_bits(
                correlations, tuple(range(_BITS)), partitions
            )
        }
        all_groups = [
            group for partition_groups in groups.values() for group in partition_groups
        ]
        values = array(
            *(col("fingerprint").bitwiseAND(_bit_mask(group)) for group in all_groups)
        )
        histogram = (
            fingerprints.select(posexplode(values))
            .groupBy("pos", "col")
            .count()
            .toArrow()
        )
        group_ids, group_values, value_counts = (
            column.to_numpy() for column in histogram.columns
        )
        shares = {}
        for group_id, group in enumerate(all_groups):
            fractions = shares[group] = np.zeros(
                (distance + 1, 2 ** len(group)), np.float32
            )
            in_group = group_ids == group_id
            fractions[0, _extract_bits(group_values[in_group], group)] = (
                value_counts[in_group] / count
            )
            for bit in range(len(group)):
                fractions[1:] += fractions[
                    :-1, np.arange(fractions.shape[1]) ^ 1 << bit
                ]
        # Rank constant bits last: they have zero correlation, even with themselves, but split no data.
        dependence = np.where(
            correlations.diagonal() > 0.5, correlations.sum(axis=1), np.inf
        )
        n_cell_bits = max((count // BLOCK_SIZE).bit_length(), _MIN_CELL_BITS)
        cell_bits = {
            bits: tuple(sorted(bits, key=dependence.item)[:n_cell_bits])
            for bits in groups
        }
        return cls(count, distance, groups, shares, cell_bits)

    def candidates(self, values: np.ndarray, partition: tuple) -> np.ndarray:
        """Estimate candidate counts for each threshold from 0 up, assuming independent groups."""
        joint, *marginals = (
            self.shares[g][:, _extract_bits(values, g)] for g in self.groups[partition]
        )
        for marginal in marginals:
            joint = np.stack(
                [
                    (joint[: d + 1] * marginal[d::-1]).sum(axis=0)
                    for d in range(len(marginal))
                ]
            )
        return self.count * joint.cumsum(axis=0, dtype=np.float64)

    def thresholds(self, values: np.ndarray) -> np.ndarray:
        """Return each fingerprint's threshold for each partition."""
        costs = np.zeros((len(self.groups), self.distance + 2, len(values)))
        for cost, partition in zip(costs, self.groups, strict=True):
            bucket_probes = _count_flip_masks(partition, self.distance)
            cell_probes = _count_flip_masks(self.cell_bits[partition], self.distance)
            cost[1:] = (
                self.candidates(values, partition)
                + (bucket_probes + _CELL_PROBE_COST * cell_probes)[:, None]
            )
        return allocate_thresholds(costs)

    def entries(self, values: np.ndarray) -> Iterator[tuple]:
        """Emit each fingerprint as a member of its own cells and as a query to those it probes.

        Yields bounded batches of (partition index, cells, threshold remaining after the cell bit
        flips, fingerprints). All four are NumPy-broadcastable to a common shape.
        """
        partitions = zip(self.cell_bits.values(), self.thresholds(values), strict=True)
        for partition_index, (bits, thresholds) in enumerate(partitions):
            yield partition_index, values & _bit_mask(bits), _MEMBER, values
            for threshold in np.unique(thresholds[thresholds >= 0]):
                flips = _flip_masks(bits, threshold)
                remaining_thresholds = threshold - np.bitwise_count(
                    flips.view(np.uint64)
                )
                for chunk in _split_into_chunks(
                    values[thresholds == threshold, None], len(flips)
                ):
                    yield partition_index, (
                        chunk & _bit_mask(bits)
                    ) ^ flips, remaining_thresholds, chunk


def _build_tiles(fingerprints: DataFrame, layout: Layout) -> DataFrame:
    """Assign each cell's members and queries to tiles of bounded size.

    Both sides of a skewed cell are salted into blocks, with one tile per (member, query) block pair.
    """

    def generate_entries(batches: Batches) -> Batches:
        for batch in batches:
            for columns in layout.entries(batch["fingerprint"].to_numpy()):
                flat_columns = [
                    column.ravel() for column in np.broadcast_arrays(*columns)
                ]
                yield pa.record_batch(
                    flat_columns, ["part", "cell", "spare", "fingerprint"]
                )

    def assign_blocks(count_col: str, is_salted_side: Column) -> Column:
        n_blocks = greatest(count_col, lit(1))
        salt = array(random_int(n_blocks, "fingerprint"))
        return explode(
            when(is_salted_side, salt).otherwise(sequence(lit(0), n_blocks - 1))
        )

    schema = "part long, cell long, spare long, fingerprint long"
    entries = map_partitions(fingerprints, generate_entries, schema)
    is_member = col("spare") == _MEMBER
    block_counts = entries.groupBy("part", "cell").agg(
        ceil(count_if(is_member) / BLOCK_SIZE).alias("member_blocks"),
        ceil(count_if(~is_member) / BLOCK_SIZE / _VISITORS_PER_MEMBER).alias(
            "visitor_blocks"
        ),
    )
    return (
        LookupTable(block_counts.filter("member_blocks > 1 OR visitor_blocks > 1"))
        .join(entries, ["part", "cell"], ["fingerprint"], "left")
        .withColumn("member_block", assign_blocks("member_blocks", is_member))
        .withColumn("visitor_block", assign_blocks("visitor_blocks", ~is_member))
        .drop("member_blocks", "visitor_blocks")
    )


def _generate_candidate_pairs(
    tile: pa.Table, bucket_bits: tuple[int, ...]
) -> Iterator[Edges]:
    """Pair each query with the members of the buckets it probes, in batches of bounded size."""
    values = tile["fingerprint"].to_numpy()
    remaining_thresholds = tile["spare"].to_numpy()
    members = values[remaining_thresholds == _MEMBER]
    mask = _bit_mask(bucket_bits)
    members = members[np.argsort(members & mask)]
    buckets, bucket_starts, bucket_sizes = np.unique(
        members & mask, return_index=True, return_counts=True
    )
    for threshold in range(remaining_thresholds.max() + 1):
        flips = _flip_masks(bucket_bits, threshold)
        for chunk in _split_into_chunks(
            values[remaining_thresholds == threshold], len(flips)
        ):
            matches = pc.index_in(
                ((chunk[:, None] & mask) ^ flips).ravel(), pa.array(buckets)
            )
            queries = chunk[np.flatnonzero(matches.is_valid()) // len(flips)]
            bucket_indices = matches.drop_null().to_numpy()
            counts = bucket_sizes[bucket_indices]
            offsets = lengths_to_offsets(counts)
            shifts = bucket_starts[bucket_indices] - offsets[:-1]
            for start, stop in chunk_ranges(offsets, _VALUES_PER_BATCH):
                probe_indices = np.arange(start, stop).repeat(counts[start:stop])
                member_indices = (
                    np.arange(offsets[start], offsets[stop]) + shifts[probe_indices]
                )
                yield queries[probe_indices], members[member_indices]


def _filter_by_distance(candidates: Iterator[Edges], distance: int) -> Iterator[Edges]:
    for left, right in candidates:
        is_match = (left > right) & (
            np.bitwise_count((left ^ right).view(np.uint64)) <= distance
        )
        yield left[is_match], right[is_match]


def find_hamming_edges(
    fingerprints: DataFrame,
    distance: int,
    partitions: int | None = None,
    condense: Callable[[Iterator[Edges]], Iterator[Edges]] = iter,
) -> DataFrame:
    """Return edges between `fingerprint` values within `distance` bits, with `one` > `other`.

    Every such pair appears at least once. Values are deduplicated and nulls are ignored. `condense`
    may reduce each tile's verified edges to a smaller set before they are emitted. By default
    there are two or three bit `partitions`, each wide enough for about one fingerprint per bucket.
    """
    distinct_df = stage_to_parquet(
        fingerprints.select("fingerprint").dropna().distinct()
    )
    count = distinct_df.count()
    if not count:
        return distinct_df.selectExpr("fingerprint AS one", "fingerprint AS other")
    partitions = partitions or max(
        _BITS // max(count.bit_length(), _MIN_PARTITION_BITS), 2
    )
    layout = Layout.fit(distinct_df, count, distance, partitions)
    bucket_bits = [
        tuple(sorted({*bits} - {*cell_bits}))
        for bits, cell_bits in layout.cell_bits.items()
    ]

    def search_tile(tile: pa.Table) -> pa.Table:
        candidates = _generate_candidate_pairs(
            tile, bucket_bits[tile["part"][0].as_py()]
        )
        edges = condense(_filter_by_distance(candidates, distance))
        return pa.table(
            list(np.hstack([np.zeros((2, 0), np.int64), *edges])), ["one", "other"]
        )

    # Rows are small but expensive to process, so size tasks by row count rather than bytes.
    n_cores = distinct_df.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(math.ceil(count / _PROBE_BUDGET_PER_TASK), n_cores)
    tile_keys = ["part", "cell", "member_block", "visitor_block"]
    tiles = _build_tiles(distinct_df.repartition(n_tasks), layout).repartition(
        n_tasks, *tile_keys
    )
    return tiles.groupBy(*tile_keys).applyInArrow(search_tile, "one long, other long")
