"""Exact and approximate k-nearest-neighbour joins on dense vectors.

Each task compares a bounded block of query points (`seekers`) with a block of candidates
(`members`) by matrix multiplication and emits only the top k per query, so the full set of pairs is
never materialised as rows. Each search runs the same steps regardless of input size.

The exact search partitions a scope into blocks and persists each once. A task holds one query
block, streams all candidate blocks and keeps a running top k, so memory use is constant and nothing
is written per pair of blocks. Reads and computation are quadratic, as no exact method prunes
effectively in hundreds of dimensions.

The approximate search partitions the space into cells around k-means centroids, with the number of
cells growing as the square root of the row count. Each query probes its nearest cells, and the
number of probes is calibrated by an exact search on a sample. Nearby cells form a group
(`district`) of about one block, and a query is sent once to each group that it probes.
"""

import json
import logging
import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    from_json,
    least,
    lit,
    percentile,
    sequence,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starsift.functions.draws import random_int, random_uniform, shuffle_key
from starsift.functions.vectors import divide_vector, vector_sum
from starsift.matrices import matrix_view, to_matrix
from starsift.operators.ordering import top_per_group
from starsift.operators.sampling import lookup_by_stratum
from starsift.sources.scratch import checkpoint
from starsift.sources.tables import create_local_df
from starsift.workers import arrow_udf, ship_package

logger = logging.getLogger(__name__)

BLOCK_ROWS = 32_768
# A sample of this size estimates a recall near 0.96 to within about 0.01.
AUDIT_ROWS = 400
MAX_CENTROID_BYTES = 512 * 2**20

# The exact search compares two whole blocks at a time, so its blocks are smaller by this factor.
_EXACT_SEARCH_SPLITS = 4
_SAMPLE_PER_CELL = 256
_SEED_SAMPLES_PER_CELL = 16
_K_MEANS_STEPS = 3
_BATCH_ROWS = 512
_STRIPES = 128
_CANDIDATE_SCHEMA = pa.schema(
    {
        "review_id": pa.int64(),
        "scope": pa.string(),
        "cell_rank": pa.int32(),
        "neighbour_id": pa.int64(),
        "distance": pa.float64(),
    }
)


def _batch_slices(count: int) -> list[slice]:
    return [slice(start, start + _BATCH_ROWS) for start in range(0, count, _BATCH_ROWS)]


def _squared_distances(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    squared = (-2 * first) @ second.T
    squared += np.einsum("ij,ij->i", first, first)[:, None]
    squared += np.einsum("ij,ij->i", second, second)
    return squared


def _order_centroids_by_proximity(centroids: np.ndarray) -> Iterator[int]:
    """Yield all centroid indices, greedily choosing the closest to any centroid already yielded."""
    sq_norms = np.einsum("ij,ij->i", centroids, centroids)
    min_distances = np.full(len(centroids), np.inf)
    remaining = np.arange(len(centroids))
    while len(remaining):
        cell = int(remaining[min_distances[remaining].argmin()])
        yield cell
        remaining = remaining[remaining != cell]
        min_distances = np.minimum(
            min_distances, sq_norms + sq_norms[cell] - 2 * (centroids @ centroids[cell])
        )


class _Cells:
    """Broadcast cell centroids per scope, built from rows with `scope`, `cell` and `embedding`."""

    def __init__(self, centroids: DataFrame):
        table = centroids.select("scope", "cell", "embedding").toArrow().sort_by("cell")
        self.count = table.num_rows
        self._shared = centroids.sparkSession.sparkContext.broadcast(
            {
                scope: to_matrix(table.filter(pc.field("scope") == scope)["embedding"])
                for scope in table["scope"].unique().to_pylist()
            }
        )

    @classmethod
    def fit(cls, points: DataFrame, sizes: dict[str, int]) -> "_Cells":
        """Run distributed k-means on a deterministic sample of a few hundred rows per cell."""
        cell_counts = {
            scope: math.ceil(math.sqrt(size)) for scope, size in sizes.items()
        }
        centroid_bytes = (
            8
            * sum(cell_counts.values())
            * points.select(F.size("embedding")).first()[0]
        )
        if centroid_bytes > MAX_CENTROID_BYTES:
            raise ValueError(
                f"The cell centres would take {centroid_bytes} bytes in every task"
            )
        cells_per_row = lookup_by_stratum(
            "scope", {scope: cell_counts[scope] / sizes[scope] for scope in sizes}
        )
        sample_key = random_uniform("review_id") / cells_per_row
        sample = checkpoint(points.where(sample_key < _SAMPLE_PER_CELL))
        row_number = F.row_number().over(
            Window.partitionBy("scope").orderBy(sample_key)
        )
        seed_points = sample.where(sample_key < _SEED_SAMPLES_PER_CELL).withColumn(
            "cell", row_number
        )
        cells = cls(
            seed_points.where(col("cell") <= lookup_by_stratum("scope", cell_counts))
        )
        mean = divide_vector(vector_sum("embedding"), F.count("*"))
        for _ in range(_K_MEANS_STEPS):
            assigned_df = sample.withColumn("cell", cells.nearest(1)[0])
            cells = cls(
                assigned_df.groupBy("scope", "cell").agg(mean.alias("embedding"))
            )
        return cells

    def districts(self, members: DataFrame) -> Column:
        """Group nearby cells and return an array column of each cell's group in the row's scope."""
        row_counts = members.groupBy("scope", "cell").count().collect()
        cell_sizes = {(scope, cell): size for scope, cell, size in row_counts}
        cell_groups = {}
        for scope, centroids in self._shared.value.items():
            cell_groups[scope], group_id, group_size = [0] * len(centroids), 0, 0
            for cell in _order_centroids_by_proximity(centroids):
                size = cell_sizes.get((scope, cell), 0)
                if group_size + size > BLOCK_ROWS:
                    group_id, group_size = group_id + 1, 0
                cell_groups[scope][cell], group_size = group_id, group_size + size
        return from_json(lit(json.dumps(cell_groups)), "map<string, array<int>>")[
            col("scope")
        ]

    def nearest(self, count: Column | int) -> Column:
        """Return the indices of each row's `count` nearest cells, nearest first."""
        broadcast_centroids = self._shared

        @arrow_udf("array<int>")
        def find_nearest_cells(
            scopes: pa.Array, embeddings: pa.Array, counts: pa.Array
        ) -> pa.Array:
            vectors = to_matrix(embeddings)
            counts = counts.to_numpy()
            cells = [None] * len(vectors)
            for scope, centroids in broadcast_centroids.value.items():
                scope_rows = np.flatnonzero(
                    scopes.to_numpy(zero_copy_only=False) == scope
                )
                for rows in (
                    scope_rows[batch] for batch in _batch_slices(len(scope_rows))
                ):
                    centroid_distances = _squared_distances(vectors[rows], centroids)
                    for row, distances in zip(rows, centroid_distances, strict=True):
                        kth = min(counts[row], len(centroids)) - 1
                        candidates = np.flatnonzero(
                            distances <= np.partition(distances, kth)[kth]
                        )
                        ranked = candidates[
                            np.argsort(distances[candidates], kind="stable")
                        ]
                        cells[row] = ranked[: kth + 1].astype(np.int32)
            return pa.array(cells, pa.list_(pa.int32()))

        return find_nearest_cells("scope", "embedding", lit(count))


def _augment_vectors(
    vectors: np.ndarray, origin: np.ndarray, scale: float
) -> np.ndarray:
    """Centre and scale vectors as float32, appending the squared norm and a constant 1 to each."""
    augmented = np.ones((len(vectors), vectors.shape[1] + 2), np.float32)
    for batch in _batch_slices(len(vectors)):
        augmented[batch, :-2] = (vectors[batch] - origin) / scale
    augmented[:, -2] = np.einsum("ij,ij->i", augmented[:, :-2], augmented[:, :-2])
    return augmented


def _find_candidate_pairs(
    queries: np.ndarray, targets: np.ndarray, count: int, radii: np.ndarray
) -> Iterator[tuple]:
    """Yield query and target indices that include each query's `count` nearest within its radius.

    A float32 matrix product estimates all distances, and pairs that cannot be ruled out given the
    rounding error are kept. The minima over a few strided subsets of the targets give an upper
    bound on the k-th nearest distance.
    """
    origin = np.median(targets[:_STRIPES].astype(np.float64), axis=0)
    extrema = [
        reducer(vectors, axis=0)
        for vectors in (queries, targets)
        for reducer in (np.min, np.max)
    ]
    scale = np.abs(extrema - origin).max() or 1.0
    precision = np.finfo(np.float32)
    tolerance = 10 * (targets.shape[1] + 4) * precision.eps
    targets, num_stripes = _augment_vectors(targets, origin, scale), min(
        len(targets), max(_STRIPES, count)
    )
    estimates = np.empty((min(len(queries), _BATCH_ROWS), len(targets)), np.float32)
    for batch in _batch_slices(len(queries)):
        query_batch = _augment_vectors(queries[batch], origin, scale)
        factors = np.column_stack(
            [-2 * query_batch[:, :-2], query_batch[:, -1], query_batch[:, -2]]
        )
        squared = np.matmul(factors, targets.T, out=estimates[: len(query_batch)])
        striped = squared[:, : len(targets) // num_stripes * num_stripes].reshape(
            len(squared), -1, num_stripes
        )
        bound = np.sort(striped.min(axis=1))[:, min(count, num_stripes) - 1]
        bound = np.minimum(bound, np.square(radii[batch] / scale)).astype(np.float32)
        bound += tolerance * (np.abs(bound) + query_batch[:, -2]) + precision.tiny
        rows, columns = np.divmod(
            np.flatnonzero(squared <= bound[:, None]), len(targets)
        )
        yield rows + batch.start, columns


def _kth_neighbour_distances(
    query_ids: np.ndarray, closest: pa.Table, count: int
) -> np.ndarray:
    """Return each query's k-th neighbour distance in a `_top_k_local` result, or inf if absent."""
    ids = closest["review_id"].to_numpy()
    start, end = (ids.searchsorted(query_ids, side) for side in ("left", "right"))
    distances = np.append(closest["distance"].to_numpy(), np.inf)
    return distances[np.where(end - start == count, end - 1, -1)]


def _find_nearest_in_block(
    seekers: pa.Table, members: pa.Table, count: int, closest: pa.Table | None = None
) -> pa.Table:
    """Return each query's `count` nearest candidates by exact distance, excluding self-matches.

    Candidates farther away than a query's current k-th neighbour in `closest` may be pruned.
    """
    if not seekers.num_rows or not members.num_rows:
        return _CANDIDATE_SCHEMA.empty_table()
    queries = matrix_view(seekers["embedding"])
    targets = matrix_view(members["embedding"])
    query_ids = seekers["review_id"].to_numpy()
    target_ids = members["review_id"].to_numpy()
    radii = (
        _kth_neighbour_distances(query_ids, closest, count)
        if closest
        else np.full(len(queries), np.inf)
    )
    matches = []
    for rows, columns in _find_candidate_pairs(queries, targets, count + 1, radii):
        not_self = query_ids[rows] != target_ids[columns]
        rows, columns = rows[not_self], columns[not_self]
        distances = np.empty(len(rows))
        for batch in _batch_slices(len(rows)):
            diffs = np.subtract(
                queries[rows[batch]], targets[columns[batch]], dtype=np.float64
            )
            distances[batch] = np.linalg.norm(diffs, axis=1)
        order = np.lexsort((target_ids[columns], distances, rows))
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < count]
        matches.append((rows[top_k], target_ids[columns[top_k]], distances[top_k]))
    rows, neighbour_ids, distances = map(np.concatenate, zip(*matches, strict=True))
    return (
        seekers.select(["review_id", "scope", "cell_rank"])
        .take(rows)
        .append_column("neighbour_id", pa.array(neighbour_ids))
        .append_column("distance", pa.array(distances))
    )


def _top_k_local(candidates: list[pa.Table], count: int) -> pa.Table:
    """Keep each query's `count` nearest candidates, like `_top_k_neighbours` but within one task."""
    ranked = pa.concat_tables(
        table.cast(_CANDIDATE_SCHEMA) for table in candidates
    ).sort_by(
        [(name, "ascending") for name in ("review_id", "distance", "neighbour_id")]
    )
    ids = ranked["review_id"].to_numpy()
    return ranked.filter(np.arange(len(ids)) - ids.searchsorted(ids) < count)


def _find_nearest_in_cells(
    seekers: pa.Table, members: pa.Table, count: int
) -> pa.Table:
    """Return each query's `count` nearest candidates in its `cells`, excluding self-matches."""
    closest = [_CANDIDATE_SCHEMA.empty_table()]
    if not seekers.num_rows or not members.num_rows:
        return closest[0]
    probe_lists = seekers["cells"].combine_chunks()
    member_cells = members["cell"].to_numpy()
    probed_cells = probe_lists.flatten().to_numpy()
    query_indices = pc.list_parent_indices(probe_lists).to_numpy()
    seekers = seekers.drop_columns("cells")
    for cell in np.unique(member_cells):
        probes = np.flatnonzero(probed_cells == cell)
        ranks = pa.array(
            probes - query_indices.searchsorted(query_indices[probes]), pa.int32()
        )
        query_mask = np.bincount(query_indices[probes], minlength=seekers.num_rows) > 0
        cell_queries = seekers.filter(query_mask).append_column("cell_rank", ranks)
        closest.append(
            _find_nearest_in_block(
                cell_queries, members.filter(member_cells == cell), count
            )
        )
        if sum(map(len, closest)) > 4 * count * seekers.num_rows:
            closest = [_top_k_local(closest, count)]
    return _top_k_local(closest, count)


def _block_counts(probes: DataFrame, members: DataFrame) -> list[tuple]:
    """Return the number of query blocks and candidate blocks for each probed cell group."""
    group_cols = ["scope", "district"]
    row_counts = (
        probes.select(*group_cols, lit(True).alias("visit"))
        .unionByName(members.select(*group_cols, lit(False).alias("visit")))
        .groupBy(*group_cols)
        .agg(count_if("visit").alias("seekers"), count_if(~col("visit")))
        .collect()
    )
    return [
        (
            scope,
            group_id,
            math.ceil(num_queries / BLOCK_ROWS),
            math.ceil(num_members / BLOCK_ROWS),
        )
        for scope, group_id, num_queries, num_members in row_counts
        if num_queries and num_members
    ]


def _search_cells(
    seekers: DataFrame, members: DataFrame, cell_groups: Column, count: int
) -> DataFrame:
    """Return the nearest candidates in each query's `cells`, from every block of the probed groups."""
    spark = seekers.sparkSession
    probed_groups = array_distinct(transform("cells", lambda cell: cell_groups[cell]))
    probes = seekers.withColumn("district", explode(probed_groups))
    members = members.withColumn("district", cell_groups[col("cell")])
    block_counts = _block_counts(probes, members)
    num_pairs = sum(
        query_blocks * member_blocks for *_, query_blocks, member_blocks in block_counts
    )
    num_partitions = max(spark.sparkContext.defaultParallelism, 2 * num_pairs)
    cogroup_keys = ["scope", "district", "seeker_block", "member_block"]

    def group_by_block_pair(
        side: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        """Assign each row to one block on its side and replicate it for every block on the other."""
        schema = "scope string, district int, seeker_block bigint, member_block bigint"
        paired_df = (
            side.join(
                broadcast(create_local_df(spark, block_counts, schema)),
                ["scope", "district"],
            )
            .withColumn(block_col, random_int(col(block_col), "review_id") + 1)
            .withColumn(other_block_col, explode(sequence(lit(1), other_block_col)))
        )
        # Both sides share a lineage, so re-alias the columns to avoid ambiguity in the cogroup.
        return (
            paired_df.toDF(*paired_df.columns)
            .repartition(num_partitions, *cogroup_keys)
            .groupBy(*cogroup_keys)
        )

    def search_block_pair(query_block: pa.Table, member_block: pa.Table) -> pa.Table:
        return _find_nearest_in_cells(query_block, member_block, count)

    ship_package(spark)
    return (
        group_by_block_pair(probes, "seeker_block", "member_block")
        .cogroup(group_by_block_pair(members, "member_block", "seeker_block"))
        .applyInArrow(search_block_pair, from_arrow_schema(_CANDIDATE_SCHEMA))
    )


def _top_k_neighbours(candidates: DataFrame, count: int) -> DataFrame:
    return top_per_group(candidates, ["review_id"], ["distance", "neighbour_id"], count)


def _limit_duplicate_vectors(points: DataFrame, count: int) -> DataFrame:
    """Keep the `count` + 1 smallest ids per duplicate vector, as no others can be neighbours."""
    vector_key = [col("scope"), xxhash64("embedding"), F.hash("embedding")]
    return checkpoint(
        top_per_group(points, vector_key, ["review_id"], count + 1).drop("place")
    )


def _flag_eligible_neighbours(block: pa.Table, count: int) -> pa.Table:
    """Flag as `eligible` the rows of one block that `_limit_duplicate_vectors` would keep."""
    block = block.sort_by([("vector_hash", "ascending"), ("review_id", "ascending")])
    vectors = matrix_view(block["embedding"])
    indices = np.arange(block.num_rows)
    is_run_start = np.append(True, (vectors[1:] != vectors[:-1]).any(axis=1))
    eligible = indices - np.maximum.accumulate(indices * is_run_start) <= count
    return block.append_column("eligible", pa.array(eligible))


def _filter_eligible(block: pa.Table) -> pa.Table:
    """Return the `eligible` rows of a block, avoiding a copy when all rows are eligible."""
    return (
        block if pc.all(block["eligible"]).as_py() else block.filter(block["eligible"])
    )


def _persist_blocks(points: DataFrame, size: int, count: int) -> RDD:
    """Persist a scope's `size` points to disk as pickled Arrow tables, one per partition."""

    def serialise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if non_empty := [batch for batch in batches if batch.num_rows]:
            block = _flag_eligible_neighbours(pa.Table.from_batches(non_empty), count)
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    num_blocks = math.ceil(size * _EXACT_SEARCH_SPLITS / BLOCK_ROWS)
    if num_blocks > 1:
        num_blocks += -num_blocks % points.sparkSession.sparkContext.defaultParallelism
    partitioned_df = points.repartition(num_blocks, "review_id").select(
        "review_id",
        "scope",
        "embedding",
        "wanted",
        lit(0).alias("cell_rank"),
        xxhash64("embedding").alias("vector_hash"),
    )
    blocks_rdd = partitioned_df.mapInArrow(serialise_partition, "block binary").rdd
    return blocks_rdd.map(lambda row: row.block).persist(StorageLevel.DISK_ONLY)


def _search_exact(points: DataFrame, count: int) -> DataFrame:
    def search_partition(block_pairs: Iterator[tuple[bytes, bytes]]) -> Iterator[tuple]:
        closest = _CANDIDATE_SCHEMA.empty_table()
        queries = None
        for query_block, member_block in block_pairs:
            if queries is None:
                queries = pickle.loads(query_block)
            matches = _find_nearest_in_block(
                queries, _filter_eligible(pickle.loads(member_block)), count, closest
            )
            closest = _top_k_local([closest, matches], count)
        return zip(*closest.to_pydict().values(), strict=True)

    spark = points.sparkSession
    sc = points.sparkSession.sparkContext
    ship_package(spark)
    points = points.fillna({"wanted": False})
    block_rdds = {
        (scope, is_query): _persist_blocks(
            points.where((col("scope") == scope) & (col("wanted") == is_query)),
            size,
            count,
        )
        for scope, is_query, size in points.groupBy("scope", "wanted").count().collect()
    }

    def search_scope(scope: str) -> RDD:
        members = sc.union(
            [
                blocks
                for (block_scope, _), blocks in block_rdds.items()
                if block_scope == scope
            ]
        )
        # RDD.cartesian streams its right side, whereas a join would shuffle or buffer it.
        return (
            block_rdds[scope, True]
            .cartesian(members.coalesce(1))
            .mapPartitions(search_partition)
        )

    try:
        sc.union(list(block_rdds.values())).count()
        scope_results = [
            search_scope(scope) for scope, is_query in block_rdds if is_query
        ]
        neighbours_rdd = sc.union(scope_results or [sc.emptyRDD()])
        schema = from_arrow_schema(_CANDIDATE_SCHEMA)
        return checkpoint(
            spark.createDataFrame(neighbours_rdd, schema, verifySchema=False)
        )
    finally:
        for blocks in block_rdds.values():
            blocks.unpersist()


def _search_approximate(
    points: DataFrame, sizes: dict[str, int], count: int, recall: float
) -> DataFrame:
    cells = _Cells.fit(points, sizes)
    queries = points.where("wanted")
    members = _limit_duplicate_vectors(
        points.withColumn("cell", cells.nearest(1)[0]), count
    )
    cell_groups = cells.districts(members)
    calibration_sample = top_per_group(
        queries, ["scope"], [shuffle_key("scope", "review_id")], AUDIT_ROWS
    )

    def search(df: DataFrame, num_probes: Column | int) -> DataFrame:
        assigned_df = checkpoint(df.withColumn("cells", cells.nearest(num_probes)))
        return _top_k_neighbours(
            _search_cells(assigned_df, members, cell_groups, count), count
        )

    ground_truth = search(calibration_sample, cells.count)
    required_probes = ground_truth.groupBy("scope").agg(
        ceil(percentile("cell_rank", recall)) + 1
    )
    probe_counts = dict.fromkeys(sizes, 1) | dict(required_probes.collect())
    logger.info(
        "Cells searched per review, by scope: %s of %d in all",
        probe_counts,
        cells.count,
    )
    neighbours_df = checkpoint(
        search(queries, lookup_by_stratum("scope", probe_counts))
    )
    # Fall back to searching all cells for the few queries that found too few neighbours.
    is_last_rank = col("place") == least(
        lit(count), lookup_by_stratum("scope", sizes) - 1
    )
    incomplete_df = checkpoint(
        queries.join(neighbours_df.where(is_last_rank), "review_id", "left_anti")
    )
    if incomplete_df.isEmpty():
        return neighbours_df
    return neighbours_df.join(incomplete_df, "review_id", "left_anti").unionByName(
        search(incomplete_df, cells.count)
    )


def nearest_neighbours(
    points: DataFrame, count: int, recall: float | None = None
) -> DataFrame:
    """Find the `count` nearest other points in the same `scope` for each point flagged `wanted`.

    Points also require a unique `review_id` and a finite `embedding`. `scope` should have low
    cardinality, such as a class label. The result has `review_id`, `scope`, `place` (the rank),
    `neighbour_id` and the Euclidean `distance`, with ties broken by the smaller id. The search is
    exact unless `recall` gives the target fraction of true neighbours to find in each scope.
    """
    sizes = dict(points.groupBy("scope").count().collect())
    if not sizes:
        neighbours_df = _top_k_neighbours(
            points.sparkSession.createDataFrame(_CANDIDATE_SCHEMA.empty_table()), count
        )
    elif recall is None:
        neighbours_df = _top_k_neighbours(_search_exact(points, count), count)
    else:
        neighbours_df = _search_approximate(points, sizes, count, recall)
    return neighbours_df.select(
        "review_id", "scope", "place", "neighbour_id", "distance"
    )
