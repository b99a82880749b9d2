"""Hilbert curve sharding, which enables file skipping for filters on any clustering column."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, greatest, lit, struct

from starsift.concurrency import run_concurrently
from starsift.llm.frames import with_prefix_sums, pack_row_struct
from starsift.sources import outputs
from starsift.sources.scratch import stage_to_parquet
from starsift.workers import arrow_udf

BITS_PER_DIMENSION = 10

_MAX_BITS_PER_DIMENSION = 16
_OUTPUT_COLUMNS = ("curve_index", "shard", "slot")


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each point (Skilling, 2004). `cells` has one row per axis."""
    axes = cells.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit) & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros(axes.shape[1], np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits are a Gray code, which is decoded as it is read.
            index = index << 1 | (index ^ axis >> bit) & 1
    return index


def _bucket_index(offset_expr: str, total: int, num_buckets: int) -> Column:
    """Map an offset in [0, `total`) to an equal-width bucket, using decimals to avoid overflow."""
    return expr(
        f"CAST({offset_expr} AS DECIMAL(20)) * {num_buckets} DIV {max(total, 1)}"
    ).cast("int")


def _compute_cell_boundaries(rows: DataFrame, column: str, bits: int) -> pa.Table:
    """Compute the lower bound of each non-empty cell on an axis from exact value counts.

    A value's cell is its midrank scaled to the axis. This gives equal-frequency cells regardless
    of the distribution, and a low-cardinality column still spans the whole axis.
    """
    value_counts = stage_to_parquet(
        rows.groupBy(col(column).alias("value")).count().filter("value IS NOT NULL")
    )
    total = value_counts.agg(F.sum("count")).first()[0] or 0
    return (
        with_prefix_sums(value_counts, ["value"], {"below": col("count")})
        .groupBy(_bucket_index("below + count DIV 2", total, 2**bits).alias("cell"))
        .agg(F.min("value").alias("lowest"))
        .toArrow()
        .sort_by("cell")
    )


def _assign_cells(values: pa.Array, quantiles: pa.Table) -> np.ndarray:
    cells = np.zeros(len(values), np.int64)
    non_null_values = values.drop_null().to_numpy(zero_copy_only=False)
    bin_indices = (
        np.searchsorted(quantiles["lowest"].to_numpy(), non_null_values, "right") - 1
    )
    cells[values.is_valid().to_numpy(zero_copy_only=False)] = quantiles[
        "cell"
    ].to_numpy()[bin_indices]
    return cells


def assign_hilbert_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    tiebreak_cols: Sequence[str] = ("doc_id",),
    weight: str | None = None,
    bits: int = BITS_PER_DIMENSION,
) -> DataFrame:
    """Order rows by Hilbert index over `dimensions` and split them into `num_shards` ranges.

    Adds or replaces `curve_index`, `shard` and `slot` (the consecutive, zero-based row number
    within a shard). Dimensions may be numeric, string or temporal columns; nulls sort first. Shard
    sizes differ by at most one row. With a `weight` column, such as a size in bytes, each shard is
    instead within one row of its share of the total weight. Null weights and weights below 1 are
    treated as 1.

    Rows in the same cell are ordered by `tiebreak_cols` and may be split across shards, so a hot
    cell does not skew shards or tasks. Duplicate rows get adjacent slots, and empty input produces
    empty output.
    """
    if (
        num_shards < 1
        or not 0 < bits <= _MAX_BITS_PER_DIMENSION
        or not 0 < bits * len(dimensions) < 64
    ):
        raise ValueError(
            "Sharding needs a shard, and a curve of 1 to 63 bits, at most 16 an axis"
        )
    axes = {f"axis_{i}": name for i, name in enumerate(dimensions)}
    staged_df = stage_to_parquet(
        rows.select(
            pack_row_struct(rows, *_OUTPUT_COLUMNS),
            struct(*tiebreak_cols).alias("ties"),
            greatest(lit(1), col(weight) if weight else lit(1))
            .cast("long")
            .alias("mass"),
            *(col(name).alias(axis) for axis, name in axes.items()),
        )
    )
    total_weight = staged_df.agg(F.sum("mass")).first()[0] or 0
    boundaries = run_concurrently(
        rows.sparkSession,
        (partial(_compute_cell_boundaries, staged_df, axis, bits) for axis in axes),
    )

    @arrow_udf("long")
    def curve_index(*values: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(np.stack(list(map(_assign_cells, values, boundaries))), bits)
        )

    indexed_df = staged_df.select(
        "row", "ties", "mass", curve_index(*axes).alias("curve_index")
    )
    sharded_df = with_prefix_sums(
        indexed_df,
        ["curve_index", "ties"],
        {"rank": lit(1), "mass_before": col("mass")},
    ).withColumn("shard", _bucket_index("mass_before", total_weight, num_shards))
    shard_offsets = sharded_df.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    return sharded_df.join(broadcast(shard_offsets), "shard").selectExpr(
        "row.*", "curve_index", "shard", "rank - first_rank AS slot"
    )


def write_shards(
    sharded_df: DataFrame, dimensions: Sequence[str], output_path: str
) -> DataFrame:
    """Publish rows as Parquet in Hilbert order, partitioned by shard, and return the manifest.

    Each file covers a contiguous range of the curve, so Parquet statistics allow pruning on every
    dimension. The stored manifest lists each `file` with its `shard`, `n_rows`, and per-dimension
    `min` and `max`.
    """
    spark = sharded_df.sparkSession
    with outputs.publish(spark, output_path) as version_path:
        sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
            "shard", "slot"
        )
        sorted_df.write.partitionBy("shard").parquet(f"{version_path}/shards")
        written_df = spark.read.schema(sharded_df.schema).parquet(
            f"{version_path}/shards"
        )
        manifest = written_df.groupBy(
            "shard", col("_metadata.file_path").alias("file")
        ).agg(
            count("*").alias("n_rows"),
            struct(*(F.min(name).alias(name) for name in dimensions)).alias("min"),
            struct(*(F.max(name).alias(name) for name in dimensions)).alias("max"),
        )
        return outputs.write_and_reload(manifest, f"{version_path}/files")
