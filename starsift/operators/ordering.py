"""Running totals and rank lookups that never sort a whole group in one task."""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
)

from starsift.operators.joins import collect_if_small
from starsift.sources.scratch import checkpoint
from starsift.sources.tables import create_local_df

_MAX_KEY_RANGES = 1_000_000
_FIRST_PASS_BITS = 10
_LATER_PASS_BITS = 12


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    bucket: Column | None,
    totals: Mapping[str, str],
) -> DataFrame:
    """Add running sums within each group, up to and including each row.

    `totals` maps each output column to the column it sums. `bucket` must be non-decreasing in
    `order_col`, and neither it nor the group columns may be null. Each bucket is summed separately
    and then offset by the total of the preceding buckets. The input is scanned twice. If no evenly
    distributed bucket expression is known, pass None to range-partition the rows into buckets of
    roughly equal size.
    """
    if bucket is None:
        partitioned_df = df.repartitionByRange(*group_cols, order_col)
        df = checkpoint(partitioned_df.withColumn("_bucket", spark_partition_id()))
    else:
        df = df.withColumn("_bucket", bucket)
    bucket_keys = [*group_cols, "_bucket"]
    preceding_buckets = (
        Window.partitionBy(*group_cols)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within_bucket = (
        Window.partitionBy(*bucket_keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = (
        df.groupBy(*bucket_keys)
        .agg(*(F.sum(source).alias(name) for name, source in totals.items()))
        .withColumns(
            {
                name: coalesce(F.sum(name).over(preceding_buckets), lit(0))
                for name in totals
            }
        )
    )
    return df.join(offsets, bucket_keys).select(
        *df.drop("_bucket").columns,
        *(
            (col(name) + F.sum(source).over(within_bucket)).alias(name)
            for name, source in totals.items()
        ),
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[Column | str],
    order_cols: Sequence[Column | str],
    count: int,
) -> DataFrame:
    """Return the first `count` rows of each group, with their 1-based rank in `place`.

    For a `count` of up to 1,000, Spark applies the per-group limit before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("place", rank).filter(col("place") <= count)


class _KeyRange(NamedTuple):
    """An inclusive key range and its row count."""

    low: int
    high: int
    rows: int


class RankFinder:
    """Finds the exact n-th smallest key of each stratum without shuffling the input rows.

    The stratum column should have low cardinality, such as a label. Keys are 64-bit integers,
    unique within a stratum. Each pass builds a histogram of a few thousand key ranges and the next
    refines only the range containing the target rank, so a trillion random keys take four passes
    over two columns. `sizes` holds the row count per stratum.
    """

    def __init__(self, df: DataFrame, stratum_col: str, key: Column):
        self._keys = df.select(
            col(stratum_col).alias("stratum"), key.alias("key")
        ).dropna()
        self._spans = self._count_spans(
            self._keys, "stratum", shiftright("key", 64 - _FIRST_PASS_BITS)
        )
        self.sizes = {
            stratum: sum(key_range.rows for key_range in ranges)
            for stratum, ranges in sorted(self._spans.items())
        }

    def keys_at(
        self, ranks: Iterable[tuple[Hashable, int]]
    ) -> dict[tuple[Hashable, int], int]:
        """Return the key for each (stratum, rank) pair. Ranks are 1-based."""
        keys_by_target = {}
        pending = [(target, self._spans[target[0]], target[1]) for target in set(ranks)]
        while pending:
            searches = []
            for target, ranges, rank in pending:
                key_range, rank = self._span_holding(ranges, rank)
                if rank in (1, key_range.rows) or key_range.low == key_range.high:
                    keys_by_target[target] = (
                        key_range.low if rank == 1 else key_range.high
                    )
                else:
                    searches.append((target, key_range, rank))
            subranges = self._split(
                [(target[0], key_range) for target, key_range, _ in searches]
            )
            pending = [
                (target, subranges[search_id], rank)
                for search_id, (target, _, rank) in enumerate(searches)
            ]
        return keys_by_target

    def _split(
        self, searches: list[tuple[Hashable, _KeyRange]]
    ) -> dict[int, list[_KeyRange]]:
        if not searches:
            return {}
        stratum_type = self._keys.schema["stratum"].dataType.simpleString()
        ranges_df = create_local_df(
            self._keys.sparkSession,
            [
                (
                    search_id,
                    stratum,
                    low,
                    high,
                    max((high - low).bit_length() - _LATER_PASS_BITS, 0),
                )
                for search_id, (stratum, (low, high, _)) in enumerate(searches)
            ],
            f"search int, stratum {stratum_type}, low bigint, high bigint, shift int",
        )
        keys_in_range = self._keys.join(broadcast(ranges_df), "stratum").filter(
            "key BETWEEN low AND high"
        )
        return self._count_spans(
            keys_in_range, "search", expr("shiftright(key, shift)")
        )

    @staticmethod
    def _count_spans(
        keys: DataFrame, group_col: str, bucket: Column
    ) -> dict[Hashable, list[_KeyRange]]:
        counts = keys.groupBy(group_col, bucket.alias("bucket")).agg(
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            F.count("*").alias("rows"),
        )
        table = collect_if_small(counts.drop("bucket"), _MAX_KEY_RANGES)
        if table is None:
            raise ValueError("Too many strata; stratify by a column with few values")
        ranges_by_group = defaultdict(list)
        for group, *range_fields in zip(
            *table.sort_by("low").to_pydict().values(), strict=True
        ):
            ranges_by_group[group].append(_KeyRange(*range_fields))
        return ranges_by_group

    @staticmethod
    def _span_holding(ranges: list[_KeyRange], rank: int) -> tuple[_KeyRange, int]:
        for key_range in ranges:
            if rank <= key_range.rows:
                return key_range, rank
            rank -= key_range.rows
        raise ValueError("The rank lies beyond the last row of its stratum")
