"""Broadcast and salted joins against lookup tables whose size is not known in advance."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from starsift.functions.draws import random_int
from starsift.sources.scratch import checkpoint

BROADCAST_BYTES = 32 * 2**20
ROWS_PER_TASK = 500_000
MAX_HOT_KEYS = 200_000

_BYTES_PER_ENTRY = 40


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect `df` as an Arrow table, or return None if it has more than `max_rows` rows."""
    head = df.limit(max_rows + 1).toArrow()
    return head if head.num_rows <= max_rows else None


def _estimate_variable_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size of a value in bytes, excluding its fixed eight-byte slot."""
    size = lit(0)
    if isinstance(kind, StringType | BinaryType):
        size = octet_length(value)
    elif isinstance(kind, StructType):
        size += sum(
            8 + _estimate_variable_bytes(value[field.name], field.dataType)
            for field in kind
        )
    elif isinstance(kind, ArrayType):
        size = 8 * array_size(value).cast("long")
        if not isinstance(kind.elementType, NumericType):
            size = aggregate(
                value,
                size,
                lambda acc, x: acc + _estimate_variable_bytes(x, kind.elementType),
            )
    return coalesce(size, lit(0)).cast("long")


class LookupTable:
    """A checkpointed lookup table that selects a join strategy based on its estimated size."""

    def __init__(self, table: DataFrame):
        self._table = checkpoint(table)
        row_bytes = _BYTES_PER_ENTRY + _estimate_variable_bytes(
            struct("*"), table.schema
        )
        total_bytes = self._table.agg(F.sum(row_bytes)).first()[0]
        self.is_small = (total_bytes or 0) <= BROADCAST_BYTES

    def join(
        self,
        df: DataFrame,
        on: Sequence[str],
        row_key: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Inner or left join `df` to the table, by broadcast if it is small, else by `salted_join`."""
        if self.is_small:
            return df.join(broadcast(self._table), list(on), how)
        return salted_join(df, self._table, on, row_key, how)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    row_key: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left shuffle join, salting hot keys to prevent skew.

    Rows with a hot key are salted by `row_key` across as many tasks as needed, and only the lookup
    rows of hot keys are replicated. A key is hot if its row count exceeds both `ROWS_PER_TASK` and
    1 / `MAX_HOT_KEYS` of all rows, so the list of hot keys is always small enough to broadcast.
    """
    key_hash = xxhash64(*on)
    key_counts = checkpoint(df.groupBy(key_hash.alias("_key")).count())
    total_rows = key_counts.agg(F.sum("count")).first()[0] or 0
    skew_threshold = max(ROWS_PER_TASK, total_rows // MAX_HOT_KEYS)
    hot_keys = key_counts.filter(col("count") > skew_threshold).select(
        "_key", ceil(col("count") / skew_threshold).alias("_tasks")
    )
    num_salts = coalesce("_tasks", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined_df = side.withColumn("_key", key_hash).join(
            broadcast(hot_keys), "_key", "left"
        )
        return joined_df.withColumn("_salt", salt).drop("_key", "_tasks")

    salted_df = add_salt(df, random_int(num_salts, *row_key))
    replicated_lookup = add_salt(
        lookup, explode(sequence(lit(0).cast("long"), num_salts - 1))
    )
    return salted_df.join(replicated_lookup.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )
