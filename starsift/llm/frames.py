"""DataFrame transformations shared by several operators. Extra columns pass through unchanged."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from starsift.operators.joins import LookupTable
from starsift.operators.ordering import running_totals
from starsift.sources.scratch import stage_to_parquet

# `monotonically_increasing_id` stores the partition id above this many low-order bits.
_ROW_NUMBER_BITS = 33


def pack_row_struct(df: DataFrame, *excluded_cols: str) -> Column:
    """Pack all but `excluded_cols` into a `row` struct to avoid collisions with temporary columns."""
    names = df.drop(*excluded_cols).columns
    return struct(*(f"`{name.replace('`', '``')}`" for name in names)).alias("row")


def with_prefix_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    weights: Mapping[str, Column],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add a column for each entry in `weights` with its exclusive prefix sum within the group.

    Rows are range-partitioned. Each partition is summed independently and offset by the totals of
    the preceding ones, so even a large group is spread across tasks. Ties are ordered arbitrarily.
    """
    weight_cols = {name: f"own_{name}" for name in weights}
    sorted_df = stage_to_parquet(
        df.repartitionByRange(*group_by, *order_by)
        .sortWithinPartitions(*group_by, *order_by)
        .select(
            pack_row_struct(df, *weights),
            struct(lit(0).alias("_all"), *group_by).alias("group"),
            monotonically_increasing_id().alias("place"),
            *(
                weight.cast("long").alias(weight_cols[name])
                for name, weight in weights.items()
            ),
        )
    )
    totals_df = running_totals(
        sorted_df,
        ["group"],
        "place",
        shiftright("place", _ROW_NUMBER_BITS),
        weight_cols,
    )
    return totals_df.select(
        "row.*",
        *((col(name) - col(weight_cols[name])).alias(name) for name in weight_cols),
    )


def split_documents(
    documents: DataFrame, doc_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into (matched, unmatched) by a null-safe join with `doc_ids` on `doc_id`."""
    join_key = struct(col("doc_id").cast("long").alias("id")).alias("key")
    id_lookup = LookupTable(
        doc_ids.select(join_key, lit(True).alias("listed")).distinct()
    )
    joined_df = id_lookup.join(
        documents.select(pack_row_struct(documents), join_key),
        ["key"],
        ["row.text"],
        "left",
    )
    return joined_df.filter("listed").select("row.*"), joined_df.filter(
        "listed IS NULL"
    ).select("row.*")


def exclude_documents(documents: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `excluded_ids` (a null-safe anti join)."""
    return split_documents(documents, excluded_ids)[1]
