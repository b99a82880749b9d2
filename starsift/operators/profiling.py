"""Fast profiling of large tables: missing values, distinct counts and frequent terms."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_if,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnan,
    isnull,
    lit,
    nullif,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, FloatType, StringType

from starsift.functions.terms import with_bigrams

FREQUENT_TERM_SHARE = 0.0001

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
_REGISTER_BITS = 14
_SKETCH_MERGE_GROUPS = 1024


def _sketch_merge_group() -> Column:
    """Return the grouping key for a first-stage merge, so no single task receives every sketch."""
    return (spark_partition_id() % _SKETCH_MERGE_GROUPS).alias("merger")


def _has_multiple_values(min_value: Column, max_value: Column) -> Column:
    return coalesce(F.min(min_value) != F.max(max_value), lit(False))


def count_missing(df: DataFrame, group_col: str, columns: Sequence[str]) -> DataFrame:
    """Count null or empty values per group and column, and flag whether the other values vary.

    Strings are compared by two independent hashes (96 bits in total), because min and max on
    strings would force a sort-based aggregation.
    """
    is_string = {
        name: isinstance(df.schema[name].dataType, StringType) for name in columns
    }
    values = {
        name: nullif(name, lit("")) if is_string[name] else F.col(name)
        for name in columns
    }

    def is_informative(name: str) -> Column:
        value = values[name]
        hashes = [
            when(value.isNotNull(), hash_fn(value)) for hash_fn in (xxhash64, F.hash)
        ]
        return reduce(
            or_,
            (
                _has_multiple_values(col, col)
                for col in (hashes if is_string[name] else [value])
            ),
        )

    summaries = (
        struct(
            lit(name).alias("column_name"),
            count_if(value.isNull()).alias("missing"),
            is_informative(name).alias("informative"),
        )
        for name, value in values.items()
    )
    totals = df.groupBy(group_col).agg(
        count("*").alias("reviews"),
        count_if(reduce(or_, map(isnull, values.values()))).alias("incomplete_reviews"),
        array(*summaries).alias("columns"),
    )
    return totals.select("*", inline("columns")).select(
        group_col,
        "column_name",
        "reviews",
        "missing",
        (F.col("missing") / F.col("reviews")).alias("missing_share"),
        "informative",
        "incomplete_reviews",
    )


def estimate_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-missing count, approximate distinct count and whether it varies."""

    def summarise_column(name: str) -> Column:
        value = F.col(name)
        if isinstance(df.schema[name].dataType, DoubleType | FloatType):
            value = when(~isnan(value), value)
        # Hash the values first, because HLL sketches skip empty strings and support few types.
        hashed = when(value.isNotNull(), xxhash64(value))
        return struct(
            count(value).alias("filled"),
            hll_sketch_agg(hashed, _REGISTER_BITS).alias("sketch"),
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
        ).alias(name)

    def merge_summaries(name: str) -> Column:
        summary = F.col(name)
        return struct(
            lit(name).alias("column_name"),
            coalesce(F.sum(summary.filled), lit(0)).alias("filled_rows"),
            hll_sketch_estimate(hll_union_agg(summary.sketch)).alias(
                "distinct_estimate"
            ),
            _has_multiple_values(summary.lowest, summary.highest).alias("informative"),
        )

    return (
        df.select(*columns, _sketch_merge_group())
        .groupBy("merger")
        .agg(*map(summarise_column, columns))
        .agg(array(*map(merge_summaries, columns)).alias("columns"))
        .select(inline("columns"))
    )


def sketch_frequent_terms(
    documents: DataFrame, tokens: Column, min_share: float = FREQUENT_TERM_SHARE
) -> DataFrame:
    """Return every unigram and bigram that accounts for at least `min_share` of all occurrences.

    Rarer terms may be included, but none below half that threshold. Each task keeps a fixed-size
    frequent-items sketch, so the long tail of rare bigrams is never shuffled. A sketch of n items
    overcounts by at most 3.5 / n of all occurrences and never undercounts.
    """
    capacity = math.ceil(8 / min_share)
    terms = documents.select(tokens.alias("tokens")).select(
        _sketch_merge_group(), explode(with_bigrams("tokens")).alias("term")
    )
    sketches = terms.groupBy("merger").agg(
        expr(f"approx_top_k_accumulate(term, {capacity})").alias("sketch"),
        count("*").alias("occurrences"),
    )
    # Grouping by a constant returns no rows on empty input, whereas a global aggregate would fail.
    merged_df = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {capacity})").alias("sketch"),
        F.sum("occurrences").alias("total_occurrences"),
    )
    top_terms = expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
    term_counts = merged_df.select(
        inline(top_terms).alias("term", "estimated_count"), "total_occurrences"
    )
    return term_counts.filter(
        F.col("estimated_count") >= floor(F.col("total_occurrences") * min_share)
    )
