"""Exact-size stratified samples, train/test splits and cross-validation folds.

Rows are assigned by comparing a sort key with a per-stratum cutoff, which avoids shuffling the
reviews and is deterministic for any row order or partitioning. `review_id` must be unique.
"""

from collections.abc import Hashable, Mapping
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    lit,
    try_element_at,
    when,
)

from starsift.functions.draws import SEED, shuffle_key
from starsift.operators.joins import LookupTable
from starsift.operators.ordering import RankFinder, top_per_group
from starsift.sources.scratch import checkpoint

TRAIN_SHARE = Fraction(4, 5)
FOLDS = 3
FAST_MODE_ROWS = 1000
STAR_RATINGS = 5


def allocate_proportional_quotas(
    sizes: Mapping[Hashable, int], total: int
) -> dict[Hashable, int]:
    """Allocate `total` by stratum size with the largest remainder method, breaking ties by name."""
    population = sum(sizes.values())
    shares = {name: divmod(size * total, population) for name, size in sizes.items()}
    unallocated = total - sum(base_quota for base_quota, _ in shares.values())
    rounded_up = sorted(shares, key=lambda name: (-shares[name][1], name))[:unallocated]
    return {
        name: base_quota + (name in rounded_up)
        for name, (base_quota, _) in shares.items()
    }


def lookup_by_stratum(stratum_col: str, values: Mapping[Hashable, object]) -> Column:
    """Look up each row's stratum in `values`, returning null if it is missing."""
    if not values:
        return lit(None)
    entries = (lit(item) for entry in values.items() for item in entry)
    return try_element_at(create_map(*entries), stratum_col)


class _StratifiedSampler:
    """Samples an exact quota of rows from each stratum using a seeded random order."""

    def __init__(self, df: DataFrame, stratum_col: str, seed: int):
        self._stratum = stratum_col
        self._key = shuffle_key("review_id", seed=seed)
        self._ranks = RankFinder(df, stratum_col, self._key)
        self.sizes = self._ranks.sizes

    def first(self, quotas: Mapping[Hashable, int]) -> Column:
        """Check whether a row's rank falls within its stratum's quota."""
        keys = self._ranks.keys_at(
            (name, quota) for name, quota in quotas.items() if quota
        )
        cutoff = lookup_by_stratum(
            self._stratum, {name: key for (name, _), key in keys.items()}
        )
        return coalesce(self._key <= cutoff, lit(False))


def sample_balanced(
    reviews: DataFrame, max_samples: int, seed: int = SEED
) -> DataFrame:
    """Flag up to an equal quota per rating as `sampled`, or all reviews if within `max_samples`."""
    sampler = _StratifiedSampler(
        checkpoint(reviews.select("review_id", "rating")), "rating", seed
    )
    quotas = sampler.sizes
    if sum(quotas.values()) > max_samples:
        quotas = {
            rating: min(size, max_samples // STAR_RATINGS)
            for rating, size in quotas.items()
        }
    return reviews.withColumn("sampled", sampler.first(quotas))


def sample_proportionally(
    reviews: DataFrame, size: int, stratum_col: str = "rating", seed: int = SEED
) -> DataFrame:
    """Flag exactly `size` reviews (or all, if fewer) as `sampled`, keeping stratum proportions."""
    sampler = _StratifiedSampler(
        checkpoint(reviews.select("review_id", stratum_col)), stratum_col, seed
    )
    quotas = allocate_proportional_quotas(
        sampler.sizes, min(size, sum(sampler.sizes.values()))
    )
    return reviews.withColumn("sampled", sampler.first(quotas))


def split_train_test(
    reviews: DataFrame, train_share: Fraction = TRAIN_SHARE, seed: int = SEED
) -> DataFrame:
    """Add a `split` column ('train' or 'test'), stratified by label."""
    sampler = _StratifiedSampler(reviews, "label", seed)
    singleton_labels = [label for label, size in sampler.sizes.items() if size == 1]
    if singleton_labels:
        raise ValueError(
            f"Cannot split labels that have only one review: {singleton_labels}"
        )
    quotas = allocate_proportional_quotas(
        sampler.sizes, int(train_share * sum(sampler.sizes.values()))
    )
    return reviews.withColumn(
        "split", when(sampler.first(quotas), "train").otherwise("test")
    )


def stratified_fold_column(reviews: DataFrame, folds: int = FOLDS) -> Column:
    """Return the fold index, splitting each label's reviews into near-equal blocks in ID order."""
    ranks = RankFinder(reviews, "label", col("review_id"))
    fold_ends = {
        label: list(
            accumulate(
                size // folds + (fold < size % folds) for fold in range(folds - 1)
            )
        )
        for label, size in ranks.sizes.items()
    }
    boundary_ids = ranks.keys_at(
        (label, end) for label, ends in fold_ends.items() for end in ends
    )
    fold = lit(0)
    for fold_idx in range(folds - 1):
        cutoffs = {
            label: boundary_ids[label, ends[fold_idx]]
            for label, ends in fold_ends.items()
        }
        fold += (col("review_id") > lookup_by_stratum("label", cutoffs)).cast("int")
    return fold


def assign_folds(reviews: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Add a `fold` column for stratified cross-validation."""
    return reviews.withColumn("fold", stratified_fold_column(reviews, folds))


def sample_for_fast_mode(
    reviews: DataFrame, size: int = FAST_MODE_ROWS, seed: int = SEED
) -> DataFrame:
    """Flag up to `size` training reviews per label and up to `size` test reviews as `sampled`.

    Labels are used as is, so their cardinality is unbounded.
    """
    group_key = when(col("dataset") == "test", "test").when(
        col("dataset") == "train", concat(lit("train "), "label")
    )
    keyed = reviews.withColumns(
        {"_group": group_key, "_draw": shuffle_key("review_id", seed=seed)}
    )
    sampled = top_per_group(
        keyed.select("_group", "_draw").dropna(), ["_group"], ["_draw"], size
    )
    cutoffs = sampled.groupBy("_group").agg(F.max("_draw").alias("_cut_off"))
    return (
        LookupTable(cutoffs)
        .join(keyed, ["_group"], ["review_id"], "left")
        .select(
            *reviews.columns,
            coalesce(col("_draw") <= col("_cut_off"), lit(False)).alias("sampled"),
        )
    )
