"""Validate, label and clean raw reviews, and compute data quality metrics for each step."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_count,
    bit_get,
    col,
    count,
    count_if,
    explode,
    isnan,
    length,
    lit,
    when,
)

from starsift.functions import spam
from starsift.functions.labels import assign_label
from starsift.functions.numbers import safe_divide, round_ratio
from starsift.functions.text import (
    clean_basic,
    clean_full,
    style_features,
    split_on_whitespace,
)

MIN_TEXT_LENGTH = 10
LABELLED_SCHEMA = (
    "review_id bigint, text string, rating int, verified_purchase boolean, label string"
)
CLEANERS = {"basic": clean_basic, "full": clean_full}
FILTER_OUTCOMES = (
    "missing_value",
    "bad_rating",
    "short_text",
    "short_after_cleaning",
    "kept",
)


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is computed once per row, even if later steps filter on it.

    Spark would otherwise inline the expression into the filter and evaluate it a second time.
    """
    return df.withColumn(name, explode(array(expr)))


def _has_valid_rating() -> Column:
    return (col("rating") >= 1) & (col("rating") < 6)


def is_long_enough(text: Column | str) -> Column:
    """Check whether raw or cleaned text meets the minimum length for training."""
    return length(text) >= MIN_TEXT_LENGTH


def rejection_reason() -> Column:
    """Return the reason a review is rejected at ingestion, or null if it is valid."""
    has_missing_value = col("text").isNull() | col("rating").isNull() | isnan("rating")
    return (
        when(has_missing_value, "missing_value")
        .when(~_has_valid_rating(), "bad_rating")
        .when(~is_long_enough("text"), "short_text")
    )


def labelled_columns() -> dict[str, Column]:
    """Return expressions for a valid review's text, integer rating, purchase flag and label."""
    rating = col("rating").try_cast("int")
    return {
        "text": col("text"),
        "rating": rating,
        "verified_purchase": spam.is_verified("verified_purchase"),
        "label": assign_label("text", rating, "verified_purchase"),
    }


def label_reviews(raw: DataFrame) -> DataFrame:
    """Filter to reviews with a valid rating and text length, and label them."""
    valid_reviews = raw.filter(_has_valid_rating() & is_long_enough("text"))
    return valid_reviews.select(
        "review_id", *(expr.alias(name) for name, expr in labelled_columns().items())
    )


def clean_reviews(reviews: DataFrame, profile: str = "full") -> DataFrame:
    """Clean the `text` column using the 'basic' or 'full' profile."""
    return with_column_evaluated_once(reviews, "text", CLEANERS[profile]("text"))


def add_style_features(reviews: DataFrame) -> DataFrame:
    """Add the five style features derived from `text`."""
    return reviews.withColumns(style_features("text"))


def flag_spam(raw: DataFrame) -> DataFrame:
    """Return one spam flag per rule set for each review."""
    return raw.select(
        "review_id",
        *(
            spam.is_spam("text", "verified_purchase", rule_set).alias(
                f"spam_{rule_set}"
            )
            for rule_set in spam.RULE_SETS
        ),
    )


def count_rule_hits(raw: DataFrame) -> DataFrame:
    """Count each spam rule's matches: total, unverified, and unverified matching no other rule.

    Reviews are pre-aggregated by a bitmask of matched rules, which has low cardinality.
    """
    rules = {name: spam.matches_rule(col("folded"), name) for name in spam.RULES}
    rules["short_text"] = spam.is_short("text")
    hit_mask = sum(
        cond.cast("int") * (1 << bit) for bit, cond in enumerate(rules.values())
    )
    mask_counts = (
        with_column_evaluated_once(raw, "folded", spam.fold_case("text"))
        .groupBy(
            hit_mask.alias("hits"),
            spam.is_verified("verified_purchase").alias("verified"),
        )
        .count()
    )
    unverified = ~col("verified")
    sole_hit = unverified & (bit_count("hits") == 1)
    filters = {
        "matches": lit(True),
        "unverified_matches": unverified,
        "sole_matches": sole_hit,
    }
    rule_counts = (
        mask_counts.withColumn("rule_no", explode(lit(list(range(len(rules))))))
        .filter(bit_get("hits", "rule_no") == 1)
        .groupBy("rule_no")
        .agg(
            *(
                F.sum(when(cond, col("count"))).alias(name)
                for name, cond in filters.items()
            )
        )
    )
    all_rules = raw.sparkSession.tvf.posexplode(lit(list(rules))).toDF(
        "rule_no", "rule_name"
    )
    return all_rules.join(rule_counts, "rule_no", "left").drop("rule_no").fillna(0)


def count_filter_outcomes(raw: DataFrame) -> DataFrame:
    """Count the reviews dropped by each ingestion and preprocessing filter, and those retained."""
    outcome = (
        rejection_reason()
        .when(~is_long_enough(clean_full("text")), "short_after_cleaning")
        .otherwise("kept")
    )
    counts = with_column_evaluated_once(raw, "outcome", outcome).agg(
        count("*").alias("total"),
        *(count_if(col("outcome") == name).alias(name) for name in FILTER_OUTCOMES),
    )
    return counts.unpivot("total", list(FILTER_OUTCOMES), "outcome", "reviews").select(
        "outcome", "reviews", safe_divide("reviews", "total").alias("share")
    )


def compare_profiles(labelled: DataFrame) -> DataFrame:
    """Count reviews per label that pass only one cleaning profile, and those whose tokens differ.

    Token differences cause training-serving skew if training and serving use different profiles.
    """
    for profile, cleaner in CLEANERS.items():
        labelled = with_column_evaluated_once(labelled, profile, cleaner("text"))
    passes_basic = is_long_enough("basic")
    passes_full = is_long_enough("full")
    return labelled.groupBy("label").agg(
        count("*").alias("reviews"),
        count_if(passes_basic & ~passes_full).alias("only_basic_keeps"),
        count_if(passes_full & ~passes_basic).alias("only_full_keeps"),
        count_if(array_join(split_on_whitespace("basic"), " ") != col("full")).alias(
            "words_differ"
        ),
    )


def distribution_by_label_and_rating(labelled: DataFrame) -> DataFrame:
    """Count reviews by label and rating, with marginal totals and each label's percentage."""

    def sum_over(*partition_cols: str) -> Column:
        return F.sum("reviews").over(Window.partitionBy(*partition_cols))

    return (
        labelled.groupBy("label", "rating")
        .agg(count("*").alias("reviews"))
        .withColumn("all_reviews", sum_over())
        .withColumns(
            {"label_reviews": sum_over("label"), "rating_reviews": sum_over("rating")}
        )
        .withColumn(
            "label_pct",
            round_ratio(col("label_reviews") * 1000, col("all_reviews")) / 10,
        )
        .drop("all_reviews")
    )


def class_balance(reviews: DataFrame) -> DataFrame:
    """Return each label's count and share in the train and test splits, including zero counts."""
    splits = ("train", "test")
    counts = reviews.groupBy("label").agg(
        *(count_if(col("split") == split).alias(split) for split in splits)
    )
    split_total = F.sum("reviews").over(Window.partitionBy("split"))
    return counts.unpivot("label", list(splits), "split", "reviews").select(
        "split", "label", "reviews", safe_divide("reviews", split_total).alias("share")
    )
