"""Validate, summarise and apply user-submitted corrections to predicted labels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    length,
    lit,
    sha2,
    struct,
    substring,
    when,
)

from starsift.functions.labels import is_class
from starsift.functions.text import fingerprint, null_to_empty
from starsift.operators.joins import LookupTable
from starsift.sources.scratch import checkpoint

MAX_COMMENT_LENGTH = 500
OTHER_LABEL = "OTHER"
LOG_SCHEMA = """
    post_id bigint, feedback_id string, posted_at timestamp_ntz, text string,
    predicted_label string, correct_label string, comment_text string"""


def validate_posts(posts: DataFrame) -> DataFrame:
    """Add `outcome`: 'valid', or the reason the post is rejected."""
    return posts.withColumn(
        "outcome",
        when(col("text").isNull(), "missing_text")
        .when(col("predicted_label").isNull(), "missing_predicted_label")
        .when(col("correct_label").isNull(), "missing_correct_label")
        .when(length("comment_text") > MAX_COMMENT_LENGTH, "comment_too_long")
        .otherwise("valid"),
    )


def filter_valid_posts(posts: DataFrame) -> DataFrame:
    """Return the posts that pass `validate_posts`."""
    return validate_posts(posts).filter(col("outcome") == "valid").drop("outcome")


def to_log_entries(posts: DataFrame) -> DataFrame:
    """Add a short `feedback_id`, stable across redeliveries, and replace null comments with ''."""
    return posts.withColumns(
        {
            "feedback_id": substring(sha2(col("post_id").cast("string"), 256), 1, 8),
            "comment_text": null_to_empty("comment_text"),
        }
    )


def count_misclassifications(posts: DataFrame) -> DataFrame:
    """Count valid posts and distinct texts per pair of predicted and corrected labels."""

    def normalise_label(label_col: str) -> Column:
        return (
            when(is_class(label_col), col(label_col))
            .otherwise(OTHER_LABEL)
            .alias(label_col)
        )

    label_cols = ["predicted_label", "correct_label"]
    return (
        filter_valid_posts(posts)
        .select(
            "post_id",
            *map(normalise_label, label_cols),
            fingerprint("text").alias("text")
        )
        .distinct()
        .groupBy(*label_cols)
        .agg(count("*").alias("posts"), count_distinct("text").alias("distinct_texts"))
        .withColumn(
            "share",
            col("posts") / F.sum("posts").over(Window.partitionBy("predicted_label")),
        )
    )


def to_training_set(reviews: DataFrame) -> DataFrame:
    """Convert labelled reviews to the schema that `merge_corrections` expects."""
    return reviews.select(
        lit("review").alias("origin"),
        col("review_id").alias("source_id"),
        "text",
        "label",
    )


def merge_corrections(
    training: DataFrame, held_out: DataFrame, posts: DataFrame
) -> DataFrame:
    """Upsert the latest correction for each text into a training set, adding each row's `outcome`.

    A new text is inserted as a training example unless it matches a `held_out` review, which
    would leak that review into training.
    """
    text_key = fingerprint("text").alias("text_key")
    latest = F.max(struct("posted_at", "post_id", "correct_label", "text")).alias(
        "latest"
    )
    corrections = checkpoint(
        filter_valid_posts(posts)
        .filter(is_class("correct_label"))
        .groupBy(text_key)
        .agg(latest)
        .select("text_key", "latest.post_id", "latest.correct_label", "latest.text")
    )
    joined = LookupTable(corrections.select("text_key", "correct_label")).join(
        training.select("*", text_key), ["text_key"], ["source_id"], "left"
    )
    label = coalesce("correct_label", "label")
    relabelled = joined.select(
        "origin",
        "source_id",
        "text",
        label.alias("label"),
        when(label.eqNullSafe(col("label")), "kept")
        .otherwise("corrected")
        .alias("outcome"),
    )
    existing_keys = (
        training.select(text_key).union(held_out.select(text_key)).dropna().distinct()
    )
    new_examples = corrections.join(existing_keys, "text_key", "left_anti").select(
        lit("feedback"), "post_id", "text", "correct_label", lit("added")
    )
    return relabelled.union(new_examples)
