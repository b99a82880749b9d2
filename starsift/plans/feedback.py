"""Human-in-the-loop feedback: log corrections, merge them into the training set and retrain."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from starsift.concurrency import run_concurrently
from starsift.models.recipes import RECIPES, TrainingData
from starsift.models.runs import train_and_record
from starsift.operators import feedback
from starsift.sources import outputs
from starsift.sources.scratch import new_scratch_path
from starsift.sources.tables import read_table

BACKLOG_END = date(2026, 3, 15)


def append_feedback(posts: DataFrame, log: str) -> None:
    """Append posts not yet in the log, quarantining invalid ones by rejection reason."""
    new_posts = outputs.filter_unlogged_rows(posts.distinct(), log, "post_id")
    outputs.append(
        feedback.to_log_entries(feedback.validate_posts(new_posts)), log, ["outcome"]
    )


def _read_log(spark: SparkSession, log: str) -> DataFrame:
    return outputs.read_log(spark, log, f"{feedback.LOG_SCHEMA}, outcome string")


def read_feedback(spark: SparkSession, log: str) -> DataFrame:
    """Read the valid posts from a feedback log."""
    return _read_log(spark, log).filter(col("outcome") == "valid").drop("outcome")


def read_rejected_feedback(spark: SparkSession, log: str) -> DataFrame:
    """Read the rejected posts, with the rejection reason in `outcome`."""
    return _read_log(spark, log).filter(col("outcome") != "valid")


def feedback_log_append(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    backlog_before: date = BACKLOG_END,
) -> DataFrame:
    """Append new posts to the feedback log and return all valid entries.

    Posts dated before `backlog_before` are committed first, followed by the remaining posts, so
    a failure on newer posts cannot block the backlog.
    """
    log = output or new_scratch_path(spark, "feedback")
    posts = read_table(spark, data_dir, "feedback_posts")
    append_feedback(posts.filter(col("posted_at").cast("date") < backlog_before), log)
    append_feedback(posts, log)
    return read_feedback(spark, log)


def feedback_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corrections by predicted and corrected class to show common misclassifications."""
    return feedback.count_misclassifications(
        read_table(spark, data_dir, "feedback_posts")
    )


def apply_feedback(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert corrections into the stored training set, initialized from the 'train' reviews."""
    output = output or new_scratch_path(spark, "corrected")
    reviews = read_table(spark, data_dir, "labeled_reviews")
    is_train = col("dataset") == "train"
    training_set = feedback.to_training_set(reviews.filter(is_train))
    if latest_version := outputs.latest(spark, output):
        training_set = spark.read.schema(training_set.schema).parquet(
            f"{latest_version}/training_set"
        )
    posts = read_table(spark, data_dir, "feedback_posts")
    merged = feedback.merge_corrections(training_set, reviews.filter(~is_train), posts)
    with outputs.publish(spark, output) as version:
        return outputs.write_and_reload(merged, f"{version}/training_set")


def retrain_with_feedback(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the baseline with and without corrections and compare the test predictions."""
    output = output or new_scratch_path(spark, "retraining")
    reviews = read_table(spark, data_dir, "labeled_reviews").drop("reviewed_at")

    def train(df: DataFrame) -> DataFrame:
        data = TrainingData(df, cross_validate=False)
        return train_and_record(RECIPES["tfidf_lr"], data, f"{output}/runs").predictions

    def train_with_corrections() -> DataFrame:
        corrected = apply_feedback(spark, data_dir, f"{output}/corrected").select(
            xxhash64("origin", "source_id").alias("review_id"),
            lit("train").alias("dataset"),
            "text",
            "label",
        )
        return train(corrected.unionByName(reviews.filter(col("dataset") == "test")))

    baseline, retrained = run_concurrently(
        spark, [partial(train, reviews), train_with_corrections]
    )
    return baseline.select(
        "review_id", "label", col("predicted").alias("predicted_before")
    ).join(
        retrained.select("review_id", col("predicted").alias("predicted_after")),
        "review_id",
    )
