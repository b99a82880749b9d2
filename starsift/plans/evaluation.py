"""Evaluating and calibrating the raw scores that outside models gave to labelled reviews."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, inline, posexplode, row_number

from starsift.functions.labels import decode_label
from starsift.models.runs import record_evaluations
from starsift.operators.calibration import fit_sigmoids
from starsift.operators.evaluation import (
    evaluate,
    join_ground_truth,
    predictions_from_logits,
)
from starsift.sources import outputs
from starsift.sources.scratch import checkpoint, new_scratch_path
from starsift.sources.tables import read_table


def _read_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_ground_truth(
        read_table(spark, data_dir, "model_outputs"),
        read_table(spark, data_dir, "labeled_reviews"),
    )


def _publish_per_model(
    spark: SparkSession, data_dir: str, output: str | None, table: str
) -> DataFrame:
    metrics = evaluate(_read_labelled_predictions(spark, data_dir), ["model_name"])
    report = checkpoint(metrics.select("model_name", inline(table)))
    with outputs.publish(spark, output or new_scratch_path(spark, table)) as version:
        report.write.partitionBy("model_name").parquet(f"{version}/{table}")
    return report


def outputs_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert logits to probabilities, a predicted class and a class ranking."""
    return predictions_from_logits(read_table(spark, data_dir, "model_outputs"))


def confusion_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the confusion matrix of each model."""
    return _publish_per_model(spark, data_dir, output, "confusion")


def classification_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish per-class precision, recall, F1 and support for each model."""
    return _publish_per_model(spark, data_dir, output, "classes")


def model_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate the models, rank them by weighted F1 and record a run for each under `runs`."""
    metrics = checkpoint(
        evaluate(_read_labelled_predictions(spark, data_dir), ["model_name"])
    )
    record_evaluations(
        metrics, f"{output or new_scratch_path(spark, 'evaluation')}/runs"
    )
    rank = row_number().over(Window.orderBy(desc("f1_weighted"), "model_name"))
    return metrics.select(
        "model_name",
        "reviews",
        "accuracy",
        "f1_weighted",
        "f1_macro",
        rank.alias("place"),
    )


def platt_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Platt scaling sigmoid per model and class to map logits to probabilities."""
    labelled_logits = checkpoint(
        _read_labelled_predictions(spark, data_dir).select(
            "model_name", "label", "logits"
        )
    )
    samples = labelled_logits.select(
        "*", posexplode("logits").alias("code", "score")
    ).select(
        "model_name",
        decode_label("code").alias("label"),
        "score",
        (col("label") == decode_label("code")).alias("positive"),
    )
    return fit_sigmoids(samples, ["model_name", "label"])
