"""Evaluate predictions against ground-truth labels."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    col,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
    size,
    struct,
    transform,
    try_divide,
)

from starsift.functions import labels
from starsift.functions.histograms import CONFIDENCE_BOUNDS
from starsift.functions.labels import CLASSES
from starsift.functions.numbers import is_finite_array, safe_divide


def filter_valid_outputs(outputs: DataFrame) -> DataFrame:
    """Return the deduplicated model outputs that have one finite logit per class."""
    return outputs.filter(is_finite_array("logits", len(CLASSES))).distinct()


def predictions_from_logits(outputs: DataFrame) -> DataFrame:
    """Convert logits to probabilities, a predicted class and a ranking of all classes."""
    probabilities = col("probabilities")
    return (
        filter_valid_outputs(outputs)
        .withColumn("probabilities", labels.softmax(col("logits")))
        .withColumns(
            {
                "predicted": labels.top_class("logits"),
                "confidence": array_max(probabilities),
                **labels.probability_columns(probabilities),
                "ranking": array_join(labels.rank_classes("logits"), ","),
            }
        )
        .drop("logits", "probabilities")
    )


def join_ground_truth(outputs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join valid outputs to reviews with a valid class, adding `label` and `predicted`."""
    ground_truth = reviews.filter(labels.is_class("label")).select("review_id", "label")
    predictions = filter_valid_outputs(outputs).withColumn(
        "predicted", labels.top_class("logits")
    )
    return predictions.join(ground_truth, "review_id")


def _array_sum(
    array_col: str, value_fn: Callable[[Column], Column], zero: int | float = 0
) -> Column:
    initial_value = lit(zero).cast("long" if isinstance(zero, int) else "double")
    return aggregate(array_col, initial_value, lambda acc, x: acc + value_fn(x))


def _class_metrics(label: Column, code: Column) -> Column:
    def marginal_count(label_field: str) -> Column:
        return _array_sum(
            "confusion",
            lambda cell: (cell[label_field] == label).cast("int") * cell.reviews,
        )

    true_positives = col("cells")[code * (len(CLASSES) + 1)]
    support = marginal_count("true_label")
    predicted_count = marginal_count("predicted_label")
    return struct(
        label.alias("label"),
        safe_divide(true_positives, predicted_count).alias("precision_score"),
        safe_divide(true_positives, support).alias("recall_score"),
        safe_divide(2 * true_positives, support + predicted_count).alias("f1"),
        support.alias("support"),
        predicted_count.alias("predicted_count"),
    )


def evaluate(
    predictions: DataFrame,
    group_cols: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compare `label` with `predicted`, returning one row per group from a single aggregation.

    Each row has `reviews`, `accuracy`, `f1_weighted`, `f1_macro`, any `extra_aggs`, and two arrays:
    `confusion` holds the confusion matrix counts, and `classes` the per-class metrics.
    """
    num_classes = len(CLASSES)
    cell_index = labels.encode_label("label") * num_classes + labels.encode_label(
        "predicted"
    )
    cell_counts = array(
        *(
            expr(f"count_if(cell = {index})")
            for index in range(num_classes * num_classes)
        )
    )
    confusion = transform(
        "cells",
        lambda count, index: struct(
            labels.decode_label((index / num_classes).cast("int")).alias("true_label"),
            labels.decode_label(index % num_classes).alias("predicted_label"),
            count.alias("reviews"),
        ),
    )
    correct_count = sum(
        col("cells")[code * (num_classes + 1)] for code in range(num_classes)
    )
    weighted_f1_total = _array_sum(
        "classes", lambda metrics: metrics.f1 * metrics.support, 0.0
    )
    observed_classes = F.filter(
        "classes", lambda metrics: metrics.support + metrics.predicted_count > 0
    )
    f1_total = _array_sum("classes", lambda metrics: metrics.f1, 0.0)
    return (
        predictions.withColumn("cell", cell_index)
        .groupBy(*group_cols)
        .agg(F.count("cell").alias("reviews"), cell_counts.alias("cells"), *extra_aggs)
        .withColumn("confusion", confusion)
        .withColumn("classes", transform(labels.class_names(), _class_metrics))
        .withColumns(
            {
                "accuracy": safe_divide(correct_count, "reviews"),
                "f1_weighted": safe_divide(weighted_f1_total, "reviews"),
                "f1_macro": safe_divide(f1_total, size(observed_classes)),
            }
        )
        .drop("cells")
    )


def accuracy_above_thresholds(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute per-group count, coverage and accuracy at or above each confidence threshold."""
    threshold_conditions = (
        col("confidence") >= threshold for threshold in CONFIDENCE_BOUNDS
    )
    is_correct = col("label") == col("predicted")
    counts = (
        struct(
            count_if(condition).alias("reliable"),
            count_if(condition & is_correct).alias("correct"),
        )
        for condition in threshold_conditions
    )
    counts_by_threshold = map_from_arrays(lit(list(CONFIDENCE_BOUNDS)), array(*counts))
    return (
        predictions.groupBy(*group_cols)
        .agg(F.count("*").alias("reviews"), counts_by_threshold.alias("tallies"))
        .select(*group_cols, "reviews", explode("tallies").alias("threshold", "tally"))
        .select(
            *group_cols,
            "threshold",
            "tally.reliable",
            (col("tally.reliable") / col("reviews")).alias("coverage"),
            try_divide("tally.correct", "tally.reliable").alias("accuracy"),
        )
    )
