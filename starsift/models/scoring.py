"""Classifier inference: apply the spam rule, score the other reviews and format predictions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, bround, col, count_if, lit, when

from starsift.functions import labels
from starsift.functions.labels import CLASSES, CONFIDENCE_THRESHOLD, SPAM
from starsift.functions.spam import is_spam
from starsift.functions.text import clean_full
from starsift.models.classifier import Classifier
from starsift.models.features import Embeddings

RESPONSE_DECIMALS = 4


def classify(
    reviews: DataFrame,
    classifier: Classifier,
    key_cols: Sequence[str],
    clean: bool = False,
    timed: bool = False,
) -> DataFrame:
    """Add `label`, `confidence`, the class probabilities, `is_reliable` and `by_rule`.

    Obvious spam is labelled by rule with confidence 1.0, and its text is never passed to the model.
    Other texts are scored as is, or with the training-time preprocessing if `clean` is set.
    `timed` also adds `seconds`, the inference time for each review.
    """
    if isinstance(classifier.features, Embeddings):
        raise ValueError(
            f"Model {classifier.name} takes embeddings and cannot classify texts"
        )
    by_rule = col("by_rule")
    flagged = reviews.withColumn(
        "by_rule", is_spam("text", "verified_purchase", "serving")
    )
    text = when(~by_rule, clean_full("text") if clean else col("text"))
    spam_probabilities = lit([float(name == SPAM) for name in CLASSES])
    probabilities = when(by_rule, spam_probabilities).otherwise(col("probabilities"))
    confidence = array_max(probabilities)
    prediction_cols = {
        "label": when(by_rule, SPAM).otherwise(col("predicted")),
        "confidence": confidence,
        **labels.probability_columns(probabilities),
        "is_reliable": confidence >= CONFIDENCE_THRESHOLD,
    }
    return classifier.predict(flagged, text, key_cols, timed).select(
        *reviews.drop(*prediction_cols, "by_rule").columns,
        *(value.alias(name) for name, value in prediction_cols.items()),
        by_rule,
        *(["seconds"] if timed else []),
    )


def round_predictions(predictions: DataFrame) -> DataFrame:
    """Round the confidence and class probabilities to `RESPONSE_DECIMALS` decimal places."""
    score_cols = ("confidence", *labels.PROBABILITY_COLUMNS)
    return predictions.withColumns(
        {name: bround(name, RESPONSE_DECIMALS) for name in score_cols}
    )


def count_predictions(predictions: DataFrame) -> dict[str, int]:
    """Return the prediction count per label and the number of low-confidence predictions."""
    label_counts = (count_if(col("label") == name).alias(name) for name in CLASSES)
    low_confidence_count = count_if(~col("is_reliable")).alias("low_confidence")
    return predictions.agg(*label_counts, low_confidence_count).first().asDict()
