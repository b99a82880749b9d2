"""Label encoding for the four review classes and conversion of class scores to predictions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    exp,
    get,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from starsift.functions.spam import is_spam

# This order defines each class's encoded label and its index in every score array.
CLASSES = ("NEGATIF", "NEUTRE", "POSITIF", "SPAM")
NEGATIVE, NEUTRAL, POSITIVE, SPAM = CLASSES

PROBABILITY_COLUMNS = tuple(f"p_{name.lower()}" for name in CLASSES)
CONFIDENCE_THRESHOLD = 0.6


def class_names() -> Column:
    """Return the class names as an array literal, ordered by class index."""
    return lit(list(CLASSES))


def is_class(label_col: str) -> Column:
    """Check whether the value in `label_col` exactly matches a class name."""
    return col(label_col).isin(*CLASSES)


def encode_label(label: Column | str) -> Column:
    """Return the class index for a label, or null if the label is unknown."""
    label_to_index = map_from_arrays(class_names(), lit(list(range(len(CLASSES)))))
    return try_element_at(label_to_index, label)


def decode_label(index: Column | str) -> Column:
    """Return the label for a class index, or null if the index is out of range."""
    return get(class_names(), index)


def assign_label(text: Column | str, rating: Column, verified: Column | str) -> Column:
    """Label a review by its integer star rating, unless the ingestion rules flag it as spam."""
    return (
        when(is_spam(text, verified, "ingest"), SPAM)
        .when(rating.isin(1, 2), NEGATIVE)
        .when(rating.isin(4, 5), POSITIVE)
        .otherwise(NEUTRAL)
    )


def top_class(scores: Column | str) -> Column:
    """Return the highest-scoring class, breaking ties by lowest class index."""
    return decode_label(array_position(scores, array_max(scores)).cast("int") - 1)


def rank_classes(scores: Column | str) -> Column:
    """Sort the classes by descending score, breaking ties by lowest class index."""
    entries = transform(
        scores, lambda score, index: struct((-score).alias("loss"), index.alias("code"))
    )
    return transform(sort_array(entries), lambda entry: decode_label(entry["code"]))


def softmax(scores: Column) -> Column:
    """Compute a numerically stable softmax over one finite score per class."""
    max_score = array_max(scores)
    exp_scores = [exp(scores[index] - max_score) for index in range(len(CLASSES))]
    total = sum(exp_scores[1:], exp_scores[0])
    return array(*(value / total for value in exp_scores))


def probability_columns(probabilities: Column) -> dict[str, Column]:
    """Split a probability array into one named column per class."""
    return {
        name: probabilities[index] for index, name in enumerate(PROBABILITY_COLUMNS)
    }
