"""Term-level feature attribution for linear model predictions.

A term's contribution is its weight in the text times its coefficient for the predicted class.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    col,
    collect_list,
    count,
    create_map,
    desc,
    explode,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)

from starsift.functions.labels import CLASSES, encode_label, top_class
from starsift.functions.terms import tokenize
from starsift.models.classifier import Classifier
from starsift.models.features import Tfidf
from starsift.models.linear import Logistic
from starsift.models.scoring import RESPONSE_DECIMALS
from starsift.models.term_table import JoinedTerms
from starsift.operators.ordering import top_per_group
from starsift.workers import arrow_udf

EXPLANATION_TERMS = 5
TERMS_PER_CLASS = 20

_ATTRIBUTION_SCHEMA = (
    "struct<label: string, terms: array<struct<term: string, contribution: double>>>"
)


def _attribute_in_tasks(tfidf: Tfidf, head: Logistic) -> Column:
    @arrow_udf(_ATTRIBUTION_SCHEMA)
    def attribute_terms(batch: pa.Array) -> pa.Array:
        weights = tfidf.to_matrix(batch)
        codes = head.probabilities(weights).argmax(axis=1)
        contributions = (
            weights.values * head.weights[1:][weights.columns, codes[weights.rows]]
        )
        terms = tfidf.name_entries(
            weights._replace(values=contributions), "contribution"
        )
        labels = pa.array(CLASSES).take(codes)
        return pa.StructArray.from_arrays([labels, terms], ["label", "terms"])

    return attribute_terms(tokenize("text"))


def _attribute_by_join(
    reviews: DataFrame, classifier: Classifier, key: Sequence[str]
) -> DataFrame:
    by_class = col("by_class")
    scores = (
        intercept + F.sum(by_class[code]).over(Window.partitionBy(*key))
        for code, intercept in enumerate(classifier.head.weights[0].tolist())
    )
    entry = struct("term", by_class[encode_label("label")].alias("contribution"))
    return (
        classifier.features.contributions(reviews, col("text"), key)
        .withColumn("scores", array(*scores))
        .withColumn("label", top_class("scores"))
        .groupBy(*key, "label")
        .agg(collect_list(entry).alias("terms"))
    )


def compute_attributions(
    reviews: DataFrame, classifier: Classifier, key: Sequence[str]
) -> DataFrame:
    """Return each review's predicted `label` and the `terms` in its `text` with contributions.

    Models that are not linear in the term weights do not support attribution and return no terms.
    """
    features = classifier.features
    head = classifier.head
    if isinstance(features, JoinedTerms):
        return _attribute_by_join(reviews, classifier, key)
    is_linear = isinstance(features, Tfidf) and isinstance(head, Logistic)
    result = (
        _attribute_in_tasks(features, head)
        if is_linear
        else lit(None).cast(_ATTRIBUTION_SCHEMA)
    )
    return reviews.select(*key, result.alias("attribution")).select(
        *key, "attribution.*"
    )


def explain(
    reviews: DataFrame,
    classifier: Classifier,
    key: Sequence[str],
    top_n: int = EXPLANATION_TERMS,
) -> DataFrame:
    """Return each review's top positive and negative term contributions to its predicted class."""

    def get_top_contributions(sign: int) -> Column:
        with_sort_key = transform(
            F.filter("terms", lambda term: term.contribution * sign > 0),
            lambda term: struct(
                (term.contribution * -sign).alias("order"), term.alias("entry")
            ),
        )
        return F.slice(sort_array(with_sort_key), 1, top_n)["entry"]

    by_direction = create_map(
        lit("positive"),
        get_top_contributions(1),
        lit("negative"),
        get_top_contributions(-1),
    )
    return (
        compute_attributions(reviews, classifier, key)
        .select(*key, "label", explode(by_direction).alias("direction", "entries"))
        .select(
            *key, "label", "direction", posexplode("entries").alias("position", "entry")
        )
        .select(
            *key,
            "direction",
            (col("position") + 1).alias("place"),
            "label",
            "entry.term",
            bround("entry.contribution", RESPONSE_DECIMALS).alias("contribution"),
        )
    )


def get_top_terms(
    reviews: DataFrame, classifier: Classifier, top_n: int = TERMS_PER_CLASS
) -> DataFrame:
    """Return the top terms per predicted class, ranked by total contribution across reviews."""
    totals = (
        compute_attributions(reviews, classifier, ["review_id"])
        .select("label", inline("terms"))
        .groupBy("label", "term")
        .agg(
            F.sum("contribution").alias("total_contribution"),
            count("*").alias("reviews"),
        )
        .filter(col("total_contribution") > 0)
    )
    ranked = top_per_group(
        totals, ["label"], [desc("total_contribution"), "term"], top_n
    )
    return ranked.select("label", "place", "term", "total_contribution", "reviews")
