"""Scoring jobs: request validation, review classification and prediction explanations.

The `model` parameter takes any path that `load_classifier` accepts. It defaults to the
`model_terms` table in the data directory.
"""

import math
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from starsift.functions import labels
from starsift.functions.labels import PROBABILITY_COLUMNS, CONFIDENCE_THRESHOLD
from starsift.functions.spam import is_spam
from starsift.functions.text import clean_full, null_to_empty, strip
from starsift.functions.times import utc_now
from starsift.models import attribution, scoring
from starsift.models.classifier import Classifier, load_classifier
from starsift.operators import requests
from starsift.operators.evaluation import accuracy_above_thresholds, evaluate
from starsift.operators.service_metrics import scoring_events
from starsift.sources import outputs
from starsift.sources.scratch import new_scratch_path
from starsift.sources.tables import read_table, ensure_parallelism, table_path

_PREDICTION_COLUMNS = ("label", "confidence", *PROBABILITY_COLUMNS, "is_reliable")


def load_deployed_model(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> Classifier:
    """Load the given model, defaulting to the one in the data directory."""
    return load_classifier(spark, model or table_path(data_dir, "model_terms"))


def _read_validated_requests(
    spark: SparkSession, data_dir: str, *kinds: str
) -> DataFrame:
    requests_df = read_table(spark, data_dir, "score_requests").filter(
        col("kind").isin(*kinds)
    )
    # Duplicates are combined map-side, and the later groupBy on request_id reuses this shuffle.
    return requests.check_requests(requests_df.dropDuplicates(["request_id"]))


def _is_accepted() -> Column:
    return col("outcome") == requests.ACCEPTED


def _null_unless_accepted(*col_names: str) -> list[Column]:
    return [when(_is_accepted(), col(name)).alias(name) for name in col_names]


def _write_partitioned_by_outcome(df: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by outcome (accepted or rejection reason) and read it back."""
    df.write.partitionBy("outcome").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def validate_score_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate single and batch requests and publish them as `requests`, partitioned by outcome."""
    payload_cols = {
        name: when(~_is_accepted(), col(name)) for name in ("text", "texts")
    }
    validated_df = _read_validated_requests(
        spark, data_dir, "single", "batch"
    ).withColumns(payload_cols)
    with outputs.publish(
        spark, output or new_scratch_path(spark, "requests")
    ) as version:
        written_df = _write_partitioned_by_outcome(validated_df, f"{version}/requests")
    review_count = coalesce(array_size("reviews"), lit(0)).alias("review_count")
    return written_df.select("request_id", "kind", "outcome", review_count)


def _score_requests(
    validated_df: DataFrame, classifier: Classifier, clean: bool
) -> DataFrame:
    """Return one scored row per accepted review and one payload row per rejected request."""
    entries = requests.list_entries(validated_df)
    return scoring.classify(
        entries, classifier, ["request_id", "entry_no"], clean, True
    ).select(
        *entries.drop("verified_purchase").columns,
        *_null_unless_accepted(*_PREDICTION_COLUMNS, "by_rule", "seconds"),
        lit(classifier.identity).alias("model_id"),
        utc_now().alias("scored_at"),
    )


def publish_responses(
    requests_df: DataFrame, classifier: Classifier, output: str
) -> DataFrame:
    """Publish unrounded single and batch responses partitioned by outcome; return accepted rows."""
    scored_df = _score_requests(
        requests.check_requests(requests_df.distinct()), classifier, clean=False
    )
    with outputs.publish(requests_df.sparkSession, output) as version:
        return _write_partitioned_by_outcome(scored_df, f"{version}/responses").filter(
            _is_accepted()
        )


def _aggregate_responses(scored_df: DataFrame) -> DataFrame:
    """Aggregate to one row per request, with its ordered `predictions` and processing time."""
    sorted_predictions = sort_array(
        collect_list(struct("entry_no", "text", *_PREDICTION_COLUMNS))
    )
    request_cols = (
        "kind",
        "batch_size",
        "rejected_payload",
        "model_id",
        "scored_at",
        "outcome",
    )
    return scored_df.groupBy("request_id", *request_cols).agg(
        when(_is_accepted(), sorted_predictions).alias("predictions"),
        F.sum("seconds").alias("seconds"),
        F.round(F.sum("seconds") * 1000, 2).alias("processing_ms"),
    )


def score_single_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
    clean: bool = False,
) -> DataFrame:
    """Classify each valid single request with the spam rule, falling back to the model.

    Publishes `responses`, with rejected requests in separate partitions, and the counts per label.
    """
    validated_df = _read_validated_requests(spark, data_dir, "single")
    scored_df = _score_requests(
        validated_df, load_deployed_model(spark, data_dir, model), clean
    )
    with outputs.publish(
        spark, output or new_scratch_path(spark, "responses")
    ) as version:
        written_df = _write_partitioned_by_outcome(
            scoring.round_predictions(scored_df), f"{version}/responses"
        )
        predictions = written_df.filter(_is_accepted())
        outputs.write_report(spark, version, scoring.count_predictions(predictions))
    return predictions.select("request_id", "text", *_PREDICTION_COLUMNS, "by_rule")


def score_batch_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
    clean: bool = False,
) -> DataFrame:
    """Score each valid batch request and return one row per prediction.

    Publishes the counts per label and `responses`, which has one row per batch with its ordered
    predictions and `processing_ms`. Rejected batches are written to separate partitions.
    """
    validated_df = _read_validated_requests(spark, data_dir, "batch")
    scored_df = _score_requests(
        validated_df, load_deployed_model(spark, data_dir, model), clean
    )
    responses = _aggregate_responses(scoring.round_predictions(scored_df))
    with outputs.publish(
        spark, output or new_scratch_path(spark, "responses")
    ) as version:
        accepted_df = _write_partitioned_by_outcome(
            responses, f"{version}/responses"
        ).filter(_is_accepted())
        predictions = accepted_df.select(
            "request_id", "batch_size", inline("predictions")
        )
        outputs.write_report(spark, version, scoring.count_predictions(predictions))
    return predictions.select(
        "request_id", "entry_no", "batch_size", "text", *_PREDICTION_COLUMNS
    )


def score_and_record_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
    clean: bool = False,
) -> DataFrame:
    """Score requests that have no response yet and record their metric events.

    `output` holds the `responses` and `metric_events.parquet` logs, so the monitoring jobs can use
    it as their data directory. Events are derived from the stored responses, so if a run fails
    between the two writes, the next run backfills the missing events. Returns all events, without
    the measured durations.
    """
    output = output or new_scratch_path(spark, "service")
    responses_path = f"{output}/responses"
    events_path = table_path(output, "metric_events")
    validated_df = _read_validated_requests(spark, data_dir, "single", "batch")
    unscored_df = outputs.filter_unlogged_rows(
        validated_df, responses_path, "request_id"
    )
    responses = _aggregate_responses(
        _score_requests(unscored_df, load_deployed_model(spark, data_dir, model), clean)
    )
    outputs.append(responses, responses_path, ["outcome"])
    accepted_df = outputs.read_log(spark, responses_path, responses.schema).filter(
        _is_accepted()
    )
    events = scoring_events(
        outputs.filter_unlogged_rows(accepted_df, events_path, "request_id")
    )
    outputs.append(events, events_path)
    return outputs.read_log(spark, events_path, events.schema).select(
        "request_id",
        "metric",
        "entry_no",
        "endpoint",
        "http_method",
        "status_code",
        "label",
        when(col("metric") != "request", col("value")).alias("value"),
    )


def split_pasted_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split pasted blocks of text into one review per line, ready for batch scoring."""
    return requests.split_pasted(read_table(spark, data_dir, "score_requests"))


def score_pasted_reviews(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Classify each line of pasted text in the same way as a batch entry."""
    lines = split_pasted_reviews(spark, data_dir)
    verified_df = lines.withColumn("verified_purchase", lit(True))
    classifier = load_deployed_model(spark, data_dir, model)
    predictions = scoring.classify(verified_df, classifier, ["request_id", "line_no"])
    return scoring.round_predictions(predictions).select(
        *lines.columns, *_PREDICTION_COLUMNS
    )


def explain_predictions(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Return positive and negative term attributions for single requests with `want_explanation`."""
    is_model_scored = ~is_spam("text", "verified_purchase", "serving")
    explanation_requests = _read_validated_requests(spark, data_dir, "single").filter(
        col("want_explanation") & _is_accepted() & is_model_scored
    )
    return attribution.explain(
        explanation_requests,
        load_deployed_model(spark, data_dir, model),
        ["request_id"],
    )


def model_probabilities(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Score the raw text of every labelled review with the model, bypassing the spam rule."""
    reviews = ensure_parallelism(read_table(spark, data_dir, "labeled_reviews"))
    probability_cols = labels.probability_columns(col("probabilities"))
    return (
        load_deployed_model(spark, data_dir, model)
        .predict(reviews, col("text"))
        .withColumns(
            {
                **probability_cols,
                "is_reliable": col("confidence") >= CONFIDENCE_THRESHOLD,
            }
        )
        .select(
            "review_id", "predicted", "confidence", *probability_cols, "is_reliable"
        )
    )


def _split_by_id_range(reviews: DataFrame, size: int) -> list[DataFrame]:
    """Split reviews into `review_id` ranges of approximately `size` rows each."""
    num_ranges = math.ceil(reviews.count() / size)
    if num_ranges <= 1:
        return [reviews]
    quantiles = reviews.approxQuantile(
        "review_id", [n / num_ranges for n in range(1, num_ranges)], 0.1 / num_ranges
    )
    review_id = col("review_id")
    bounds = [int(quantile) for quantile in quantiles]
    inner_filters = (
        (review_id > low) & (review_id <= high) for low, high in pairwise(bounds)
    )
    return list(
        map(
            reviews.where,
            [review_id <= bounds[0], *inner_filters, review_id > bounds[-1]],
        )
    )


def _score_archive_entries(
    reviews: DataFrame, classifier: Classifier, clean: bool
) -> DataFrame:
    validated_df = reviews.withColumn("outcome", requests.text_outcome(col("text")))
    trimmed_df = validated_df.withColumn("text", when(_is_accepted(), strip("text")))
    return scoring.classify(trimmed_df, classifier, ["review_id"], clean).select(
        "review_id",
        "parent_asin",
        *_null_unless_accepted(*_PREDICTION_COLUMNS, "by_rule"),
        lit(classifier.identity).alias("model_id"),
        lit(clean).alias("cleaned"),
        utc_now().alias("scored_at"),
        "outcome",
    )


def score_review_archive(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
    clean: bool = False,
    reviews_per_commit: int = 10**9,
) -> DataFrame:
    """Backfill predictions for unscored raw reviews and aggregate them by product and label.

    The output is a log with one entry per review. Each ID range is committed separately, so a
    restart keeps the completed ranges. Reviews that fail request validation are partitioned by
    rejection reason. Each entry records the model that scored it, and resuming a log with a
    different model or `clean` setting raises ValueError.
    """
    log_path = output or new_scratch_path(spark, "archive")
    classifier = load_deployed_model(spark, data_dir, model)
    existing_entry = outputs.read_log(
        spark, log_path, "model_id string, cleaned boolean"
    ).first()
    if existing_entry and (existing_entry.model_id, existing_entry.cleaned) != (
        classifier.identity,
        clean,
    ):
        raise ValueError(
            f"{log_path} was scored by another model or cleaning; choose a new output"
        )
    raw_reviews = read_table(spark, data_dir, "raw_reviews").select(
        "review_id", "parent_asin", "text", "verified_purchase"
    )
    for reviews in _split_by_id_range(raw_reviews, reviews_per_commit):
        unscored_df = outputs.filter_unlogged_rows(
            ensure_parallelism(reviews), log_path, "review_id"
        )
        entries = _score_archive_entries(unscored_df, classifier, clean)
        outputs.append(entries, log_path, ["outcome"])
    return (
        outputs.read_log(spark, log_path, entries.schema)
        .filter(_is_accepted())
        .groupBy(null_to_empty("parent_asin").alias("parent_asin"), "label")
        .agg(
            count("*").alias("reviews"),
            count_if("by_rule").alias("by_rule"),
            count_if(~col("is_reliable")).alias("low_confidence"),
            avg("confidence").alias("mean_confidence"),
        )
    )


def top_attribution_terms(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Return the top contributing terms for each predicted class across all raw reviews."""
    raw_reviews = ensure_parallelism(read_table(spark, data_dir, "raw_reviews"))
    return attribution.get_top_terms(
        raw_reviews, load_deployed_model(spark, data_dir, model)
    )


def raw_versus_clean_scoring(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Measure the training-serving skew when a model trained on cleaned text scores raw text."""
    classifier = load_deployed_model(spark, data_dir, model)
    scored_df = ensure_parallelism(
        read_table(spark, data_dir, "labeled_reviews")
    ).filter(labels.is_class("label"))
    for input_form, text in {"raw": col("text"), "clean": clean_full("text")}.items():
        prediction = struct(
            lit(input_form).alias("input_form"), "predicted", "confidence"
        )
        scored_df = classifier.predict(scored_df, text).withColumn(
            input_form, prediction
        )
    predictions = scored_df.select(
        "dataset",
        "label",
        (col("raw.predicted") != col("clean.predicted")).alias("changed"),
        inline(array("raw", "clean")),
    )
    count_exprs = [
        count_if(col("confidence") < CONFIDENCE_THRESHOLD).alias("low_confidence"),
        count_if("changed").alias("changed"),
    ]
    return evaluate(predictions, ["dataset", "input_form"], count_exprs).select(
        "dataset",
        "input_form",
        "reviews",
        "accuracy",
        "f1_weighted",
        "low_confidence",
        "changed",
    )


def reliability_by_threshold(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Compute the accuracy-coverage trade-off at each confidence threshold, per dataset."""
    reviews = ensure_parallelism(read_table(spark, data_dir, "labeled_reviews")).filter(
        labels.is_class("label")
    )
    predictions = load_deployed_model(spark, data_dir, model).predict(
        reviews, col("text")
    )
    return accuracy_above_thresholds(predictions, ["dataset"])
