"""Exactly-once streaming ingestion of reviews, scoring requests and feedback."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from starsift.functions.times import utc_now
from starsift.models import scoring
from starsift.operators import feedback, requests, reviews
from starsift.plans.scoring import load_deployed_model
from starsift.streaming.jobs import Log, Schedule, StreamingJob
from starsift.streaming.totals import Totals, read_current

_LABEL_COUNTS_SCHEMA = "label string, predictions bigint, low_confidence bigint"


def stream_ingest_reviews(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: Schedule | None = None,
) -> DataFrame:
    """Filter, label and clean new review files, appending to the table of processed reviews."""
    job = StreamingJob(spark, output, schedule)
    cleaned_df = reviews.clean_reviews(
        reviews.label_reviews(job.read(data_dir, "raw_reviews"))
    )
    valid_df = cleaned_df.filter(reviews.is_long_enough("text")).select(
        "review_id", col("text").alias("clean_text"), "rating", "label"
    )
    return job.append(valid_df, "reviews")


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: Schedule | None = None,
    model: str | None = None,
) -> DataFrame:
    """Score single and batch requests as they arrive, and keep running counts per label.

    Responses are partitioned by outcome, which separates rejected requests from predictions.
    """
    job = StreamingJob(spark, output, schedule)
    classifier = load_deployed_model(spark, data_dir, model)
    key_cols = ["request_id", "entry_no"]
    is_accepted = col("outcome") == requests.ACCEPTED
    prediction_cols = ("label", "confidence", "is_reliable", "by_rule")

    def score_requests(requests_df: DataFrame) -> DataFrame:
        entries = requests.list_entries(requests.check_requests(requests_df))
        return scoring.round_predictions(
            scoring.classify(entries, classifier, key_cols)
        ).select(
            *key_cols,
            "received_at",
            *(when(is_accepted, col(name)).alias(name) for name in prediction_cols),
            utc_now().alias("scored_at"),
            "rejected_payload",
            "outcome",
        )

    def count_labels(responses: DataFrame) -> DataFrame:
        low_confidence_count = count_if(~col("is_reliable")).alias("low_confidence")
        grouped_by_label = responses.filter(is_accepted).groupBy("label")
        return grouped_by_label.agg(
            count("*").alias("predictions"), low_confidence_count
        )

    sum_exprs = [F.sum(name).alias(name) for name in ("predictions", "low_confidence")]
    sinks = [
        Log("answers", partition_by=["outcome"]),
        Totals("label_counts", ["label"], count_labels, sum_exprs),
    ]
    request_stream = job.read(data_dir, "score_requests")
    responses = job.deliver_once(
        request_stream, "request_id", "received_at", sinks, score_requests
    )
    return responses.filter(is_accepted).select(
        *key_cols, "received_at", *prediction_cols
    )


def read_label_counts(spark: SparkSession, output: str) -> DataFrame:
    """Read the running total and low-confidence counts per label from `stream_score_requests`."""
    return read_current(spark, f"{output}/label_counts", _LABEL_COUNTS_SCHEMA)


def stream_feedback_log(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: Schedule | None = None,
) -> DataFrame:
    """Append corrections to the feedback log, partitioning invalid ones by rejection reason."""
    job = StreamingJob(spark, output, schedule)
    posts = job.read(data_dir, "feedback_posts")
    log_sink = Log(
        "log",
        lambda df: feedback.to_log_entries(feedback.validate_posts(df)),
        ["outcome"],
    )
    entries = job.deliver_once(posts, "post_id", "posted_at", [log_sink])
    return entries.filter(col("outcome") == "valid").select(*posts.columns)
