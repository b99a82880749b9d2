"""Drift detection between incoming reviews and the model's training data."""

import logging
from collections.abc import Sequence
from datetime import date, datetime, timezone
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count_if,
    desc,
    length,
    lit,
    posexplode_outer,
    trunc,
    try_divide,
    when,
)

from starsift.concurrency import run_concurrently
from starsift.functions.labels import CLASSES, encode_label, is_class
from starsift.functions.terms import tokenize_clean_text
from starsift.functions.text import STYLE_FEATURES, clean_full, split_on_whitespace
from starsift.models.classifier import Classifier, load_classifier
from starsift.models.features import Embeddings
from starsift.models.scoring import RESPONSE_DECIMALS
from starsift.operators import drift, profiling
from starsift.operators.drift import REFERENCE, Distributions
from starsift.operators.joins import LookupTable
from starsift.operators.reviews import clean_reviews, add_style_features
from starsift.plans.preprocessing import read_split
from starsift.plans.scoring import load_deployed_model
from starsift.sources import files, outputs
from starsift.sources.review_files import read_reviews
from starsift.sources.scratch import checkpoint, new_scratch_path
from starsift.sources.tables import (
    create_local_df,
    read_table,
    ensure_parallelism,
    table_path,
)

logger = logging.getLogger(__name__)

CURRENT = "current"
WINDOW_SIZE = 1000
NUMERIC_FEATURES = ("text_length", "word_count", "exclamation_count", "uppercase_ratio")
MODEL_COLUMNS = ("confidence", "prediction_code")
HISTORY_SCHEMA = """
    review_date date, n_current bigint, compared_columns int, drifted_columns int,
    drift_score double, drift_detected boolean, mean_drift_pct double, label_alert boolean"""

_DAYS_PER_COMMIT = 92


class DriftSummary(NamedTuple):
    """Summary of the latest drift check. The defaults mean that no check has run yet."""

    drift_score: float = 0.0
    drift_detected: bool = False
    threshold: float = drift.DRIFTED_SHARE
    n_reference: int = 0
    n_current: int = 0
    label_drift: dict | None = None
    generated_at: str | None = None
    available: bool = False


def try_load_model(spark: SparkSession, model: str | None) -> Classifier | None:
    """Load a text classifier, or return None so a broken model cannot block the drift check."""
    if model is None:
        return None
    try:
        classifier = load_classifier(spark, model)
    except Exception as error:
        logger.warning(
            "Checking drift without predictions, as the model did not load: %s", error
        )
        return None
    return None if isinstance(classifier.features, Embeddings) else classifier


def _has_style_features(reviews: DataFrame) -> bool:
    return any(name in reviews.columns for name in STYLE_FEATURES)


def add_drift_columns(reviews: DataFrame, classifier: Classifier | None) -> DataFrame:
    """Add the drift test inputs: style features, the encoded label and model predictions.

    Existing style features are preserved, as they may have been computed before cleaning.
    """
    if not _has_style_features(reviews):
        reviews = add_style_features(reviews)
    if "label" in reviews.columns:
        reviews = reviews.withColumn("label_code", encode_label("label"))
    if classifier is None:
        return reviews
    return classifier.predict(reviews, clean_full("text")).withColumns(
        {
            "confidence": bround("confidence", RESPONSE_DECIMALS),
            "prediction_code": encode_label("predicted"),
        }
    )


def add_clean_text_features(reviews: DataFrame) -> DataFrame:
    """Add text length and word count, the style features that still apply after cleaning.

    Both are null for empty text.
    """
    has_text = col("text") != ""
    return reviews.withColumns(
        {
            "text_length": when(has_text, length("text")),
            "word_count": when(has_text, F.size(split_on_whitespace("text"))),
        }
    )


def _build_distributions(
    sides: DataFrame, classifier: Classifier | None
) -> Distributions:
    inputs = add_drift_columns(sides, classifier)
    columns = [
        name for name in (*STYLE_FEATURES, "label_code") if name in inputs.columns
    ]
    return Distributions(inputs, columns, MODEL_COLUMNS if classifier else ())


def _union_reference_and_current(reference: DataFrame, current: DataFrame) -> DataFrame:
    common_columns = [name for name in reference.columns if name in current.columns]
    return reference.select(
        *common_columns, lit(REFERENCE).alias("period")
    ).unionByName(current.select(*common_columns, lit(CURRENT).alias("period")))


def _write_label_drift(sides: DataFrame, version: str) -> dict | None:
    """Write the drift of every label and return a summary listing the four known classes."""
    if "label" not in sides.columns:
        return None
    shifts = outputs.write_and_reload(
        drift.compare_labels(sides, [CURRENT]), f"{version}/labels"
    )
    rows = shifts.orderBy(~is_class("label"), "label").take(len(CLASSES))
    metrics = ("reference_pct", "current_pct", "drift_abs")
    return {
        "label_distribution": {
            row.label: {name: row[name] for name in metrics}
            for row in rows
            if row.label in CLASSES
        },
        "mean_drift_pct": rows[0].mean_drift_pct if rows else None,
        "alert": any(row.alert for row in rows),
    }


def _write_column_tests(
    sides: DataFrame, model: str | None, version: str
) -> tuple[DataFrame, dict[str, int]]:
    """Write each column's test result and missing-value counts.

    Return the test results and the row count per period.
    """
    spark = sides.sparkSession
    distributions = _build_distributions(sides, try_load_model(spark, model))
    profile = sorted(distributions.profile.values())
    fields = ("period", "column_name", "rows", "missing")
    missing_counts = [{name: row[name] for name in fields} for row in profile]
    files.write_json(spark, f"{version}/missing_values.json", missing_counts)
    results = outputs.write_and_reload(
        distributions.verdicts().drop("period"), f"{version}/columns"
    )
    return results, {row.period: row.rows for row in profile}


def publish_drift_report(
    reference: DataFrame, current: DataFrame, output: str, model: str | None = None
) -> DataFrame:
    """Compare two review datasets on their common columns and publish a drift report.

    The report contains per-column test results (also returned), per-label drift, missing-value
    counts per period, and the summary read by `read_drift_summary`.
    """
    return _publish_report(
        _union_reference_and_current(reference, current), output, model
    )


def _publish_report(sides: DataFrame, output: str, model: str | None) -> DataFrame:
    spark = sides.sparkSession
    with outputs.publish(spark, output) as version:
        steps = [
            partial(_write_column_tests, ensure_parallelism(sides), model, version),
            partial(_write_label_drift, sides, version),
        ]
        (results, row_counts), label_summary = run_concurrently(spark, steps)
        overall_result = results.select("drift_score", "drift_detected").first() or ()
        summary = DriftSummary(
            *overall_result,
            n_reference=row_counts.get(REFERENCE, 0),
            n_current=row_counts.get(CURRENT, 0),
            label_drift=label_summary,
            generated_at=datetime.now(timezone.utc).isoformat(),
            available=True,
        )
        outputs.write_report(spark, version, summary._asdict())
    return results


def read_drift_summary(spark: SparkSession, output: str) -> DriftSummary:
    """Read the latest drift summary under `output`, or return the defaults if there is none."""
    if outputs.latest(spark, output) is None:
        return DriftSummary()
    return DriftSummary(**outputs.read_report(spark, output))


def run_drift_report(
    spark: SparkSession,
    reference: str,
    current: str,
    output: str,
    model: str | None = None,
    file_format: str = "csv",
) -> DataFrame:
    """Publish the drift report for two sets of review files.

    For a `run_preprocess` output, `reference` reads the train split and `current` the test split.
    If the reference has style features, the same features are computed from the current raw text.
    Otherwise, both datasets are compared on the length and word count of their cleaned text.
    A `text_clean` column is preferred to `text` wherever cleaned text is needed.
    """

    def read_input(path: str, split: str) -> DataFrame:
        if outputs.latest(spark, path):
            return read_split(spark, path).filter(col("split") == split)
        return read_reviews(spark, path, file_format)

    datasets = [read_input(reference, "train"), read_input(current, "test")]

    def prepare_features(df: DataFrame) -> DataFrame:
        text = col("text_clean" if "text_clean" in df.columns else "text")
        if not _has_style_features(datasets[0]):
            return add_clean_text_features(clean_reviews(df.withColumn("text", text)))
        return (df if _has_style_features(df) else add_style_features(df)).withColumn(
            "text", text
        )

    return publish_drift_report(*map(prepare_features, datasets), output, model)


def _read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, "labeled_reviews").filter(col("dataset") == name)


def _read_with_training_reference(
    spark: SparkSession,
    data_dir: str,
    dataset: str = "recent",
    period: Column | str = CURRENT,
) -> DataFrame:
    """Read training reviews tagged as the reference and `dataset` reviews tagged with `period`."""
    period_expr = when(col("dataset") == "train", REFERENCE).otherwise(period)
    reviews = read_table(spark, data_dir, "labeled_reviews")
    return (
        reviews.filter(col("dataset").isin("train", dataset))
        .withColumn("period", period_expr)
        .dropna(subset="period")
    )


def _review_date() -> Column:
    return col("reviewed_at").cast("date")


def drift_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Publish a per-column drift report comparing recent reviews with the training data."""
    return _publish_report(
        _read_with_training_reference(spark, data_dir),
        output or new_scratch_path(spark, "drift"),
        model or table_path(data_dir, "model_terms"),
    )


def drift_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drift test inputs for every labelled review."""
    reviews = ensure_parallelism(read_table(spark, data_dir, "labeled_reviews"))
    return add_drift_columns(reviews, load_deployed_model(spark, data_dir)).select(
        "review_id",
        "dataset",
        *STYLE_FEATURES,
        "confidence",
        "label_code",
        "prediction_code",
    )


def label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the label distributions of the recent reviews and the training data."""
    return drift.compare_labels(
        _read_with_training_reference(spark, data_dir), [CURRENT]
    ).drop("period")


def _compute_drift_statistics(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    labelled = ensure_parallelism(
        _read_with_training_reference(spark, data_dir).filter(is_class("label"))
    )
    inputs = add_drift_columns(labelled, load_deployed_model(spark, data_dir))
    return Distributions(inputs, columns).statistics()


def numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Wasserstein distance and Kolmogorov-Smirnov test for each numeric column."""
    return _compute_drift_statistics(
        spark, data_dir, [*NUMERIC_FEATURES, "confidence"]
    ).select(
        "column_name", "wasserstein", "wasserstein_normed", "ks_statistic", "ks_p_value"
    )


def categorical_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jensen-Shannon distance and p-value for URL presence, labels and predictions."""
    return _compute_drift_statistics(
        spark, data_dir, ["has_url", "label_code", "prediction_code"]
    ).select("column_name", "categories", "jensen_shannon", "p_value")


def text_only_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the test reviews for drift using only cleaned text and labels."""
    reviews = clean_reviews(
        ensure_parallelism(_read_with_training_reference(spark, data_dir, "test"))
    )
    return (
        _build_distributions(add_clean_text_features(reviews), None)
        .verdicts()
        .drop("period")
    )


def latest_window_drift(
    spark: SparkSession, data_dir: str, size: int = WINDOW_SIZE
) -> DataFrame:
    """Check only the latest `size` reviews, to detect drift early."""
    dated_reviews = _read_dataset(spark, data_dir, "recent").dropna(
        subset="reviewed_at"
    )
    latest_reviews = dated_reviews.orderBy(
        desc("reviewed_at"), desc("review_id")
    ).limit(size)
    reviews = _union_reference_and_current(
        ensure_parallelism(_read_dataset(spark, data_dir, "train")), latest_reviews
    )
    classifier = try_load_model(spark, table_path(data_dir, "model_terms"))
    return _build_distributions(reviews, classifier).verdicts().drop("period")


def _compute_daily_drift(
    sides: DataFrame, daily_counts: dict[date, int], classifier: Classifier | None
) -> DataFrame:
    days = create_local_df(
        sides.sparkSession,
        [(day.isoformat(), day, count) for day, count in daily_counts.items()],
        "period string, review_date date, n_current bigint",
    )
    column_summary = (
        _build_distributions(ensure_parallelism(sides), classifier)
        .verdicts()
        .groupBy("period")
        .agg(
            F.count("*").cast("int").alias("compared_columns"),
            count_if("drifted").cast("int").alias("drifted_columns"),
            F.max("drift_score").alias("drift_score"),
            F.max("drift_detected").alias("drift_detected"),
        )
    )
    label_summary = (
        drift.compare_labels(sides, [day.isoformat() for day in daily_counts])
        .groupBy("period")
        .agg(
            F.max("mean_drift_pct").alias("mean_drift_pct"),
            F.max("alert").alias("label_alert"),
        )
    )
    return (
        days.join(column_summary, "period", "left")
        .join(label_summary, "period", "left")
        .drop("period")
    )


def read_drift_history(spark: SparkSession, output: str) -> DataFrame:
    """Read the stored drift results for every day checked so far."""
    version = outputs.latest(spark, output)
    if version is None:
        return create_local_df(spark, [], HISTORY_SCHEMA)
    return spark.read.schema(HISTORY_SCHEMA).parquet(f"{version}/history")


def nightly_drift_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_day: date = date.min,
    last_day: date = date.max,
    only_missing: bool = False,
) -> DataFrame:
    """Compute daily drift for recent reviews in a date range and upsert it into the history.

    Each batch of up to a quarter shares one pass over the reference and one commit. Set
    `only_missing` to resume an interrupted run by skipping days already in the history.
    """
    output = output or new_scratch_path(spark, "drift-history")
    classifier = try_load_model(spark, table_path(data_dir, "model_terms"))
    daily_counts = dict(
        _read_dataset(spark, data_dir, "recent")
        .groupBy(_review_date())
        .count()
        .collect()
    )
    existing_rows = read_drift_history(spark, output).collect() if only_missing else []
    pending_days = daily_counts.keys() - {
        None,
        *(row.review_date for row in existing_rows),
    }
    days = sorted(day for day in pending_days if first_day <= day <= last_day)
    for start in range(0, len(days), _DAYS_PER_COMMIT):
        batch = days[start : start + _DAYS_PER_COMMIT]
        period = when(_review_date().isin(batch), _review_date().cast("string"))
        reviews = _read_with_training_reference(spark, data_dir, period=period)
        results = _compute_daily_drift(
            reviews, {day: daily_counts[day] for day in batch}, classifier
        )
        unchanged_rows = read_drift_history(spark, output).filter(
            ~col("review_date").isin(batch)
        )
        with outputs.publish(spark, output) as version:
            unchanged_rows.unionByName(results).write.parquet(f"{version}/history")
    return read_drift_history(spark, output)


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's daily out-of-vocabulary rate and its training baseline."""
    reviews = ensure_parallelism(
        _read_with_training_reference(
            spark, data_dir, period=_review_date().cast("string")
        )
    )
    terms = posexplode_outer(tokenize_clean_text(clean_full("text"))).alias(
        "position", "term"
    )
    vocabulary = read_table(spark, data_dir, "model_terms").select(
        "term", lit(True).alias("known")
    )
    occurrences = reviews.select("period", "review_id", terms)
    totals = checkpoint(
        LookupTable(vocabulary)
        .join(occurrences, ["term"], ["review_id"], "left")
        .groupBy("period")
        .agg(
            count_if(coalesce("position", lit(0)) == 0).alias("reviews"),
            F.count("term").alias("words"),
            (F.count("term") - F.count("known")).alias("unknown_words"),
        )
        .withColumn("unknown_share", try_divide("unknown_words", "words"))
    )
    is_reference = col("period") == REFERENCE
    reference_oov_rate = totals.filter(is_reference).select("unknown_share").scalar()
    return totals.filter(~is_reference).select(
        col("period").cast("date").alias("review_date"),
        *totals.drop("period").columns,
        reference_oov_rate.alias("reference_unknown_share"),
    )


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per dataset and column, and flag constant columns as uninformative."""
    reviews = read_table(spark, data_dir, "labeled_reviews")
    return profiling.count_missing(reviews, "dataset", ["text", "label", "reviewed_at"])


def approx_numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly style feature drift in the raw reviews against the training data."""
    dated_reviews = ensure_parallelism(
        read_table(spark, data_dir, "raw_reviews").dropna(subset="reviewed_at")
    )
    monthly_reviews = dated_reviews.withColumn(
        "period", trunc(_review_date(), "month").cast("string")
    )
    reference = add_style_features(
        ensure_parallelism(_read_dataset(spark, data_dir, "train"))
    )
    return drift.screen_distributions(
        add_style_features(monthly_reviews), reference, NUMERIC_FEATURES
    ).select(
        col("period").cast("date").alias("month_start"),
        "column_name",
        "reviews",
        "ks_statistic",
    )
