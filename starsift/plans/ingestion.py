"""Ingestion: from review dumps and exports to labelled reviews, and audits of its rules."""

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit, struct

from starsift.concurrency import run_concurrently
from starsift.functions.labels import CLASSES
from starsift.functions.terms import tokenize_clean_text
from starsift.functions.text import clean_full
from starsift.operators import exports, profiling, reviews, sampling
from starsift.sources import outputs
from starsift.sources.review_files import read_reviews, resolve_columns, write_reviews
from starsift.sources.scratch import checkpoint, new_scratch_path
from starsift.sources.tables import SCHEMAS, read_table, ensure_parallelism, table_path

SAMPLE_SIZE = 5000
PROFILED = (
    "text",
    "title",
    "rating",
    "verified_purchase",
    "asin",
    "parent_asin",
    "user_id",
)


def _read_raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_reviews")


def read_labelled(
    spark: SparkSession, path: str, file_format: str = "csv"
) -> DataFrame:
    """Read labelled reviews from the output of `run_ingest`, or from files of the same layout."""
    input_path = outputs.resolve_input_path(spark, path, "reviews", "labelled reviews")
    return read_reviews(spark, input_path, file_format, reviews.LABELLED_SCHEMA)


def run_ingest(
    spark: SparkSession,
    source: str,
    output: str,
    max_samples: int | None = None,
    source_format: str = "parquet",
    source_schema: str | None = SCHEMAS["raw_reviews"],
    file_format: str = "csv",
) -> DataFrame:
    """Filter and label a review dump, and publish it with its counts per label and rating.

    If `max_samples` is set, only a sample balanced by rating is written. If `source_schema` is
    empty, the source columns are resolved by name. Returns all valid reviews, with a `sampled`
    flag marking those that were written.
    """
    raw_df = resolve_columns(
        read_reviews(spark, source, source_format, source_schema or None)
    )
    labelled_df = reviews.label_reviews(raw_df)
    if max_samples is None:
        flagged_df = labelled_df.withColumn("sampled", lit(True))
    else:
        flagged_df = sampling.sample_balanced(labelled_df, max_samples)
    values_by_column = {"label": CLASSES, "rating": range(1, sampling.STAR_RATINGS + 1)}
    count_exprs = (
        struct(*(count_if(col(name) == val).alias(str(val)) for val in values)).alias(
            name
        )
        for name, values in values_by_column.items()
    )
    observation = Observation()
    output_df = (
        flagged_df.filter("sampled").drop("sampled").observe(observation, *count_exprs)
    )
    with outputs.publish(spark, output) as version_dir:
        write_reviews(output_df, f"{version_dir}/reviews", file_format)
        report = {
            f"per_{name}": counts.asDict() for name, counts in observation.get.items()
        }
        outputs.write_report(spark, version_dir, report)
    return flagged_df


def ingest_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the raw dump and read back the published labelled reviews."""
    output = output or new_scratch_path(spark, "labelled")
    run_ingest(spark, table_path(data_dir, "raw_reviews"), output)
    return read_labelled(spark, output)


def ingest_reviews_sampled(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_samples: int = SAMPLE_SIZE,
) -> DataFrame:
    """Ingest a sample balanced by rating, and return all valid reviews with a `sampled` flag."""
    output = output or new_scratch_path(spark, "labelled")
    flagged_df = run_ingest(
        spark, table_path(data_dir, "raw_reviews"), output, max_samples
    )
    return flagged_df.select("review_id", "rating", "label", "sampled")


def proportional_sample(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Flag an exact-size sample of the ingested reviews, stratified proportionally by rating."""
    ratings_df = reviews.label_reviews(_read_raw_reviews(spark, data_dir)).select(
        "review_id", "rating"
    )
    return sampling.sample_proportionally(ratings_df, size)


def export_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the text, rating and purchase fields of each export, and count its malformed lines."""
    lines_df = ensure_parallelism(read_table(spark, data_dir, "review_exports"))
    return exports.infer_layouts(exports.list_fields(lines_df))


def ingest_review_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest JSON Lines exports with differing schemas, and return the outcome of each line.

    Publishes three Parquet tables: `reviews` (valid rows, in the output schema of `run_ingest`),
    `quarantine` (rejected lines with their reason) and `unusable_exports` (their field names).
    """
    lines_df = ensure_parallelism(read_table(spark, data_dir, "review_exports"))
    fields_df = checkpoint(exports.list_fields(lines_df))
    layouts_df = exports.infer_layouts(fields_df)
    outcomes_df = checkpoint(exports.label_lines(lines_df, layouts_df))
    is_valid = col("outcome") == "kept"
    tables = {
        "reviews": outcomes_df.filter(is_valid).select(
            col("line_id").alias("review_id"), *reviews.labelled_columns()
        ),
        "quarantine": outcomes_df.filter(~is_valid).select(
            "line_id", "export_name", "outcome", "rejected_line"
        ),
        "unusable_exports": fields_df.join(
            layouts_df.filter(~col("usable")), "export_name"
        ).select("export_name", "field"),
    }
    with outputs.publish(
        spark, output or new_scratch_path(spark, "exports")
    ) as version_dir:
        writes = (
            partial(df.write.parquet, f"{version_dir}/{name}")
            for name, df in tables.items()
        )
        run_concurrently(spark, writes)
    return outcomes_df.drop("rejected_line")


def spam_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each raw review under all three spam rule sets, to see where they disagree."""
    return reviews.flag_spam(_read_raw_reviews(spark, data_dir))


def spam_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews that each spam rule matches, and those flagged by that rule alone."""
    return reviews.count_rule_hits(
        ensure_parallelism(_read_raw_reviews(spark, data_dir))
    )


def label_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of ingested reviews by label and rating."""
    return reviews.distribution_by_label_and_rating(
        reviews.label_reviews(_read_raw_reviews(spark, data_dir))
    )


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each profiled column of the dump, and flag constant columns."""
    return profiling.estimate_distinct(_read_raw_reviews(spark, data_dir), PROFILED)


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the frequent unigrams and bigrams of the whole dump, as vocabulary candidates."""
    raw_df = ensure_parallelism(_read_raw_reviews(spark, data_dir))
    return profiling.sketch_frequent_terms(
        raw_df, tokenize_clean_text(clean_full("text"))
    )
