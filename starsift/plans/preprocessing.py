"""Preprocessing: from labelled reviews to cleaned train and test sets."""

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, lit, struct

from starsift.functions.labels import CLASSES
from starsift.functions.text import clean_full
from starsift.operators import reviews
from starsift.operators.sampling import split_train_test
from starsift.plans.ingestion import read_labelled, run_ingest
from starsift.sources import files, outputs
from starsift.sources.review_files import read_reviews, write_reviews
from starsift.sources.scratch import checkpoint, new_scratch_path, stage_to_parquet
from starsift.sources.tables import read_table, ensure_parallelism, table_path

_SPLITS = ("test", "train")


def run_preprocess(
    spark: SparkSession,
    source: str,
    output: str,
    profile: str = "basic",
    file_format: str = "csv",
) -> DataFrame:
    """Clean labelled reviews, drop those left too short, and publish an 80/20 split by label.

    The 'full' profile also folds accents, and keeps the rating, the purchase flag and the style
    features of the raw text. Train and test go to separate folders, in the format of the input.
    The report counts all rows, and lists the four classes by name.
    """
    labelled_df = ensure_parallelism(read_labelled(spark, source, file_format))
    if profile == "full":
        labelled_df = reviews.add_style_features(labelled_df)
    else:
        labelled_df = labelled_df.select("review_id", "text", "label")
    is_valid = coalesce(reviews.is_long_enough("text") & isnotnull("label"), lit(False))
    flagged_df = reviews.clean_reviews(labelled_df, profile).select(
        *labelled_df.drop("label").columns, "label", is_valid.alias("kept")
    )
    cleaning_obs = Observation()
    split_obs = Observation()
    cleaned_df = stage_to_parquet(
        flagged_df.observe(
            cleaning_obs,
            _count_total_and_per_class(lit(True), "loaded"),
            _count_total_and_per_class(col("kept"), "kept"),
        )
    )
    split_df = split_train_test(cleaned_df.filter("kept").drop("kept")).observe(
        split_obs,
        *(
            _count_total_and_per_class(col("split") == split, split)
            for split in _SPLITS
        ),
    )
    with outputs.publish(spark, output) as version_dir:
        write_reviews(split_df, f"{version_dir}/reviews", file_format, ["split"])
        layout = {"file_format": file_format, "schema": split_df.schema.toDDL()}
        files.write_json(spark, f"{version_dir}/layout.json", layout)
        outputs.write_report(
            spark, version_dir, _build_report(cleaning_obs.get | split_obs.get)
        )
    return read_split(spark, output)


def _count_total_and_per_class(condition: Column, name: str) -> Column:
    """Build an aggregate struct counting the rows matching `condition`, in total and per class."""
    per_class = (
        count_if(condition & (col("label") == label)).alias(label) for label in CLASSES
    )
    return struct(count_if(condition).alias("rows"), *per_class).alias(name)


def _build_report(counts: dict[str, Row]) -> dict:
    def get_class_counts(name: str) -> dict[str, int]:
        return {label: counts[name][label] for label in CLASSES if counts[name][label]}

    loaded_count = counts["loaded"].rows
    kept_count = counts["kept"].rows
    return {
        "loaded": loaded_count,
        "kept": kept_count,
        "removed": loaded_count - kept_count,
        "labels_before": get_class_counts("loaded"),
        "labels_after": get_class_counts("kept"),
        "splits": [
            {
                "split": split,
                "label": label,
                "reviews": counts[split][label],
                "share": counts[split][label] / max(counts[split].rows, 1),
            }
            for split in _SPLITS
            for label in get_class_counts("kept")
        ],
    }


def read_split(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `run_preprocess`. Filtering on `split` enables partition pruning."""
    version_dir = outputs.require_latest_version(spark, path, "preprocessed reviews")
    layout = files.read_json(spark, f"{version_dir}/layout.json")
    return read_reviews(spark, f"{version_dir}/reviews", **layout)


def _ingest_and_preprocess(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    profile: str,
    file_format: str,
) -> DataFrame:
    output = output or new_scratch_path(spark, "preprocessed")
    labelled_path = f"{output}/labelled"
    run_ingest(
        spark,
        table_path(data_dir, "raw_reviews"),
        labelled_path,
        file_format=file_format,
    )
    return run_preprocess(spark, labelled_path, f"{output}/split", profile, file_format)


def preprocess_basic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the dump, apply basic cleaning and split it into train and test CSV files."""
    return _ingest_and_preprocess(spark, data_dir, output, "basic", "csv")


def preprocess_full(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the dump, add style features, apply full cleaning and write train and test tables."""
    return _ingest_and_preprocess(spark, data_dir, output, "full", "parquet")


def _read_raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "raw_reviews"))


def clean_text_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise raw reviews for modelling: strip tags, URLs, accents, digits and punctuation."""
    return _read_raw_reviews(spark, data_dir).select(
        "review_id", clean_full("text").alias("clean_text")
    )


def text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five style features for each raw review."""
    return reviews.add_style_features(
        _read_raw_reviews(spark, data_dir).select("review_id", "text")
    ).drop("text")


def filter_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw reviews that each filter removes, and those that pass all filters."""
    return reviews.count_filter_outcomes(_read_raw_reviews(spark, data_dir))


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the fully preprocessed reviews 80/20 and report the class balance of each split."""
    cleaned_df = reviews.clean_reviews(
        reviews.label_reviews(_read_raw_reviews(spark, data_dir))
    )
    valid_df = cleaned_df.filter(reviews.is_long_enough("text")).select(
        "review_id", "label"
    )
    return reviews.class_balance(split_train_test(checkpoint(valid_df)))


def compare_cleaning_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ingested reviews per label for which basic and full cleaning differ."""
    return reviews.compare_profiles(
        reviews.label_reviews(_read_raw_reviews(spark, data_dir))
    )
