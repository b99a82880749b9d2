"""Review file I/O, with column mapping for varying source schemas and lossless CSV options."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from starsift.sources import files
from starsift.sources.scratch import stage_to_parquet

# Source column names for each field, in order of preference.
TEXT_FIELDS = ("text", "reviewText")
RATING_FIELDS = ("rating", "overall")
VERIFIED_FIELDS = ("verified_purchase", "verified")
# The text field falls back to the first column whose lowercase name contains one of these.
TEXT_FIELD_HINTS = ("text", "review")

# Quotes are escaped by doubling them, so a backslash is an ordinary character.
_CSV_DIALECT = {"header": True, "escape": '"', "encoding": "UTF-8"}
_READ_OPTIONS = {"csv": {**_CSV_DIALECT, "multiLine": True, "enforceSchema": False}}
# Multiline CSV is not splittable (one task reads each file), so cap the records per file.
_WRITE_OPTIONS = {
    "csv": {
        **_CSV_DIALECT,
        "lineSep": "\n",
        "quoteAll": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "maxRecordsPerFile": 500_000,
    }
}


def write_reviews(
    reviews: DataFrame, path: str, file_format: str, partition_by: Sequence[str] = ()
) -> None:
    """Write reviews to a new directory as 'csv', 'parquet' or 'json'."""
    writer = reviews.write.format(file_format).options(
        **_WRITE_OPTIONS.get(file_format, {})
    )
    writer.partitionBy(*partition_by).save(path)


def read_reviews(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read review files, taking column names from the files if no schema is given."""
    reader = spark.read.format(file_format).options(
        **_READ_OPTIONS.get(file_format, {})
    )
    return reader.load(files.require_path(spark, path, "reviews"), schema=schema)


def resolve_columns(raw_df: DataFrame) -> DataFrame:
    """Normalise a supported source schema to review_id, text, rating and verified_purchase.

    If review_id is missing, IDs are generated and the rows staged to Parquet to keep them stable.
    """

    def find_column(candidates: Sequence[str]) -> str | None:
        return next((name for name in candidates if name in raw_df.columns), None)

    fallback_text_cols = [
        name
        for name in raw_df.columns
        if any(hint in name.lower() for hint in TEXT_FIELD_HINTS)
    ]
    text_col = find_column(
        [*TEXT_FIELDS, *(name for name in fallback_text_cols if name != "review_id")]
    )
    rating_col = find_column(RATING_FIELDS)
    verified_col = find_column(VERIFIED_FIELDS)
    if text_col is None or rating_col is None:
        raise ValueError(
            f"Need a text and a rating column, but found only {raw_df.columns}"
        )
    output_cols = (
        raw_df[text_col].cast("string").alias("text"),
        raw_df[rating_col].try_cast("double").alias("rating"),
        (raw_df[verified_col] if verified_col else lit(True))
        .try_cast("boolean")
        .alias("verified_purchase"),
    )
    if "review_id" in raw_df.columns:
        return raw_df.select(col("review_id").cast("long"), *output_cols)
    return stage_to_parquet(
        raw_df.select(monotonically_increasing_id().alias("review_id"), *output_cols)
    )
