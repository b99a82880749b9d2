"""Input table schemas and readers, plus a helper for small in-memory DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.sources import files

SCHEMAS = {
    "raw_reviews": """
        review_id bigint, rating double, title string, text string,
        images array<struct<url: string, attachment_type: string>>,
        asin string, parent_asin string, user_id string, reviewed_at timestamp_ntz,
        helpful_vote int, verified_purchase boolean""",
    "review_exports": "line_id bigint, export_name string, line string",
    "labeled_reviews": """
        review_id bigint, dataset string, text string, label string, reviewed_at timestamp_ntz""",
    "review_vectors": "review_id bigint, embedding array<float>",
    "model_outputs": "review_id bigint, model_name string, logits array<double>",
    "model_terms": """
        term string, idf double,
        w_negatif double, w_neutre double, w_positif double, w_spam double""",
    "model_runs": """
        run_id string, experiment_id bigint, status string, started_at timestamp_ntz,
        model_name string, model_type string, imbalance_strategy string,
        f1_weighted double, f1_macro double, accuracy double,
        f1_negatif double, f1_neutre double, f1_positif double, f1_spam double,
        cv_f1_mean double, cv_f1_std double, artifacts array<string>""",
    "model_versions": """
        version_id bigint, experiment_id bigint, version_no int, run_id string, stage string,
        created_at timestamp_ntz""",
    "score_requests": """
        request_id bigint, received_at timestamp_ntz, caller string, kind string, text string,
        texts array<string>, verified_purchase boolean, want_explanation boolean""",
    "feedback_posts": """
        post_id bigint, posted_at timestamp_ntz, text string, predicted_label string,
        correct_label string, comment_text string""",
    "metric_events": """
        event_id bigint, ts timestamp_ntz, arrived_at timestamp_ntz, pod string, metric string,
        endpoint string, http_method string, status_code int, started_at timestamp_ntz,
        label string, value double""",
    "metric_scrapes": """
        scrape_id bigint, pod string, scraped_at timestamp_ntz,
        samples array<struct<metric: string, tag: string, le: string, value: double>>""",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table's Parquet file or directory under `data_dir`."""
    return f"{data_dir}/{table_name}.parquet"


def read_with_table_schema(
    spark: SparkSession, path: str, table_name: str
) -> DataFrame:
    """Read Parquet at any path with the schema of the named table."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        files.require_path(spark, path, table_name)
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory."""
    return read_with_table_schema(spark, table_path(data_dir, table_name), table_name)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive text processing.

    Only shuffles when the partition count is at most half the core count, so large inputs are
    never shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame backed by a local relation, which needs no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
