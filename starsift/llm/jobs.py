"""Jobs that run the operators on the tables in a data directory. Each returns an audit report.

The directory contains the Parquet tables `documents` (doc_id, text, lang, source), `labels`
(doc_id, quality), `benchmark` (item_id, text) and `pages` (page_id, url, html).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from starsift.llm import packing, quality, token_files, warc
from starsift.llm.batches import text_or_empty
from starsift.llm.decontamination import measure_contamination
from starsift.llm.extraction import extract_main_text
from starsift.llm.positional_index import PositionalIndex
from starsift.llm.sharding import assign_hilbert_shards
from starsift.llm.simhash import find_near_duplicate_groups
from starsift.llm.tokenising import load_vocabulary
from starsift.sources import files
from starsift.sources.scratch import new_scratch_path
from starsift.sources.tables import ensure_parallelism, table_path

SHARDS = 8
END_ID = 2
PACKING_TOKENIZER = "byte_bpe_50k.json"
STORAGE_TOKENIZER = "word_bpe_49k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory with all of its columns."""
    return spark.read.parquet(
        files.require_path(spark, table_path(data_dir, name), name)
    )


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(
        ensure_parallelism(read_corpus_table(spark, data_dir, "pages"))
    )


def shard_documents(
    spark: SparkSession, data_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Assign each document a shard and slot along a Hilbert curve over language, source and size.

    `size` is the text's UTF-8 byte length plus one. `law` names the metric that is balanced across
    shards, which is always `rows`.
    """
    text_bytes = text_or_empty().cast("binary")
    metadata_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        col("lang").cast("string"),
        col("source").cast("string"),
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    dimensions = ["lang", "source", "size"]
    tie_breakers = ["text_crc32", "doc_id"]
    return assign_hilbert_shards(
        metadata_df, dimensions, shards, tie_breakers
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
        "curve_index",
    )


def contamination_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report each document's overlap with the benchmark. Set `output` to persist the index."""
    index = PositionalIndex.build(
        ensure_parallelism(read_corpus_table(spark, data_dir, "documents")), output
    )
    return measure_contamination(
        index, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer: str = PACKING_TOKENIZER
) -> DataFrame:
    """Pack documents into sequences and return each chunk's position and token id checksum."""
    documents = read_corpus_table(spark, data_dir, "documents")
    chunks = packing.tokenize_and_split(
        ensure_parallelism(documents), load_vocabulary(spark, tokenizer, END_ID)
    )
    return packing.pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then read them back and return the record metadata."""
    output = output or new_scratch_path(spark, "archives")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), output)
    return warc.read_archives(spark, output).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        ensure_parallelism(read_corpus_table(spark, data_dir, "documents"))
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality model on the labels that are not held out, and score every document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = quality.train_quality_model(
        documents, read_corpus_table(spark, data_dir, "labels")
    )
    return quality.score_quality(ensure_parallelism(documents), model).select(
        "doc_id", quality.is_held_out().alias("held_out"), "score", "predicted"
    )


def store_token_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer: str = STORAGE_TOKENIZER,
) -> DataFrame:
    """Write all documents to bit-packed token files, then read them back and return their metadata."""
    output = output or new_scratch_path(spark, "tokens")
    documents = read_corpus_table(spark, data_dir, "documents")
    token_files.write_token_files(
        documents, load_vocabulary(spark, tokenizer, END_ID), output
    )
    stored_df = token_files.read_token_files(spark, output)
    return stored_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
