"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate, pack.

Each stage takes the SparkSession, the previous stage's output, and the data directory containing
the `labels` and `benchmark` tables. The filtering stages preserve the input schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from starsift.llm import decontamination, packing, quality, simhash
from starsift.llm.jobs import END_ID, PACKING_TOKENIZER, read_corpus_table
from starsift.llm.tokenising import load_vocabulary
from starsift.sources.scratch import stage_to_parquet
from starsift.sources.tables import ensure_parallelism


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the line-level quality model on labelled documents and drop low-quality documents.

    Null, empty and blank texts are always dropped. If no document is labelled, the rest are kept.
    """
    model = quality.train_quality_model(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return quality.drop_low_quality(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with SimHash, keeping the smallest ID in each cluster.

    Uses three-word shingles and a maximum Hamming distance of 3. Null, empty and blank texts form
    a single cluster. Exact duplicate rows are reduced to one.
    """
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark 13-grams cover at least 5% of the words.

    Documents with no words are kept.
    """
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into one row per piece, with its `ids` and sequence position.

    A null or empty text encodes to the end token ID alone. Use `packing.assemble_sequences` to
    concatenate the pieces.
    """
    pieces = packing.tokenize_and_split(
        docs, load_vocabulary(spark, PACKING_TOKENIZER, END_ID)
    )
    return packing.pack(pieces).select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results as Parquet."""
    docs = ensure_parallelism(read_corpus_table(spark, sf_dir, "documents"))
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        docs = stage_to_parquet(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
