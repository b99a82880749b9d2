"""Detect and remove training documents that have n-gram overlap with a benchmark."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
)

from starsift.llm.frames import exclude_documents
from starsift.llm.positional_index import PositionalIndex, tokenize_for_index
from starsift.sources.scratch import stage_to_parquet, temporary_folder

WINDOW_WORDS = 13
WORDS_PER_HIT = 20


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each item's sliding windows of `window_words` words as phrase queries for the index.

    A shorter item produces a single window, and an item with no words produces none.
    """
    return (
        benchmark.select(
            col("item_id").alias("query_id"), tokenize_for_index("text").alias("words")
        )
        .filter("size(words) > 0")
        .withColumn("last", greatest(size("words") - window_words + 1, lit(1)))
        .withColumn("at", explode(sequence(lit(1), "last")))
        .select("query_id", F.slice("words", "at", window_words).alias("words"))
    )


def measure_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    slop: int = 0,
) -> DataFrame:
    """Measure how much of each indexed document is covered by benchmark windows.

    Returns `doc_id`, `n_words`, `n_hit` (words covered by any matching window), `items` (matching
    item ids, as sorted strings) and `contaminated` (true if at least one in `words_per_hit` words
    is covered). `slop` is the number of extra words allowed within a match.

    Null texts have no words, and documents with no words are never contaminated. Duplicate
    documents each get a row, while duplicate items count once. An item with a null id contributes
    to `n_hit` but is omitted from `items`.
    """
    document_keys = ["segment", "first"]
    preceding_matches = (
        Window.partitionBy(*document_keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = col("stop") - greatest(
        "start", F.max("stop").over(preceding_matches)
    )
    hits = (
        index.search(build_benchmark_windows(benchmark, window_words), slop)
        .withColumn("added", greatest(newly_covered, lit(0)))
        .groupBy(*document_keys)
        .agg(
            F.sum("added").alias("n_hit"),
            sort_array(collect_set("query_id")).alias("items"),
        )
        .withColumn("has_words", lit(True))
    )
    n_hit = coalesce("n_hit", lit(0))
    return (
        index.documents.withColumn("has_words", col("n_words") > 0)
        .join(hits, [*document_keys, "has_words"], "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            coalesce("items", array().cast("array<string>")).alias("items"),
            ((n_hit > 0) & (words_per_hit * n_hit >= col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **match_options: int
) -> DataFrame:
    """Drop the documents flagged by `measure_contamination`, preserving all columns.

    If one row is contaminated, all rows with its `doc_id` are dropped. The index is about as large
    as the corpus, so it is deleted as soon as the contaminated ids have been staged.
    """
    with temporary_folder(documents.sparkSession, "index") as index_dir:
        report = measure_contamination(
            PositionalIndex.build(documents, index_dir), benchmark, **match_options
        )
        contaminated_ids = stage_to_parquet(
            report.filter("contaminated").select("doc_id")
        )
    return exclude_documents(documents, contaminated_ids)
