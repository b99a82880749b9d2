"""Count unigrams and bigrams, and select a TF-IDF vocabulary from the counts."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    element_at,
    get,
    inline,
    lit,
    log,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from starsift.functions.terms import with_bigrams

VOCABULARY_SIZE = 10_000
MIN_DOCUMENTS = 2
MAX_DOCUMENT_SHARE = Fraction(95, 100)


def count_terms(
    documents: DataFrame, tokens: Column, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per document and distinct `term`, with `occurrences` and `keep_cols`.

    Terms are counted by run-length encoding each row's sorted term array, which avoids a shuffle.
    """
    terms, ends = col("terms"), col("run_ends")
    run_ends = transform(
        terms,
        lambda term, i: when(~term.eqNullSafe(get(terms, i + 1)), i + 1).otherwise(0),
    )
    term_counts = transform(
        ends,
        lambda end, i: struct(
            element_at(terms, end).alias("term"),
            (end - coalesce(get(ends, i - 1), lit(0))).alias("occurrences"),
        ),
    )
    return (
        documents.select(*keep_cols, tokens.alias("tokens"))
        .select(*keep_cols, sort_array(with_bigrams("tokens")).alias("terms"))
        .withColumn("run_ends", array_remove(run_ends, 0))
        .select(*keep_cols, inline(term_counts))
    )


def term_statistics(
    documents: DataFrame, tokens: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each term's document frequency and total count, grouped by `group_cols`.

    Each document's distinct terms are appended to its term array, so one aggregation gives both.
    """
    terms = documents.select(*group_cols, tokens.alias("tokens")).withColumn(
        "terms", with_bigrams("tokens")
    )
    exploded = posexplode(concat("terms", array_distinct("terms"))).alias(
        "position", "term"
    )
    is_occurrence = col("position") < col("length")
    return (
        terms.withColumn("length", size("terms"))
        .select(*group_cols, "length", exploded)
        .groupBy("term", *group_cols)
        .agg(
            count_if(~is_occurrence).alias("doc_count"),
            count_if(is_occurrence).alias("total_count"),
        )
    )


def choose_vocabulary(
    term_stats: DataFrame, document_count: int, vocab_size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Select the most frequent terms within the document frequency bounds, adding index and IDF."""
    max_documents = int(MAX_DOCUMENT_SHARE * document_count)
    top_terms = (
        term_stats.filter(col("doc_count").between(MIN_DOCUMENTS, max_documents))
        .orderBy(desc("total_count"), "term")
        .limit(vocab_size)
    )
    return top_terms.select(
        "term",
        (row_number().over(Window.orderBy("term")) - 1).alias("term_index"),
        "doc_count",
        "total_count",
        (log((1 + document_count) / (1 + col("doc_count"))) + 1).alias("idf"),
    )
