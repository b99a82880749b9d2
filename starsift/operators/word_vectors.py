"""Train word vectors and embed texts by mean pooling.

Skip-gram training implicitly factorises the word-context positive pointwise mutual information
(PPMI) matrix (Levy and Goldberg, 2014). This module computes that matrix exactly and factorises it
by subspace iteration. The matrix and vectors stay distributed, so every repeated word is trained
the same way at any vocabulary size, and the result depends only on the texts and the seed.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    transform,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starsift.functions.draws import SEED, random_int, random_uniform
from starsift.functions.text import split_on_whitespace
from starsift.functions.vectors import divide_vector, vector_sum
from starsift.matrices import SparseMatrix, to_list_array, to_matrix
from starsift.operators.joins import LookupTable
from starsift.sources.scratch import checkpoint, stage_to_parquet
from starsift.workers import arrow_udf, map_batches

DIMENSIONS = 100
CONTEXT_WORDS = 5
MIN_OCCURRENCES = 2
PASSES = 5
FREQUENT_WORDS = 200_000
TILE_ENTRIES = 2_000_000
TILE_WORDS = 100_000

_RIDGE_EPSILON = 1e-12
_WORD_BATCH_SIZE = 4096
_VECTOR_SUM_SCHEMA = pa.schema({"word": pa.string(), "vector": pa.list_(pa.float64())})


def _sort_by_frequency(word_counts: DataFrame) -> DataFrame:
    return word_counts.orderBy(desc("occurrences"), "word")


def _build_in_memory_vector_sum(vectors: DataFrame) -> Callable[[Column], Column]:
    """Build a UDF returning a word list's in-vocabulary count `known` and vector sum `total`."""
    table = vectors.select("word", "vector").toArrow()
    matrix = to_matrix(table["vector"]) if table.num_rows else np.zeros((0, DIMENSIONS))
    broadcast_vectors = vectors.sparkSession.sparkContext.broadcast(
        (table["word"].combine_chunks(), np.asfortranarray(matrix, np.float32))
    )

    @arrow_udf("known int, total array<double>")
    def sum_word_vectors(word_lists: pa.Array) -> pa.Array:
        vocabulary, embeddings = broadcast_vectors.value
        word_ids = pc.index_in(word_lists.flatten(), vocabulary)
        rows = pc.list_parent_indices(word_lists).filter(word_ids.is_valid()).to_numpy()
        shape = (len(word_lists), len(vocabulary))
        counts = SparseMatrix(
            rows, word_ids.drop_null().to_numpy(), np.ones(len(rows)), shape
        )
        known_counts = pa.array(
            np.bincount(rows, minlength=len(word_lists)), pa.int32()
        )
        return pa.StructArray.from_arrays(
            [known_counts, to_list_array(counts @ embeddings)], ["known", "total"]
        )

    return sum_word_vectors


def _build_association_matrix(
    sentences: DataFrame, word_counts: DataFrame
) -> DataFrame:
    """Build the sparse PPMI matrix as (`word`, `context`, `strength`) rows.

    Co-occurrences are weighted by proximity. Diagonal entries ensure that every word gets a vector.
    """
    right_context = F.slice("words", col("at") + 2, CONTEXT_WORDS)
    pair_key = least("one", "other").alias("one"), greatest("one", "other").alias(
        "other"
    )
    pairs = (
        sentences.select("words", posexplode("words").alias("at", "one"))
        .select("one", posexplode(right_context).alias("gap", "other"))
        .where("one != other")
        .groupBy(*pair_key)
        .agg(F.sum(CONTEXT_WORDS - col("gap")).alias("ratio"))
    )
    count_lookup = LookupTable(word_counts)
    pairs = stage_to_parquet(pairs)
    for word_col in ("one", "other"):
        joined = count_lookup.join(
            pairs.withColumn("word", col(word_col)), ["word"], ["one", "other"]
        )
        pairs = joined.selectExpr("one", "other", "ratio / occurrences AS ratio")
    total_count = word_counts.agg(F.sum("occurrences")).first()[0] or 0
    pmi = log(col("ratio") * total_count / (CONTEXT_WORDS * (CONTEXT_WORDS + 1)))
    return (
        pairs.withColumn("strength", pmi)
        .where("strength > 0")
        .selectExpr("stack(2, one, other, other, one) AS (word, context)", "strength")
        .union(word_counts.selectExpr("word", "word", "1.0D"))
    )


def _inverse_gram(vectors: DataFrame, power: float) -> np.ndarray:
    """Raise the vectors' Gram matrix to a negative `power`; -1/2 gives the whitening matrix."""

    def compute_gram(batch: pa.RecordBatch) -> pa.RecordBatch:
        matrix = to_matrix(batch["vector"])
        return pa.record_batch(
            {"row": np.arange(DIMENSIONS), "part": to_list_array(matrix.T @ matrix)}
        )

    partials = map_batches(
        vectors.select("vector"), compute_gram, "row long, part array<double>"
    )
    gram = (
        partials.groupBy("row")
        .agg(vector_sum("part").alias("sums"))
        .toArrow()
        .sort_by("row")
    )
    eigvals, eigvecs = np.linalg.eigh(to_matrix(gram["sums"]))
    return (
        eigvecs * (np.abs(eigvals) + _RIDGE_EPSILON * eigvals.max()) ** power
    ) @ eigvecs.T


def _compute_tile_sums(
    entries: pa.Table, contexts: pa.Table, whitening: np.ndarray
) -> pa.Table:
    """Compute each word's weighted sum of whitened context vectors within one tile.

    Whitening and summing both run in batches, so only the whitened vectors are held as a copy.
    """
    if not entries.num_rows:
        return _VECTOR_SUM_SCHEMA.empty_table()
    whitened = np.empty((contexts.num_rows, DIMENSIONS), order="F")
    for start in range(0, contexts.num_rows, _WORD_BATCH_SIZE):
        batch_slice = slice(start, start + _WORD_BATCH_SIZE)
        whitened[batch_slice] = to_matrix(contexts["vector"][batch_slice]) @ whitening
    words = entries["word"].unique()
    weights = entries["strength"].to_numpy()
    rows = pc.index_in(entries["word"], words).to_numpy()
    columns = pc.index_in(entries["context"], contexts["word"]).to_numpy()
    order = np.argsort(rows)
    starts = np.arange(0, len(words), _WORD_BATCH_SIZE, rows.dtype)
    batches = np.split(order, rows.searchsorted(starts[1:], sorter=order))
    sums = []
    for start, indices in zip(starts, batches, strict=True):
        shape = (min(_WORD_BATCH_SIZE, len(words) - start), contexts.num_rows)
        submatrix = SparseMatrix(
            rows[indices] - start, columns[indices], weights[indices], shape
        )
        sums.append(to_list_array(submatrix @ whitened))
    return pa.table({"word": words, "vector": pa.chunked_array(sums)})


def _multiply_tiled(matrix: DataFrame, vectors: DataFrame, tiles: int) -> DataFrame:
    """Run one subspace iteration: multiply `matrix` by the orthonormalised vectors tile by tile."""
    whitening = _inverse_gram(vectors, -1 / 2)

    def multiply_tile(entries: pa.Table, contexts: pa.Table) -> pa.Table:
        return _compute_tile_sums(entries, contexts, whitening)

    tiled = matrix.withColumns(
        {"i": random_int(tiles, "word"), "j": random_int(tiles, "context")}
    )
    tile_row = explode(sequence(lit(0).cast("long"), lit(tiles - 1)))
    replicated = vectors.select(
        "*", tile_row.alias("i"), random_int(tiles, "word").alias("j")
    )
    return (
        tiled.groupBy("i", "j")
        .cogroup(replicated.groupBy("i", "j"))
        .applyInArrow(multiply_tile, from_arrow_schema(_VECTOR_SUM_SCHEMA))
        .groupBy("word")
        .agg(vector_sum("vector").alias("vector"))
    )


def learn_word_vectors(reviews: DataFrame, seed: int = SEED) -> DataFrame:
    """Return `word`, `occurrences` and a unit `vector` for each repeated word in cleaned `text`."""
    sentences = reviews.select(split_on_whitespace("text").alias("words"))
    word_counts = stage_to_parquet(
        sentences.select(explode("words").alias("word"))
        .groupBy("word")
        .agg(count("*").alias("occurrences"))
        .where(col("occurrences") >= MIN_OCCURRENCES)
    )
    vocab_size = word_counts.count()
    if not vocab_size:
        return word_counts.withColumn("vector", lit(None).cast("array<float>"))
    matrix = stage_to_parquet(_build_association_matrix(sentences, word_counts))
    tiles = 1 + math.ceil(
        max(math.sqrt(matrix.count() / TILE_ENTRIES), vocab_size / TILE_WORDS)
    )
    initial_vector = transform(
        sequence(lit(1), lit(DIMENSIONS)),
        lambda dim: random_uniform("word", dim, seed=seed) - 0.5,
    )
    vectors = word_counts.select("word", initial_vector.alias("vector"))
    for _ in range(PASSES):
        vectors = checkpoint(_multiply_tiled(matrix, vectors, tiles))
    # This leaves each component weighted by the square root of its singular value.
    scaling = _inverse_gram(vectors, -1 / 4)

    @arrow_udf("array<float>")
    def scale_and_normalise(sums: pa.Array) -> pa.Array:
        rows = to_matrix(sums) @ scaling
        return to_list_array(
            (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(np.float32)
        )

    return word_counts.join(vectors, "word").withColumn(
        "vector", scale_and_normalise("vector")
    )


def pool_word_vectors(
    df: DataFrame,
    text: Column,
    vectors: DataFrame,
    key: Sequence[str] | None = ("review_id",),
) -> DataFrame:
    """Add `total_words`, `known_words` and the known words' mean `vector` (zeros if none).

    The top `FREQUENT_WORDS` vectors are broadcast and summed within each task. The remaining words
    are too rare to be hot keys, so they are joined; both paths give the same mean. If no unique
    row `key` is available, pass None to generate a surrogate key for that join.
    """
    frequent_vectors = _sort_by_frequency(vectors).limit(FREQUENT_WORDS)
    tokenised = df.withColumn("_words", split_on_whitespace(text))
    known_count = col("_sums.known")
    total = col("_sums.total")
    if vectors.count() > FREQUENT_WORDS:
        if key is None:
            tokenised = stage_to_parquet(
                tokenised.withColumn("_row", monotonically_increasing_id())
            )
            key = ["_row"]
        rare_sums = (
            tokenised.select(*key, explode("_words").alias("word"))
            .join(broadcast(frequent_vectors.select("word")), "word", "left_anti")
            .join(vectors, "word")
            .groupBy(*key)
            .agg(
                count("*").alias("_rare_known"),
                vector_sum("vector").alias("_rare_total"),
            )
        )
        tokenised = tokenised.join(rare_sums, list(key), "left")
        known_count = (known_count + coalesce("_rare_known", lit(0))).cast("int")
        total = coalesce(zip_with(total, "_rare_total", lambda a, b: a + b), total)
    return tokenised.withColumn(
        "_sums", _build_in_memory_vector_sum(frequent_vectors)("_words")
    ).select(
        *df.columns,
        size("_words").alias("total_words"),
        known_count.alias("known_words"),
        divide_vector(total, greatest(known_count, lit(1))).alias("vector"),
    )
