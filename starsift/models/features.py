"""Feature extractors that convert reviews to numeric vectors."""

import io
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, xxhash64

from starsift.functions.terms import tokenize
from starsift.matrices import (
    Matrix,
    SharedMatrix,
    SparseMatrix,
    to_ragged_list_array,
    to_matrix,
)
from starsift.models.training_set import OverlappingFeatureGroups
from starsift.operators.word_vectors import pool_word_vectors
from starsift.sources import files
from starsift.workers import arrow_udf


class Features(Protocol):
    """The feature extractor interface required by a classifier."""

    def attach(self, df: DataFrame, input_col: Column, key: Sequence[str]) -> DataFrame:
        """Add a `features` column derived from `input_col`. The `key` columns identify a row."""

    def to_matrix(self, batch: pa.Array, /) -> Matrix:
        """Convert a batch of the `features` column to a matrix inside a task."""

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the state that the `load` class method needs to restore this extractor."""

    def digest(self) -> bytes:
        """Return bytes that identify this extractor's fitted state."""


def _sublinear_term_frequencies(token_lists: pa.Array, terms: pa.Array) -> SparseMatrix:
    """Compute `1 + log(count)` for each vocabulary term among a row's unigrams and bigrams."""
    tokens = token_lists.flatten()
    token_rows = pc.list_parent_indices(token_lists).to_numpy()
    bigrams = pc.binary_join_element_wise(
        tokens[:-1], tokens[1:], pa.scalar(" ", tokens.type)
    )
    bigram_rows = np.where(token_rows[:-1] == token_rows[1:], token_rows[1:], -1)
    rows = np.concatenate([token_rows, bigram_rows])
    columns = (
        pc.index_in(pa.chunked_array([tokens, bigrams]), terms).fill_null(-1).to_numpy()
    )
    is_valid = (rows >= 0) & (columns >= 0)
    entries, counts = np.unique(
        (rows * len(terms) + columns)[is_valid], return_counts=True
    )
    rows, columns = (
        part.astype(np.int32) for part in np.divmod(entries, max(len(terms), 1))
    )
    return SparseMatrix(
        rows, columns, 1 + np.log(counts), (len(token_lists), len(terms))
    )


def _row_norms(tf: SparseMatrix, idf: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each IDF-weighted row, or 1 for an all-zero row."""
    squared_norms = np.bincount(
        tf.rows, (tf.values * idf[tf.columns]) ** 2, tf.shape[0]
    )
    return np.sqrt(np.where(squared_norms > 0, squared_norms, 1))


def _word_overlaps(terms: pa.Array, idf: np.ndarray) -> OverlappingFeatureGroups:
    """Group each unigram with the bigrams it starts, and separately with those it ends.

    A unigram occurs about as often as all the bigrams in either group combined.
    """
    term_tokens = [term.split(" ") for term in terms.to_pylist()]
    prefix_ids, suffix_ids = (
        np.unique(
            np.array([tokens[i] for tokens in term_tokens], object), return_inverse=True
        )[1]
        for i in (0, -1)
    )
    signs = np.array([1 if len(tokens) == 1 else -1 for tokens in term_tokens])
    steps = np.divide(signs[:, None], idf, out=np.zeros(idf.shape), where=idf > 0)
    return OverlappingFeatureGroups(
        np.stack([2 * prefix_ids, 2 * suffix_ids + 1]), steps
    )


def table_digest(df: DataFrame) -> bytes:
    """Return an order-independent checksum of a DataFrame of distinct rows."""
    return repr(df.agg(bit_xor(xxhash64(*df.columns))).first()[0]).encode()


@dataclass(frozen=True)
class Tfidf:
    """L2-normalised TF-IDF weights over a fixed vocabulary of unigrams and bigrams.

    Terms are looked up inside the task. Spark has no hash lookup within a row, and exploding
    and joining would shuffle about 40 rows per review.
    """

    terms: pa.Array
    idf: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.Table) -> "Tfidf":
        """Build the extractor from a table with `term` and `idf`, preserving row order."""
        return cls(vocabulary["term"].combine_chunks(), vocabulary["idf"].to_numpy())

    def attach(self, df: DataFrame, input_col: Column, key: Sequence[str]) -> DataFrame:
        return df.withColumn("features", tokenize(input_col))

    def to_matrix(self, token_lists: pa.Array) -> SparseMatrix:
        tf = _sublinear_term_frequencies(token_lists, self.terms)
        weights = tf.values * self.idf[tf.columns]
        return tf._replace(values=weights / _row_norms(tf, self.idf)[tf.rows])

    def overlaps(self) -> OverlappingFeatureGroups:
        """Return the groups of nearly collinear terms."""
        return _word_overlaps(self.terms, self.idf[:, None])

    def name_entries(self, matrix: SparseMatrix, value_name: str) -> pa.ListArray:
        """Convert each row of a document-term matrix to a list of (term, value) structs."""
        entries = pa.StructArray.from_arrays(
            [self.terms.take(matrix.columns), pa.array(matrix.values)],
            ["term", value_name],
        )
        return to_ragged_list_array(
            entries, np.bincount(matrix.rows, minlength=matrix.shape[0])
        )

    def weights(self, token_lists: Column) -> Column:
        """Return each row's in-vocabulary unigrams and bigrams with their TF-IDF weights."""

        @arrow_udf("array<struct<term: string, weight: double>>")
        def compute_term_weights(batch: pa.Array) -> pa.Array:
            return self.name_entries(self.to_matrix(batch), "weight")

        return compute_term_weights(token_lists)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        buffer = io.BytesIO()
        pq.write_table(pa.table({"term": self.terms, "idf": self.idf}), buffer)
        files.write_bytes(spark, f"{model_dir}/vocabulary.parquet", buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Tfidf":
        content = files.read_bytes(spark, f"{model_dir}/vocabulary.parquet")
        return cls.of(pq.read_table(pa.BufferReader(content)))

    def digest(self) -> bytes:
        return "\n".join(self.terms.to_pylist()).encode() + self.idf.tobytes()


class SharedTfidf:
    """TF-IDF for several vocabularies, with term frequencies computed once over their union.

    The union starts with the terms of the first vocabulary.
    """

    def __init__(self, vocabularies: Sequence[Tfidf]):
        self._terms = pa.concat_arrays([vocab.terms for vocab in vocabularies]).unique()
        self._idf = np.zeros((len(self._terms), len(vocabularies)))
        for fit, vocab in enumerate(vocabularies):
            self._idf[pc.index_in(vocab.terms, self._terms).to_numpy(), fit] = vocab.idf

    def to_matrix(self, token_lists: pa.Array) -> SharedMatrix:
        tf = _sublinear_term_frequencies(token_lists, self._terms)
        norms = np.column_stack([_row_norms(tf, idf) for idf in self._idf.T])
        return SharedMatrix(tf, 1 / norms, self._idf)

    def overlaps(self) -> OverlappingFeatureGroups:
        """Return the groups of nearly collinear terms for each vocabulary."""
        return _word_overlaps(self._terms, self._idf)


@dataclass(frozen=True)
class MeanWordVectors:
    """Features computed by mean-pooling a text's learned word vectors."""

    vectors: DataFrame

    to_matrix = staticmethod(to_matrix)

    def attach(self, df: DataFrame, input_col: Column, key: Sequence[str]) -> DataFrame:
        pooled = pool_word_vectors(df, input_col, self.vectors, key)
        return pooled.select(*df.columns, col("vector").alias("features"))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        self.vectors.write.parquet(f"{model_dir}/word_vectors")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "MeanWordVectors":
        return cls(spark.read.parquet(f"{model_dir}/word_vectors"))

    def digest(self) -> bytes:
        return table_digest(self.vectors)


@dataclass(frozen=True)
class Embeddings:
    """Sentence embeddings precomputed by an external encoder. The input is vectors, not text."""

    to_matrix = staticmethod(to_matrix)

    def attach(self, df: DataFrame, input_col: Column, key: Sequence[str]) -> DataFrame:
        return df.withColumn("features", input_col)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """No-op: there is no fitted state to save."""

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Embeddings":
        return cls()

    def digest(self) -> bytes:
        return b""
