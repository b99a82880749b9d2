"""Text vectorisers as `pyspark.ml.Pipeline` stages.

Each takes a column of raw text, cleans it, and adds an MLlib vector that any estimator accepts.
Both the estimators and their fitted models are saved and loaded with their pipeline.
"""

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from starsift.functions.terms import tokenize_clean_text
from starsift.functions.text import clean_full
from starsift.matrices import to_ragged_list_array
from starsift.models.features import MeanWordVectors, Tfidf
from starsift.operators import vocabulary
from starsift.operators.word_vectors import learn_word_vectors, pool_word_vectors
from starsift.sources.scratch import stage_to_parquet
from starsift.workers import arrow_udf


class _TextStage(
    HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    def __init__(self, inputCol: str = "text", outputCol: str = "features"):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol)

    def _text(self) -> Column:
        return clean_full(self.getInputCol())


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.features.save(self.sparkSession, path)


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> "_FittedStage":
        model = super().load(path)
        model.features = model.kind.load(self.sparkSession, path)
        return model


class _FittedStage(_TextStage, Model):
    kind: type[Tfidf | MeanWordVectors]

    def __init__(self, features: Tfidf | MeanWordVectors | None = None):
        super().__init__()
        self.features = features

    def write(self) -> _ModelWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> _ModelReader:
        return _ModelReader(cls)


class TfidfModel(_FittedStage):
    """Adds the sparse, length-normalised TF-IDF vector of each text."""

    kind = Tfidf

    def _transform(self, dataset: DataFrame) -> DataFrame:
        to_matrix = self.features.to_matrix

        @arrow_udf(VectorUDT())
        def to_sparse_vectors(token_lists: pa.Array) -> pa.Array:
            rows, columns, weights, (num_rows, num_features) = to_matrix(token_lists)
            lengths = np.bincount(rows, minlength=num_rows)
            list_arrays = (
                to_ragged_list_array(pa.array(values), lengths)
                for values in (columns, weights)
            )
            fields = [
                np.zeros(num_rows, np.int8),
                np.full(num_rows, num_features, np.int32),
                *list_arrays,
            ]
            return pa.StructArray.from_arrays(fields, VectorUDT.sqlType().names)

        return dataset.withColumn(
            self.getOutputCol(), to_sparse_vectors(tokenize_clean_text(self._text()))
        )


class TfidfVectoriser(_TextStage, Estimator):
    """Fits a vocabulary of unigrams and bigrams, indexed in alphabetical order."""

    def _fit(self, dataset: DataFrame) -> TfidfModel:
        statistics = vocabulary.term_statistics(
            dataset, tokenize_clean_text(self._text())
        )
        selected_terms = vocabulary.choose_vocabulary(
            statistics, dataset.count()
        ).select("term", "idf")
        return self._copyValues(
            TfidfModel(Tfidf.of(selected_terms.toArrow().sort_by("term")))
        )


class WordVectorModel(_FittedStage):
    """Adds the mean vector of each text's in-vocabulary words, and their count as `known_words`."""

    kind = MeanWordVectors

    def _transform(self, dataset: DataFrame) -> DataFrame:
        rows = dataset.select(struct("*").alias("row"), self._text().alias("text"))
        pooled = pool_word_vectors(rows, col("text"), self.features.vectors, key=None)
        vector = array_to_vector("vector").alias(self.getOutputCol())
        return pooled.select("row.*", "known_words", vector)


class WordVectoriser(_TextStage, Estimator):
    """Learns a vector for every word that occurs at least twice."""

    def _fit(self, dataset: DataFrame) -> WordVectorModel:
        vectors = learn_word_vectors(
            stage_to_parquet(dataset.select(self._text().alias("text")))
        )
        return self._copyValues(
            WordVectorModel(MeanWordVectors(stage_to_parquet(vectors)))
        )
