"""DataFrame inference and persistence for fitted review classifiers."""

import hashlib
import io
import time
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_max, col

from starsift.functions.labels import CLASSES, top_class
from starsift.matrices import to_list_array
from starsift.models.boosting import BoostedTrees
from starsift.models.features import Embeddings, Features, MeanWordVectors, Tfidf
from starsift.models.linear import CalibratedMargins, Logistic
from starsift.models.term_table import BIAS_TERM, COEFFICIENTS, JoinedTerms
from starsift.operators.joins import collect_if_small
from starsift.sources import files, outputs
from starsift.sources.tables import read_with_table_schema
from starsift.workers import arrow_udf

METADATA_FILE = "model.json"
IN_TASK_TERMS = 500_000

_FEATURE_TYPES = {
    cls.__name__: cls for cls in (Tfidf, JoinedTerms, MeanWordVectors, Embeddings)
}
_HEAD_TYPES = {cls.__name__: cls for cls in (Logistic, CalibratedMargins, BoostedTrees)}


@dataclass(frozen=True)
class Classifier:
    """A feature extractor and a classification head that predicts the four class probabilities."""

    name: str
    features: Features
    head: Logistic | CalibratedMargins | BoostedTrees

    @cached_property
    def identity(self) -> str:
        """A 16-digit hex fingerprint of the model's features and weights."""
        arrays = (
            np.ascontiguousarray(array).tobytes() for array in vars(self.head).values()
        )
        return hashlib.sha256(b"".join([self.features.digest(), *arrays])).hexdigest()[
            :16
        ]

    def predict(
        self,
        df: DataFrame,
        input_col: Column,
        key: Sequence[str] = ("review_id",),
        timed: bool = False,
    ) -> DataFrame:
        """Add `probabilities`, the `predicted` class and its `confidence` for a text or embedding.

        Text is used as is, so clean it first to match the training data. `timed` also adds
        `seconds`: the inference time of the row's Arrow batch divided by the batch size.
        """
        to_matrix = self.features.to_matrix
        head = self.head
        fields = ["probabilities", "seconds"]

        @arrow_udf("probabilities array<double>, seconds double")
        def class_probabilities(features: pa.Array) -> pa.Array:
            start_time = time.perf_counter()
            probabilities = to_list_array(head.probabilities(to_matrix(features)))
            seconds = np.full(
                len(features), (time.perf_counter() - start_time) / len(features)
            )
            return pa.StructArray.from_arrays([probabilities, seconds], fields)

        return (
            self.features.attach(df, input_col, key)
            .withColumn("features", class_probabilities("features"))
            .withColumns({name: col("features")[name] for name in fields[: 1 + timed]})
            .withColumn("predicted", top_class("probabilities"))
            .withColumn("confidence", array_max("probabilities"))
            .drop("features")
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model with its name and class list, in formats with no executable code."""
        self.features.save(spark, model_dir)
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self.head))
        files.write_bytes(spark, f"{model_dir}/head.npz", buffer.getvalue())
        metadata = {
            "name": self.name,
            "classes": CLASSES,
            "features": type(self.features).__name__,
            "head": type(self.head).__name__,
        }
        files.write_json(spark, f"{model_dir}/{METADATA_FILE}", metadata)


def _build_softmax_head(intercepts: np.ndarray) -> Logistic:
    return Logistic(np.vstack([intercepts, np.eye(len(CLASSES))]))


def _coefficients(table: pa.Table) -> np.ndarray:
    return np.column_stack([table[name].to_numpy() for name in COEFFICIENTS])


def from_term_table(model_terms: DataFrame) -> Classifier:
    """Build a linear classifier from a term table whose `BIAS_TERM` row holds the intercepts.

    Up to `IN_TASK_TERMS` terms are sent to every task. A larger table is joined instead.
    """
    table = collect_if_small(model_terms, IN_TASK_TERMS)
    if table is None:
        bias = model_terms.filter(col("term") == BIAS_TERM).toArrow()
        head = _build_softmax_head(_coefficients(bias).sum(axis=0))
        return Classifier("tfidf_lr", JoinedTerms(model_terms), head)
    is_bias = pc.field("term") == BIAS_TERM
    bias = table.filter(is_bias)
    terms = table.filter(~is_bias).sort_by("term")
    head = Logistic(np.vstack([_coefficients(bias).sum(axis=0), _coefficients(terms)]))
    return Classifier("tfidf_lr", Tfidf.of(terms), head)


def load_classifier(spark: SparkSession, path: str) -> Classifier:
    """Load a model from any supported storage format.

    The path may hold a saved `Classifier`, the output of a job that publishes one, or a Parquet
    term table.
    """
    model_dir = outputs.resolve_input_path(spark, path, "model", "a model")
    if files.exists(spark, f"{model_dir}/{METADATA_FILE}"):
        return _load_saved(spark, model_dir)
    return from_term_table(read_with_table_schema(spark, model_dir, "model_terms"))


def _load_saved(spark: SparkSession, model_dir: str) -> Classifier:
    metadata = files.read_json(spark, f"{model_dir}/{METADATA_FILE}")
    if tuple(metadata["classes"]) != CLASSES:
        raise ValueError(
            f"The model at {model_dir} has other classes: {metadata['classes']}"
        )
    with np.load(
        io.BytesIO(files.read_bytes(spark, f"{model_dir}/head.npz"))
    ) as arrays:
        head = _HEAD_TYPES[metadata["head"]](**arrays)
    features = _FEATURE_TYPES[metadata["features"]].load(spark, model_dir)
    return Classifier(metadata["name"], features, head)
