"""Document quality scoring with a line-level conditional random field (CRF), using text only."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, crc32, size

from starsift.functions.draws import shuffle_key
from starsift.llm.batches import (
    select_id_and_text,
    limit_arrow_batch_size,
    map_text_batches,
    release_memory,
    slice_batches,
    text_or_empty,
)
from starsift.llm.line_crf import LineModel, document_scores, fit_line_model
from starsift.llm.line_features import FEATURES, LineFeatures, extract_line_features
from starsift.matrices import to_ragged_list_array
from starsift.sources.scratch import checkpoint
from starsift.workers import arrow_udf

QUALITY_THRESHOLD = 0.3
MAX_TRAINING_DOCUMENTS = 12_000
MAX_TRAINING_LINES = 150_000

_HOLDOUT_MODULUS = 5
# Short lines take far more memory as features than as text, so slices are smaller than usual.
_SLICE_BYTES = 2**19


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether an id is in the deterministic 20% holdout set. Null ids return false."""
    return (
        crc32(col(id_col).cast("string").cast("binary")) % _HOLDOUT_MODULUS
    ).eqNullSafe(0)


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, max_documents: int, max_lines: int
) -> tuple[LineFeatures, np.ndarray]:
    """Return line features and per-document labels (true if good) for a shuffled sample."""
    training_labels = (
        labels.filter(col("quality").isin(0, 1) & ~is_held_out())
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(avg("quality").alias("quality"))
        .filter(col("quality").isin(0, 1))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", shuffle_key("doc_id"))
    )
    sample_df = select_id_and_text(documents).join(
        broadcast(training_labels.orderBy("draw").limit(max_documents)), "doc_id"
    )

    def featurize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        features, lengths, line_counts = extract_line_features(batch["text"])
        return pa.record_batch(
            {
                "draw": batch["draw"],
                "quality": batch["quality"],
                "features": to_ragged_list_array(
                    pa.array(features.ravel()), line_counts * len(FEATURES)
                ),
                "lengths": to_ragged_list_array(
                    pa.array(lengths, pa.int32()), line_counts
                ),
            }
        )

    schema = "draw long, quality double, features array<float>, lengths array<int>"
    features_df = checkpoint(map_text_batches(sample_df, featurize_batch, schema))
    doc_sizes = features_df.groupBy("draw").agg(F.sum(size("lengths")).alias("lines"))
    doc_sizes = doc_sizes.toArrow().sort_by("draw")
    within_budget, remaining_lines = [], max_lines
    for lines in doc_sizes["lines"].to_pylist():
        within_budget.append(lines <= remaining_lines)
        remaining_lines -= lines * within_budget[-1]
    selected_df = documents.sparkSession.createDataFrame(
        doc_sizes.filter(pa.array(within_budget, pa.bool_()))
    )
    table = features_df.join(broadcast(selected_df), "draw").toArrow().sort_by("draw")
    features, lengths = (
        table[name].combine_chunks() for name in ("features", "lengths")
    )
    lines = LineFeatures(
        features.flatten().to_numpy().reshape(-1, len(FEATURES)),
        lengths.flatten().to_numpy(),
        lengths.value_lengths().to_numpy(),
    )
    return lines, table["quality"].to_numpy() == 1


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_lines: int = MAX_TRAINING_LINES,
) -> LineModel:
    """Train a model on `labels.quality` (1 good, 0 bad), excluding the holdout set.

    Training uses a reproducible random sample of at most `max_documents` whole documents and
    `max_lines` total lines. Null, conflicting and unmatched labels are ignored. If there are no
    labels, the model scores every line 0.5.
    """
    model = fit_line_model(
        *_sample_training_data(documents, labels, max_documents, max_lines)
    )
    release_memory()
    return model


def _predict_line_marginals(
    texts: pa.Array, model: LineModel
) -> Iterator[tuple[LineFeatures, np.ndarray]]:
    for batch in slice_batches(
        iter([pa.record_batch({"text": texts})]), max_bytes=_SLICE_BYTES
    ):
        lines = extract_line_features(batch["text"])
        yield lines, model.marginals(lines)


def line_quality(text: Column | str, model: LineModel) -> Column:
    """Return an array column with the probability that each line is good, in line order."""
    limit_arrow_batch_size(SparkSession.active())

    @arrow_udf("array<double>")
    def marginals(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                to_ragged_list_array(pa.array(probs), lines.per_document)
                for lines, probs in _predict_line_marginals(texts, model)
            ]
        )

    return marginals(text_or_empty(text))


def quality_score(text: Column | str, model: LineModel) -> Column:
    """Return the expected fraction of the text that is in good lines, from 0 to 1.

    Blank lines have zero weight, so null, empty or blank text scores 0.
    """
    limit_arrow_batch_size(SparkSession.active())

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    document_scores(*prediction)
                    for prediction in _predict_line_marginals(texts, model)
                ]
            )
        )

    return score(text_or_empty(text))


def score_quality(
    documents: DataFrame, model: LineModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add or replace the columns `score` and `predicted` (1 if `score >= threshold`, else 0).

    Each row is scored independently, including duplicates, so no shuffle is needed.
    """
    scored_df = documents.withColumn("score", quality_score("text", model))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    documents: DataFrame, model: LineModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the documents that score at least `threshold`, with the schema unchanged."""
    return documents.filter(quality_score("text", model) >= threshold)
