"""Streaming tests for redelivery, out-of-order data and restarts. See `test_against_sql` for single runs."""

import os
import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit

from starsift.models.classifier import Classifier
from starsift.models.features import MeanWordVectors
from starsift.models.linear import Logistic
from starsift.plans import scoring
from starsift.sources.tables import create_local_df
from starsift.streaming import intake
from tests.support import add_file, assert_same_rows, read_table_rows


def make_overlapping_batches(
    data_dir: str, table: str, overlap: int = 15
) -> list[list[dict]]:
    """Shuffle a table's rows and split them into two batches that share `overlap` rows."""
    rows = read_table_rows(data_dir, table)
    random.Random(4).shuffle(rows)
    midpoint = len(rows) // 2
    return [rows[: midpoint + overlap], rows[midpoint:]]


def test_stream_ingests_new_file_with_old_modification_time(spark, tmp_path, output):
    review = {"text": "a fine tent for the price", "rating": 5.0}
    input_dir = add_file(tmp_path, "raw_reviews", [{"review_id": 1, **review}])
    intake.stream_ingest_reviews(spark, input_dir, output)
    add_file(tmp_path, "raw_reviews", [{"review_id": 2, **review}])
    os.utime(max(tmp_path.glob("raw_reviews.parquet/*")), (0, 0))
    assert intake.stream_ingest_reviews(spark, input_dir, output).count() == 2


def collect_batch_responses(
    spark, data_dir: str, columns: list[str], model_path: str | None = None
) -> list:
    single_df = scoring.score_single_requests(spark, data_dir, model=model_path)
    batch_df = scoring.score_batch_requests(spark, data_dir, model=model_path)
    single_df = single_df.withColumn("entry_no", lit(1)).select(columns)
    return single_df.union(
        batch_df.withColumn("by_rule", lit(False)).select(columns)
    ).collect()


@pytest.mark.parametrize("kind", ["terms", "word vectors"])
def test_stream_scoring_matches_batch_when_model_exceeds_in_task_limit(
    spark, small_data_dir, output, monkeypatch, kind
):
    model_path = None
    if kind == "word vectors":
        rng, model_path = np.random.default_rng(1), output
        terms = read_table_rows(small_data_dir, "model_terms")
        words = [row["term"] for row in terms if " " not in row["term"]]
        rows = [(word, 2, rng.normal(size=100).tolist()) for word in words]
        vectors_df = create_local_df(
            spark, rows, "word string, occurrences long, vector array<float>"
        )
        head = Logistic(rng.normal(size=(101, 4)))
        Classifier("word_lr", MeanWordVectors(vectors_df), head).save(spark, model_path)
    columns = ["request_id", "entry_no", "label", "confidence", "by_rule"]
    expected = collect_batch_responses(spark, small_data_dir, columns, model_path)
    monkeypatch.setattr("starsift.models.classifier.IN_TASK_TERMS", 100)
    monkeypatch.setattr("starsift.operators.word_vectors.FREQUENT_WORDS", 100)
    streamed_df = intake.stream_score_requests(spark, small_data_dir, model=model_path)
    assert_same_rows(streamed_df.select(columns), expected)


def test_stream_scoring_matches_batch_with_redelivered_requests(
    spark, data_dir, tmp_path, output
):
    for rows in make_overlapping_batches(data_dir, "score_requests"):
        input_dir = add_file(tmp_path, "score_requests", rows)
        model_path = f"{data_dir}/model_terms.parquet"
        streamed_df = intake.stream_score_requests(
            spark, input_dir, output, model=model_path
        )
    responses_df = streamed_df.drop("received_at")
    expected = collect_batch_responses(spark, data_dir, responses_df.columns)
    assert_same_rows(responses_df, expected)
    totals = Counter(row.label for row in expected)
    unreliable_counts = Counter(row.label for row in expected if not row.is_reliable)
    counts_df = intake.read_label_counts(spark, output)
    assert_same_rows(
        counts_df,
        ((label, totals[label], unreliable_counts[label]) for label in totals),
    )
    rejected_filter = "outcome != 'accepted'"
    assert_same_rows(
        spark.read.parquet(f"{output}/answers")
        .filter(rejected_filter)
        .select("request_id", "outcome"),
        scoring.validate_score_requests(spark, data_dir)
        .filter(rejected_filter)
        .select("request_id", "outcome")
        .collect(),
    )


def run_until(spark, job, *conditions):
    """Run a streaming job until each condition is met in order, then stop it and return its result."""
    with ThreadPoolExecutor() as pool:
        future = pool.submit(job)
        try:
            deadline = time.monotonic() + 180
            for condition in conditions:
                while not condition():
                    assert not future.done() and time.monotonic() < deadline
                    time.sleep(0.5)
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    return future.result()
