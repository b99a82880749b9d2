import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from starsift.llm import jobs, quality
from starsift.llm.line_crf import forward_backward
from starsift.sources.tables import create_local_df
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents
from tests.support import read_table_rows


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return [
        jobs.read_corpus_table(spark, data_dir, name)
        for name in ("documents", "labels")
    ]


@pytest.fixture(scope="module")
def model(tables):
    return quality.train_quality_model(*tables)


@pytest.mark.parametrize("stickiness", [0, 1.3, -0.7])
def test_forward_backward_marginals_match_brute_force(stickiness):
    line_counts = np.array([3, 1, 6, 2])
    logits = np.random.default_rng(1).normal(0, 2, line_counts.sum())
    marginals, agreement_probs = [], []
    for doc_logits in np.split(logits, np.cumsum(line_counts)[:-1]):
        labels = np.array(list(product([0, 1], repeat=len(doc_logits))))
        matches_next = labels[:, 1:] == labels[:, :-1]
        weights = np.exp(labels @ doc_logits + stickiness * matches_next.sum(axis=1))
        marginals += list(weights @ labels / weights.sum())
        agreement_probs += [*weights @ matches_next / weights.sum(), 0]
    assert np.allclose(
        forward_backward(logits, line_counts, stickiness), [marginals, agreement_probs]
    )


def test_held_out_recall_meets_per_class_thresholds(spark, data_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(data_dir, "labels")
    }
    rows = jobs.classify_quality(spark, data_dir).collect()
    assert len(rows) == len(read_table_rows(data_dir, "documents"))
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    for label, min_recall in {0: 0.85, 1: 0.98}.items():
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


def test_held_out_labels_and_row_order_do_not_change_the_model(tables, model):
    documents_df, labels_df = tables
    flipped_label = when(quality.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels_df = labels_df.withColumn("quality", flipped_label)
    assert quality.train_quality_model(documents_df.repartition(5), labels_df) == model


def test_detects_spam_line_among_high_quality_lines(spark, data_dir, model):
    high_quality_ids = {
        row["doc_id"] for row in read_table_rows(data_dir, "labels") if row["quality"]
    }
    texts = (
        row["text"]
        for row in read_table_rows(data_dir, "documents")
        if row["doc_id"] in high_quality_ids
    )
    lines = [line for text in texts for line in text.split("\n") if len(line) > 300][:6]
    # Insert a synthetic spam line.
    lines.insert(3, "BUY!! NOW!! " * 60)
    scored_df = documents(spark, [(1, "\n".join(lines))]).select(
        quality.line_quality("text", model), quality.quality_score("text", model)
    )
    marginals, score = scored_df.first()
    assert marginals[3] < 0.5 < min(marginals[0], marginals[-1])
    assert score == pytest.approx(np.average(marginals, weights=list(map(len, lines))))


def test_edge_case_scores_depend_only_on_text(spark, model):
    rows = [*EDGE_CASE_DOCUMENTS, (11, "\n" * 50_000)]
    scored_rows = quality.score_quality(documents(spark, rows), model).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    scores = {row.doc_id: row.score for row in scored_rows}
    assert (
        scores[1] == scores[2] == scores[3] == scores[11] == 0
        and scores[5] == scores[6]
    )
    assert quality.score_quality(documents(spark, []), model).isEmpty()


def test_non_blank_text_scores_one_half_without_usable_labels(spark):
    unusable_labels = [(1, None), (None, 1), (2, 0), (2, 1), (12345, 0), (2**62, 0)]
    documents_df = documents(spark, EDGE_CASE_DOCUMENTS)
    labels_df = create_local_df(spark, unusable_labels, "doc_id long, quality int")
    scored_df = quality.score_quality(
        documents_df,
        quality.train_quality_model(documents_df, labels_df, max_lines=100),
    )
    for row in scored_df.collect():
        assert row.score == pytest.approx(0.5 * bool((row.text or "").strip()))
