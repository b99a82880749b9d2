import statistics
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest

from starsift.functions.labels import CLASSES
from starsift.models.attribution import explain
from starsift.models.classifier import Classifier
from starsift.models.features import Tfidf
from starsift.models.linear import CalibratedMargins
from starsift.plans import scoring, scoring_sql
from starsift.sources import outputs
from starsift.sources.tables import create_local_df
from tests import plain_python
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_same_rows,
    read_table_rows,
    weighted_f1,
)


@pytest.fixture(scope="module")
def model(data_dir) -> plain_python.LinearModel:
    return plain_python.LinearModel(read_table_rows(data_dir, "model_terms"))


def read_unique_requests(data_dir: str, kind: str) -> list[dict]:
    rows = read_table_rows(data_dir, "score_requests")
    return list(
        {row["request_id"]: row for row in rows if row["kind"] == kind}.values()
    )


def is_valid_text(text: str | None) -> bool:
    return text is not None and 5 <= len(text) <= 5000 and not text.isspace()


def format_prediction(prediction: tuple) -> tuple:
    return (
        prediction[0],
        *(round(value, 4) for value in prediction[1:]),
        prediction[1] >= 0.6,
    )


def test_model_probabilities(spark, data_dir, model):
    reviews = read_table_rows(data_dir, "labeled_reviews")
    predictions = {row["review_id"]: model.predict(row["text"]) for row in reviews}
    expected = (
        (key, *prediction, prediction[1] >= 0.6)
        for key, prediction in predictions.items()
    )
    assert_same_rows(scoring.model_probabilities(spark, data_dir), expected)


def test_single_requests_are_scored_or_rejected(spark, data_dir, model, output):
    single_requests = read_unique_requests(data_dir, "single")
    expected = [
        (
            row["request_id"],
            row["text"].strip(),
            *format_prediction(model.serve(row["text"], row["verified_purchase"])),
            plain_python.is_spam(row["text"], row["verified_purchase"], "serving"),
        )
        for row in single_requests
        if is_valid_text(row["text"])
    ]
    assert_same_rows(scoring.score_single_requests(spark, data_dir, output), expected)
    num_low_confidence = sum(not row[-2] for row in expected)
    counts = {
        **Counter(row[2] for row in expected),
        "low_confidence": num_low_confidence,
    }
    assert outputs.read_report(spark, output) == counts
    responses_df = spark.read.parquet(f"{outputs.latest(spark, output)}/responses")
    rejected_df = responses_df.filter(
        "outcome != 'accepted' AND rejected_payload IS NOT NULL"
    )
    assert rejected_df.count() == len(single_requests) - len(expected) > 0


def test_batch_scoring_preserves_input_order(spark, data_dir, model, output):
    batches = {
        row["request_id"]: [text.strip() for text in row["texts"] if text.strip()]
        for row in read_unique_requests(data_dir, "batch")
        if row["texts"] and None not in row["texts"] and len(row["texts"]) <= 500
    }
    expected = (
        (
            request_id,
            position,
            len(texts),
            text,
            *format_prediction(model.predict(text)),
        )
        for request_id, texts in batches.items()
        for position, text in enumerate(texts, 1)
    )
    assert_same_rows(scoring.score_batch_requests(spark, data_dir, output), expected)
    accepted_path = f"{outputs.latest(spark, output)}/responses/outcome=accepted"
    for response in spark.read.parquet(accepted_path).collect():
        assert response.processing_ms == pytest.approx(
            1000 * response.seconds, abs=0.0051
        )
        assert [entry.text for entry in response.predictions] == batches[
            response.request_id
        ]


def test_explanations_list_top_positive_and_negative_terms(spark, data_dir, model):
    expected = []
    for row in read_unique_requests(data_dir, "single"):
        matches_spam_rule = plain_python.is_spam(
            row["text"], row["verified_purchase"], "serving"
        )
        if (
            row["want_explanation"]
            and is_valid_text(row["text"])
            and not matches_spam_rule
        ):
            label = model.predict(row["text"])[0]
            contributions = model.contributions(row["text"], label)
            ranked = sorted(
                (-abs(value), term, value) for term, value in contributions.items()
            )
            for direction, sign in (("positive", 1), ("negative", -1)):
                terms = [
                    (term, round(value, 4))
                    for _, term, value in ranked
                    if value * sign > 0
                ]
                expected += [
                    (row["request_id"], direction, rank, label, *entry)
                    for rank, entry in enumerate(terms[:5], 1)
                ]
    assert_same_rows(scoring.explain_predictions(spark, data_dir), expected)


def test_explain_returns_empty_for_model_without_term_weights(spark):
    svm_model = CalibratedMargins(np.ones((2, 4)), np.ones(4), np.ones(4))
    classifier = Classifier(
        "tfidf_svm", Tfidf(pa.array(["good"]), np.ones(1)), svm_model
    )
    reviews_df = create_local_df(spark, [(1, "good")], "id long, text string")
    assert explain(reviews_df, classifier, ["id"]).isEmpty()


def test_backfill_writes_each_review_once_across_runs(
    spark, small_data_dir, model, tmp_path, output
):
    raw_reviews = read_table_rows(small_data_dir, "raw_reviews")
    groups = defaultdict(list)
    for row in raw_reviews:
        if is_valid_text(row["text"]):
            label, confidence, *_ = model.serve(row["text"], row["verified_purchase"])
            matches_spam_rule = plain_python.is_spam(
                row["text"], row["verified_purchase"], "serving"
            )
            groups[row["parent_asin"] or "", label].append(
                (matches_spam_rule, confidence < 0.6, confidence)
            )
    for batch in (raw_reviews[::2], raw_reviews[1::2]):
        input_dir = add_file(tmp_path, "raw_reviews", batch)
        model_path = f"{small_data_dir}/model_terms.parquet"
        totals_df = scoring.score_review_archive(
            spark, input_dir, output, model_path, reviews_per_commit=250
        )
    columns = {key: list(zip(*rows, strict=True)) for key, rows in groups.items()}
    expected = (
        (
            *key,
            len(spam_flags),
            sum(spam_flags),
            sum(low_confidence_flags),
            statistics.fmean(confidences),
        )
        for key, (spam_flags, low_confidence_flags, confidences) in columns.items()
    )
    assert_same_rows(totals_df, expected)
    assert outputs.read_log(spark, output, "review_id long").count() == len(raw_reviews)
    add_file(
        tmp_path, "model_terms", read_table_rows(small_data_dir, "model_terms")[1:]
    )
    with pytest.raises(ValueError, match="another model"):
        scoring.score_review_archive(spark, input_dir, output)


def test_term_attributions_are_aggregated_per_predicted_class(
    spark, small_data_dir, model
):
    contributions = {label: defaultdict(list) for label in CLASSES}
    for row in read_table_rows(small_data_dir, "raw_reviews"):
        label = model.predict(row["text"])[0]
        for term, value in model.contributions(row["text"], label).items():
            contributions[label][term].append(value)
    expected = []
    for label, terms in contributions.items():
        ranked = sorted(
            (-sum(values), term) for term, values in terms.items() if sum(values) > 0
        )
        expected += [
            (label, rank, term, -total, len(terms[term]))
            for rank, (total, term) in enumerate(ranked[:20], 1)
        ]
    assert_same_rows(scoring.top_attribution_terms(spark, small_data_dir), expected)


def test_raw_and_clean_scoring_are_compared_per_dataset(spark, data_dir, model):
    reviews = [
        row
        for row in read_table_rows(data_dir, "labeled_reviews")
        if row["label"] in CLASSES
    ]
    expected = []
    for dataset in {row["dataset"] for row in reviews}:
        rows = [row for row in reviews if row["dataset"] == dataset]
        raw_preds = [model.predict(row["text"]) for row in rows]
        clean_preds = [model.predict(plain_python.clean(row["text"])) for row in rows]
        num_changed = sum(
            a[0] != b[0] for a, b in zip(raw_preds, clean_preds, strict=True)
        )
        for variant, predictions in (("raw", raw_preds), ("clean", clean_preds)):
            pairs = [
                (row["label"], pred[0])
                for row, pred in zip(rows, predictions, strict=True)
            ]
            accuracy = statistics.fmean(
                actual == predicted for actual, predicted in pairs
            )
            num_low_confidence = sum(pred[1] < 0.6 for pred in predictions)
            expected += [
                (
                    dataset,
                    variant,
                    len(rows),
                    accuracy,
                    weighted_f1(pairs),
                    num_low_confidence,
                    num_changed,
                )
            ]
    assert_same_rows(scoring.raw_versus_clean_scoring(spark, data_dir), expected)


def test_pasted_lines_are_scored_individually(spark, data_dir, model):
    lines = scoring.split_pasted_reviews(spark, data_dir).collect()
    expected = ((*line, *format_prediction(model.predict(line.text))) for line in lines)
    assert_same_rows(scoring.score_pasted_reviews(spark, data_dir), expected)


def test_higher_thresholds_cover_fewer_reviews(spark, small_data_dir, model):
    predictions_by_dataset = defaultdict(list)
    for row in read_table_rows(small_data_dir, "labeled_reviews"):
        if row["label"] in CLASSES:
            predicted, confidence, *_ = model.predict(row["text"])
            predictions_by_dataset[row["dataset"]].append(
                (confidence, predicted == row["label"])
            )
    expected = []
    for dataset, predictions in predictions_by_dataset.items():
        for threshold in (i / 10 for i in range(1, 11)):
            covered = [
                correct
                for confidence, correct in predictions
                if confidence >= threshold
            ]
            accuracy = statistics.fmean(covered) if covered else None
            expected.append(
                (
                    dataset,
                    threshold,
                    len(covered),
                    len(covered) / len(predictions),
                    accuracy,
                )
            )
    assert_same_rows(scoring.reliability_by_threshold(spark, small_data_dir), expected)


@pytest.mark.parametrize(
    "query", [scoring.score_single_requests, scoring.explain_predictions]
)
def test_results_are_unchanged_when_model_exceeds_in_task_limit(
    spark, small_data_dir, monkeypatch, query
):
    expected = query(spark, small_data_dir).collect()
    monkeypatch.setattr("starsift.models.classifier.IN_TASK_TERMS", 100)
    assert_same_rows(query(spark, small_data_dir), expected)


def test_request_validation_handles_boundary_values(spark, tmp_path):
    texts = [None, "four", "five!", "🎿" * 5000, "a" * 5001, "　" * 5, " a   "]
    batches = [None, [], ["a", None], ["", "\xa0"]]
    batches += [["a"] * 500, ["a"] + [""] * 500, [" ", "a", "a"]]
    payloads = [
        {"kind": "single", "text": text, "texts": ["ignored"]} for text in texts
    ]
    payloads += [
        {"kind": "batch", "text": "ignored", "texts": batch} for batch in batches
    ]
    payloads += [
        {"kind": "paste", "text": "a\r\n\n b c\n" * repeats} for repeats in (0, 10, 11)
    ]
    rows = [
        {"request_id": request_id, "received_at": datetime(2026, 3, 1), **payload}
        for request_id, payload in enumerate(payloads)
    ]
    input_dir = add_file(tmp_path, "score_requests", rows * 2)
    outcomes_df = scoring.validate_score_requests(spark, input_dir)
    assert_matches_sql(outcomes_df, input_dir, scoring_sql.REQUEST_OUTCOMES)
    counts = [row.review_count for row in sorted(outcomes_df.collect())]
    assert counts == [0, 0, 1, 1, 0, 0, 1] + [0, 0, 0, 0, 500, 0, 2]
    pasted_df = scoring.split_pasted_reviews(spark, input_dir)
    assert_matches_sql(pasted_df, input_dir, scoring_sql.PASTED_REVIEWS)


def test_model_without_intercepts_predicts_first_class_on_tie(spark, tmp_path):
    weights = {f"w_{name.lower()}": 0.0 for name in CLASSES}
    add_file(tmp_path, "model_terms", [{"term": "good", "idf": 0.0, **weights}])
    rows = [
        {"review_id": n, "dataset": "test", "text": t}
        for n, t in enumerate([None, "good"])
    ]
    scored_df = scoring.model_probabilities(
        spark, add_file(tmp_path, "labeled_reviews", rows)
    )
    assert_same_rows(scored_df, [(n, "NEGATIF", *[0.25] * 5, False) for n in range(2)])


def test_scoring_raises_descriptive_error_when_model_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="a model"):
        scoring.score_single_requests(spark, add_file(tmp_path, "score_requests", []))
