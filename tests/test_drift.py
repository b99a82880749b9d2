import math
from collections import defaultdict
from datetime import date, datetime

import numpy as np
import pytest
from starsift.plans import drift, drift_sql, preprocessing
from starsift.sources import files, outputs
from tests import plain_python
from tests.support import add_file, assert_matches_sql, read_table_rows


def test_small_reference_dataset_uses_significance_tests(spark, small_data_dir, output):
    assert drift.read_drift_summary(spark, output)[:3] == (0, False, 0.1)
    assert not drift.read_drift_summary(spark, output).available
    report_df = drift.drift_report(spark, small_data_dir, output)
    assert_matches_sql(report_df, small_data_dir, drift_sql.DRIFT_REPORT)
    assert {row.test_name for row in report_df.collect()} == {"ks", "chi_square", "z"}
    summary = drift.read_drift_summary(spark, output)
    row = report_df.first()
    assert (summary.drift_score, summary.n_current) == (row.drift_score, row.n_current)
    assert summary.available and "SPAM" in summary.label_drift["label_distribution"]


def test_compares_csv_files_when_model_is_corrupt(spark, tmp_path, output):
    (tmp_path / "old.csv").write_text(
        "text,text_clean,label\nLONG!,ab,SPAM\nx,cd,odd\n"
    )
    (tmp_path / "new.csv").write_text("text,text_clean,label\nOther text?,ef,SPAM\n")
    # Deliberately write an invalid model file.
    (tmp_path / "model").write_text("corrupt")
    reference_path, current_path, model_path = (
        str(tmp_path / name) for name in ("old.csv", "new.csv", "model")
    )
    report = drift.run_drift_report(
        spark, reference_path, current_path, output, model_path
    ).collect()
    assert {row.column_name for row in report} == {
        "text_length",
        "word_count",
        "label_code",
    }
    assert not any(row.drifted for row in report)
    missing_values = files.read_json(
        spark, f"{outputs.latest(spark, output)}/missing_values.json"
    )
    assert [row["column_name"] for row in missing_values if row["missing"]] == [
        "label_code"
    ]


def test_raw_reviews_show_no_drift_against_preprocessed_reference(
    spark, tmp_path, output
):
    text = "A <b>GREAT</b> tent, see www.shop.example !!"
    rows = [{"review_id": n, "text": text, "rating": 5.0} for n in range(20)]
    preprocessing.preprocess_full(
        spark, add_file(tmp_path, "raw_reviews", rows), output
    )
    current_path = tmp_path / "recent.csv"
    current_path.write_text("text\n" + f'"{text}"\n' * 20)
    report_df = drift.run_drift_report(
        spark, f"{output}/split", str(current_path), f"{output}/drift"
    )
    assert [row.drifted for row in report_df.collect()] == [False] * 5


def test_history_backfills_missing_days_and_overwrites_rerun_days(
    spark, small_data_dir, tmp_path, output
):
    for table_name in ("model_terms", "labeled_reviews"):
        input_dir = add_file(
            tmp_path, table_name, read_table_rows(small_data_dir, table_name)
        )
    day = date(2026, 3, 2)
    (initial_row,) = drift.nightly_drift_history(
        spark, input_dir, output, day, day
    ).collect()
    late_rows = [
        {"review_id": -n, "dataset": "recent", "reviewed_at": datetime(2026, 3, n)}
        for n in (2, 30)
    ]
    add_file(tmp_path, "labeled_reviews", late_rows)
    backfilled = drift.nightly_drift_history(
        spark, input_dir, output, only_missing=True
    ).collect()
    assert initial_row in backfilled and max(backfilled)[1:6] == (
        1,
        None,
        None,
        None,
        None,
    )
    history_df = drift.nightly_drift_history(spark, input_dir, output, day, day)
    assert_matches_sql(history_df, input_dir, drift_sql.DRIFT_HISTORY)


def test_approx_monthly_drift_is_close_to_exact_ks_statistic(spark, data_dir):
    labelled_rows = read_table_rows(data_dir, "labeled_reviews")
    train_features = [
        plain_python.style_features(row["text"])
        for row in labelled_rows
        if row["dataset"] == "train"
    ]
    monthly_features = defaultdict(list)
    for row in read_table_rows(data_dir, "raw_reviews"):
        if row["reviewed_at"]:
            monthly_features[row["reviewed_at"].date().replace(day=1)].append(
                plain_python.style_features(row["text"])
            )
    estimates = drift.approx_numeric_drift(spark, data_dir).collect()
    assert len(estimates) == 4 * len(monthly_features)
    for month, feature_name, review_count, estimate in estimates:
        index = drift.NUMERIC_FEATURES.index(feature_name)
        samples = [
            np.sort([row[index] for row in features])
            for features in (train_features, monthly_features[month])
        ]
        reference_cdf, current_cdf = (
            np.searchsorted(sample, np.concatenate(samples), "right") / len(sample)
            for sample in samples
        )
        assert review_count == len(monthly_features[month])
        assert estimate == pytest.approx(
            np.abs(reference_cdf - current_cdf).max(), abs=0.01
        )
