import statistics
from dataclasses import replace

import numpy as np
import pytest
from starsift.functions.text import clean_full
from starsift.plans import evaluation
from starsift.sources import files, outputs
from starsift.sources.tables import read_table
from tests.support import add_file, assert_same_rows


def test_similar_model_names_are_written_to_separate_partitions(
    spark, tmp_path, output
):
    add_file(
        tmp_path,
        "labeled_reviews",
        [{"review_id": 1, "dataset": "test", "label": "SPAM"}],
    )
    scores = [
        {"review_id": 1, "model_name": name, "logits": [0.0] * 4}
        for name in ("a b", "a_b")
    ]
    evaluation.confusion_matrix(
        spark, add_file(tmp_path, "model_outputs", scores), output
    )
    partition_dirs = files.list_names(
        spark, f"{outputs.latest(spark, output)}/confusion", "model*"
    )
    assert partition_dirs == ["model_name=a b", "model_name=a_b"]


def test_platt_calibration_fits_positive_slope_for_informative_scores(spark, data_dir):
    calibration_df = evaluation.platt_calibration(spark, data_dir)
    report_df = evaluation.classification_report(spark, data_dir)
    assert_same_rows(
        calibration_df.select("model_name", "label", "positives"),
        report_df.select("model_name", "label", "support").collect(),
    )
    assert all(row.slope > 0 for row in calibration_df.collect() if row.label != "SPAM")
