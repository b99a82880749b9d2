import json
import math
from collections import Counter

import pytest

from starsift.plans import ingestion, preprocessing, preprocessing_sql
from starsift.sources import files, outputs
from tests import plain_python
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_same_rows,
    run_duckdb_query,
    read_table_rows,
)

REVIEW_TEXT = "a fine tent for the price"


def test_truncates_ratings_and_overwrites_output_on_rerun(spark, tmp_path, output):
    ratings = [0.9, 1.0, 2.9, 3.5, 5.99, 6.0, 1e10, math.nan, None]
    rows = [
        {"review_id": n, "text": REVIEW_TEXT, "rating": rating}
        for n, rating in enumerate(ratings)
    ]
    ingestion.ingest_reviews(spark, add_file(tmp_path, "raw_reviews", rows), output)
    new_rows = [{"review_id": 10 + n, "text": "🎿" * n, "rating": 4.0} for n in (9, 10)]
    labelled_df = ingestion.ingest_reviews(
        spark, add_file(tmp_path, "raw_reviews", new_rows), output
    )
    assert_same_rows(
        labelled_df.select("review_id", "rating"),
        [(1, 1), (2, 2), (3, 3), (4, 5), (20, 4)],
    )
    assert outputs.read_report(spark, output) == {
        "per_label": {"NEGATIF": 2, "NEUTRE": 1, "POSITIF": 2, "SPAM": 0},
        "per_rating": dict.fromkeys("12345", 1),
    }


def test_ingests_json_dump_with_alternate_field_names_and_no_ids(
    spark, tmp_path, output
):
    dump_path = tmp_path / "dump.jsonl"
    dump_path.write_text(
        (json.dumps({"reviewText": REVIEW_TEXT, "overall": 2}) + "\n") * 3
    )
    ingestion.run_ingest(
        spark, str(dump_path), output, source_format="json", source_schema=None
    )
    rows = ingestion.read_labelled(spark, output).collect()
    assert len({row.review_id for row in rows}) == 3
    assert {row[1:] for row in rows} == {(REVIEW_TEXT, 2, True, "NEGATIF")}


def test_parses_exports_strictly_and_quarantines_invalid_lines(spark, tmp_path, output):
    valid_line = f'{{"text": "{REVIEW_TEXT}", "rating": 4.5}}'
    # Synthetic export lines, most of them deliberately invalid.
    cases = {
        f"  {valid_line}\r": "kept",
        f'{{"text": 1, "text": "{REVIEW_TEXT}", "rating": 4e0, "verified": "false"}}': "kept",
        valid_line[:-1]
        + ', "m": {"a": 1, "a": 2}, "n": [{"\\"": "\\\\", "\\"": null}]}': "kept",
        valid_line[:-1] + ', "m": {"a": 1, "a"}}': "malformed",
        valid_line[:-1] + ', "m": ["\\x"]}': "malformed",
        valid_line + ',{"end":0}]': "malformed",
        valid_line + " trailing": "malformed",
        valid_line + valid_line: "malformed",
        f"{valid_line},{valid_line}": "malformed",
        valid_line + "]": "malformed",
        valid_line[:-1]: "malformed",
        valid_line.replace('"', "'"): "malformed",
        valid_line.replace("4.5", "NaN"): "malformed",
        f"[{valid_line}]": "malformed",
        "null": "malformed",
        "": "malformed",
        None: "malformed",
        "{}": "missing_value",
        valid_line.replace("4.5", '"4"'): "missing_value",
        f'{{"rating": 4, "nested": {valid_line}}}': "missing_value",
        valid_line.replace("4.5", "1" + "0" * 50): "bad_rating",
        '{"text": "\\u00e9t\\u00e9 ok", "rating": 3}': "short_text",
    }
    rows = [
        {"line_id": n, "export_name": "a", "line": line} for n, line in enumerate(cases)
    ]
    rows.append(
        {"line_id": 99, "export_name": "b", "line": '{"Text": null, "stars": 1}'}
    )
    input_dir = add_file(tmp_path, "review_exports", rows)
    result = sorted(ingestion.ingest_review_exports(spark, input_dir, output).collect())
    assert [row.outcome for row in result] == [*cases.values(), "unusable_export"]
    valid_df = ingestion.read_labelled(spark, output, "parquet")
    assert_same_rows(
        valid_df, [(n, REVIEW_TEXT, 4, True, "POSITIF") for n in (0, 1, 2)]
    )
    version_dir = outputs.latest(spark, output)
    assert spark.read.parquet(f"{version_dir}/quarantine").count() == len(rows) - 3
    unusable_df = spark.read.parquet(f"{version_dir}/unusable_exports")
    assert_same_rows(unusable_df, [("b", "Text"), ("b", "stars")])


def test_infers_text_field_from_first_matching_key_in_file(spark, tmp_path):
    lines = [
        '{"review": ',
        '{"id": 1, "zText": 2, "aReview": 3}',
        '{"aReview": 1, "overall": 2}',
    ]
    rows = [
        {"line_id": n, "export_name": "a", "line": line} for n, line in enumerate(lines)
    ]
    layouts_df = ingestion.export_layouts(
        spark, add_file(tmp_path, "review_exports", rows[::-1])
    )
    assert_same_rows(layouts_df, [("a", "zText", "overall", None, True, 3, 1)])


def test_basic_preprocessing_partitions_output_by_split(spark, data_dir, output):
    result_df = preprocessing.preprocess_basic(spark, data_dir, output)
    assert_matches_sql(
        result_df.drop("split"), data_dir, preprocessing_sql.BASIC_CLEANED_REVIEWS
    )
    partition_dirs = files.list_names(
        spark, outputs.latest(spark, f"{output}/split") + "/reviews"
    )
    assert {"split=train", "split=test"} <= set(partition_dirs)
    report = outputs.read_report(spark, f"{output}/split")
    assert report["kept"] == result_df.count() == report["loaded"] - report["removed"]
    assert result_df.filter("split = 'train'").count() == report["kept"] * 4 // 5


def test_full_preprocessing_stratifies_splits_by_class(spark, data_dir, output):
    result_df = preprocessing.preprocess_full(spark, data_dir, output)
    assert_matches_sql(
        result_df.drop("split"), data_dir, preprocessing_sql.FULLY_CLEANED_REVIEWS
    )
    columns = ["split", "label", "reviews", "share"]
    expected_balance = run_duckdb_query(
        data_dir, preprocessing_sql.SPLIT_CLASS_BALANCE, columns
    )
    assert_same_rows(
        result_df.groupBy("split", "label").count(),
        (row[:3] for row in expected_balance),
    )
    reported_balance = outputs.read_report(spark, f"{output}/split")["splits"]
    assert_same_rows((row.values() for row in reported_balance), expected_balance)


def test_preprocessing_reads_csv_and_drops_unlabelled_rows(spark, tmp_path, output):
    lines = [f'{n},"a ""good""\ntent here",5,true,POSITIF' for n in range(5)]
    source_path = tmp_path / "labelled.csv"
    header = "review_id,text,rating,verified_purchase,label"
    source_path.write_text(
        "\r\n".join([header, *lines, f"5,{REVIEW_TEXT},5,true,", "6,,5,true,POSITIF"])
    )
    result_df = preprocessing.run_preprocess(spark, str(source_path), output)
    assert Counter(row[1:] for row in result_df.collect()) == {
        ("a  good \ntent here", "POSITIF", "train"): 4,
        ("a  good \ntent here", "POSITIF", "test"): 1,
    }
    assert outputs.read_report(spark, output)["removed"] == 2


def test_preprocessing_error_identifies_missing_input(spark, tmp_path, output):
    with pytest.raises(FileNotFoundError, match="labelled reviews"):
        preprocessing.run_preprocess(spark, str(tmp_path / "absent"), output)


def test_profile_has_approx_distinct_counts_and_exact_non_null_counts(spark, data_dir):
    raw_reviews = read_table_rows(data_dir, "raw_reviews")
    profile = ingestion.approx_distinct_values(spark, data_dir).collect()
    assert [row.column_name for row in profile] == list(ingestion.PROFILED)
    for column, non_null_count, estimate, is_informative in profile:
        values = [
            row[column]
            for row in raw_reviews
            if row[column] is not None and row[column] == row[column]
        ]
        assert (non_null_count, is_informative) == (len(values), True)
        assert estimate == pytest.approx(len(set(values)), rel=0.05)


def test_profile_distinguishes_empty_and_constant_columns(spark, tmp_path):
    rows = [{"review_id": n, "text": "", "rating": math.nan} for n in range(3)]
    profile_df = ingestion.approx_distinct_values(
        spark, add_file(tmp_path, "raw_reviews", rows)
    )
    expected = [("text", 3, 1, False), ("title", 0, 0, False), ("rating", 0, 0, False)]
    assert profile_df.collect()[:3] == expected


def test_frequent_term_estimates_stay_within_error_bound_on_sketch_overflow(
    spark, tmp_path
):
    def make_word(number: int) -> str:
        return "w" + str(number).translate(str.maketrans("0123456789", "abcdefghij"))

    texts = [
        " ".join(
            make_word(n % 1500 if n % 4 == 0 else n % 7 if n % 9 == 0 else n)
            for n in numbers
        )
        for numbers in (range(start, start + 100) for start in range(0, 200_000, 100))
    ]
    rows = [{"review_id": n, "text": text} for n, text in enumerate([*texts, None])]
    exact_counts = Counter(
        term for text in texts for term in plain_python.terms(text).elements()
    )
    input_dir = add_file(tmp_path, "raw_reviews", rows)
    estimates = ingestion.approx_frequent_terms(spark, input_dir).collect()
    tolerance = 0.00005 * exact_counts.total()
    frequent_terms = {
        term for term, count in exact_counts.items() if count >= 2 * tolerance
    }
    assert frequent_terms and frequent_terms <= {row.term for row in estimates}
    assert {row.total_occurrences for row in estimates} == {exact_counts.total()}
    for term, estimate, _ in estimates:
        assert exact_counts[term] >= tolerance >= abs(estimate - exact_counts[term])


def test_cleaning_profile_comparison_matches_expected_counts(spark, tmp_path):
    texts = [REVIEW_TEXT, "good 123456 ok", "ééééé ééééé", "don’t buy this tent"]
    rows = [
        {"review_id": n, "text": text, "rating": 5.0} for n, text in enumerate(texts)
    ]
    input_dir = add_file(
        tmp_path, "raw_reviews", [*rows, {**rows[0], "review_id": 9, "rating": 1.0}]
    )
    comparison_df = preprocessing.compare_cleaning_profiles(spark, input_dir)
    assert_same_rows(comparison_df, [("POSITIF", 4, 1, 1, 2), ("NEGATIF", 1, 0, 0, 0)])
