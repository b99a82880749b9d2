from types import SimpleNamespace

import pytest

from starsift.sources import files, outputs, scratch
from starsift.sources.review_files import read_reviews, resolve_columns, write_reviews
from starsift.sources.tables import create_local_df
from tests.support import assert_same_rows


def test_failed_publish_keeps_previous_version(spark, output):
    with outputs.publish(spark, output) as version:
        outputs.write_report(spark, version, {"attempt": 1})
    with pytest.raises(KeyboardInterrupt), outputs.publish(spark, output) as version:
        outputs.write_report(spark, version, {"attempt": 2})
        raise KeyboardInterrupt
    assert outputs.read_report(spark, output) == {"attempt": 1}
    with outputs.publish(spark, output) as version:
        outputs.write_report(spark, version, {"attempt": 3})
    assert outputs.read_report(spark, output) == {"attempt": 3}
    assert len(outputs.list_published_versions(spark, output)) == 2


def test_log_ignores_interrupted_append(spark, output):
    with pytest.raises(KeyboardInterrupt), outputs.publish(spark, output) as version:
        spark.range(3).write.parquet(version)
        raise KeyboardInterrupt
    with pytest.raises(FileNotFoundError, match="no job has finished"):
        outputs.resolve_input_path(spark, output, "rows", "some rows")
    for batch_df in (spark.range(4), spark.range(2, 6), spark.range(0)):
        outputs.append(outputs.filter_unlogged_rows(batch_df, output, "id"), output)
    assert_same_rows(outputs.read_log(spark, output, "id long"), zip(range(6)))


def test_small_appends_are_compacted_without_data_loss(spark, output, monkeypatch):
    monkeypatch.setattr(outputs, "MERGED_APPENDS", 3)
    for start in range(8):
        batch_df = spark.range(start, start + 1).selectExpr("id", "id % 2 AS parity")
        outputs.append(batch_df, output, ["parity"])
    assert list(
        map(outputs.version_number, outputs.list_published_versions(spark, output))
    ) == [7, 8]
    log_df = outputs.read_log(spark, output, "id long, parity long")
    assert_same_rows(log_df, ((n, n % 2) for n in range(8)))


def test_write_json_does_not_overwrite_existing_file(spark, output):
    files.write_json(spark, f"{output}/a.json", ["é"])
    with pytest.raises(Exception, match="already exists"):
        files.write_json(spark, f"{output}/a.json", [])
    assert files.read_json(spark, f"{output}/a.json") == ["é"]


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_stage_to_parquet_writes_to_checkpoint_dir(spark):
    assert (
        spark.conf.get("spark.checkpoint.dir")
        in scratch.stage_to_parquet(spark.range(1)).inputFiles()[0]
    )


def test_csv_round_trip_preserves_text(spark, output):
    # Synthetic edge cases for CSV parsing.
    texts = [
        'a "b", c\\',
        '\\"',
        '""',
        " padded\t",
        "x\r\ny\nz\r",
        "\r\n",
        "#note",
        "null",
        "\\N",
    ]
    texts += ["﻿mark \x85🎿", "nul\x00byte", "long " * 10_000]
    reviews_df = create_local_df(spark, enumerate(texts), "review_id long, text string")
    write_reviews(reviews_df.coalesce(1), output, "csv")
    assert_same_rows(
        read_reviews(spark, output, "csv", reviews_df.schema), enumerate(texts)
    )


@pytest.mark.parametrize(
    "schema, row, verified",
    [
        ("reviewTime string, reviewText string, overall int", ("u", "body", 4), True),
        (
            "Review_Body string, rating string, verified string",
            ("body", "4.0", "False"),
            False,
        ),
        ("review_id long, Context string, rating double", (7, "body", 4.0), True),
    ],
)
def test_resolve_columns_matches_aliases(spark, schema, row, verified):
    assert resolve_columns(create_local_df(spark, [row], schema)).first()[1:] == (
        "body",
        4.0,
        verified,
    )


def test_missing_text_column_error_lists_available_columns(spark):
    with pytest.raises(ValueError, match="headline"):
        resolve_columns(create_local_df(spark, [], "headline string, rating double"))
