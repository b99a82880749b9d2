from datetime import datetime
from starsift.plans import feedback
from starsift.sources import outputs
from tests.support import add_file, assert_same_rows


def make_post(
    post_id: int, text: str | None, label: str | None, day: int = 1, comment=None
) -> dict:
    # These corrections are synthetic test data.
    return {
        "post_id": post_id,
        "posted_at": datetime(2026, 3, day),
        "text": text,
        "predicted_label": "",
        "correct_label": label,
        "comment_text": comment,
    }


def test_log_deduplicates_posts_and_preserves_existing_entries(spark, tmp_path, output):
    first_batch = [make_post(1, ' "as is"\r\n', "whatever")] * 3 + [
        make_post(2, None, "SPAM")
    ]
    input_dir = add_file(tmp_path, "feedback_posts", first_batch)
    (entry,) = feedback.feedback_log_append(spark, input_dir, output).collect()
    second_batch = [
        make_post(3, "a", "", 2, "é" * 500),
        make_post(4, "a", "", 2, "é" * 501),
        make_post(5, "a", None),
    ]
    add_file(tmp_path, "feedback_posts", first_batch + second_batch)
    log = sorted(feedback.feedback_log_append(spark, input_dir, output).collect())
    assert [row.post_id for row in log] == [1, 3] and log[0] == entry
    assert (entry.text, entry.comment_text, len(entry.feedback_id)) == (
        ' "as is"\r\n',
        "",
        8,
    )
    assert_same_rows(
        feedback.read_rejected_feedback(spark, output).select("post_id", "outcome"),
        [(2, "missing_text"), (4, "comment_too_long"), (5, "missing_correct_label")],
    )


def test_first_append_contains_only_the_backlog(spark, tmp_path, output):
    posts = [make_post(day, "text", "SPAM", day) for day in (14, 15, 16)]
    feedback.feedback_log_append(
        spark, add_file(tmp_path, "feedback_posts", posts), output
    )
    batches = (
        spark.read.parquet(version).collect()
        for version in outputs.list_published_versions(spark, output)
    )
    assert [sorted(row.post_id for row in rows) for rows in batches] == [[14], [15, 16]]


def test_apply_feedback_uses_latest_correction_and_is_idempotent(
    spark, tmp_path, output, nothing_is_small
):
    reviews = [("train", "hot", "NEUTRE")] * 9 + [
        ("train", "hot", "SPAM"),
        ("train", None, None),
    ]
    reviews += [("train", "Hot", "stray"), ("test", "held out", "NEUTRE")]
    columns = ("review_id", "dataset", "text", "label")
    rows = [dict(zip(columns, (n, *row), strict=True)) for n, row in enumerate(reviews)]
    posts = [
        make_post(9, "hot", "POSITIF", 1),
        make_post(2, "hot", "NEGATIF", 2),
        make_post(3, "hot", "SPAM", 2),
        make_post(4, "hot", "positif", 3),
        make_post(5, "held out", "SPAM"),
        make_post(6, "new", "NEUTRE"),
    ]
    add_file(tmp_path, "labeled_reviews", rows)
    input_dir = add_file(tmp_path, "feedback_posts", posts * 2)
    expected = [
        *(("review", n, "hot", "SPAM", "corrected") for n in range(9)),
        ("review", 9, "hot", "SPAM", "kept"),
        ("review", 10, None, None, "kept"),
        ("review", 11, "Hot", "stray", "kept"),
        ("feedback", 6, "new", "NEUTRE", "added"),
    ]
    assert_same_rows(feedback.apply_feedback(spark, input_dir, output), expected)
    rerun_df = feedback.apply_feedback(spark, input_dir, output)
    assert_same_rows(rerun_df, ((*row[:-1], "kept") for row in expected))
