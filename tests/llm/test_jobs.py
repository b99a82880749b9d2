import os

import pytest

from starsift import cli
from starsift.llm import jobs, jobs_sql
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.contamination_report, jobs_sql.CONTAMINATION_SQL),
        (jobs.archive_pages, jobs_sql.ARCHIVED_RECORDS_SQL),
    ],
    ids=["contamination", "archives"],
)
def test_job_matches_reference_sql_on_tables_with_nulls(spark, job, statement):
    edge_case_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_matches_sql(job(spark, edge_case_dir), edge_case_dir, statement)


def test_cli_runs_job_and_saves_output(spark, small_data_dir, output):
    assert (
        cli.main(
            ["--save", output, "extract-pages", small_data_dir], cli.discover_jobs(jobs)
        )
        == 0
    )
    assert spark.read.parquet(output).columns == ["page_id", "url", "text", "n_chars"]
