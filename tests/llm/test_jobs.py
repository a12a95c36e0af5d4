"""Tests that corpus jobs match their reference SQL and run from the command line."""

import pytest

from matchform.llm import jobs
from matchform.llm.__main__ import main
from tests.comparison import assert_same_rows, run_sql, get_reference_sql

JOBS_WITH_SQL = [
    job for name in jobs.__all__ if get_reference_sql(job := getattr(jobs, name))
]


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, corpus_dir, job):
    assert_same_rows(
        job(spark, corpus_dir).toArrow(), run_sql(get_reference_sql(job), corpus_dir)
    )


def test_job_runs_from_cli(spark, texts, corpus_dir, tmp_path):
    main(
        [
            "quality_report",
            "--data-dir",
            corpus_dir,
            "--save-to",
            str(tmp_path / "report"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "report")).count() == len(texts)
