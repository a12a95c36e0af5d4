"""Tests that jobs recover from lost shuffle output with unchanged results."""

import pytest

from matchform.cli import get_jobs
from tests.comparison import assert_same_rows, run_sql, get_reference_sql
from tests.faults import losing_shuffle_output


@pytest.mark.parametrize(
    "name",
    [
        "training_split",
        "event_prior_means",
        "forecast_roc_curve",
        "stream_game_results",
    ],
)
def test_job_recovers_from_lost_shuffle_output(strained, awkward, name):
    job = get_jobs()[name]
    with losing_shuffle_output(strained, times=30, every=0.15):
        result = job(strained, awkward).toArrow()
    assert_same_rows(result, run_sql(get_reference_sql(job), awkward))
