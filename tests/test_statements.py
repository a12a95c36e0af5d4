"""Check that every job with a reference SQL query returns the same rows as that query."""

import pytest

from matchform.cli import get_jobs
from tests import awkward_data
from tests.comparison import assert_same_rows, run_sql, get_reference_sql

JOBS_WITH_SQL = {
    name: job for name, job in get_jobs().items() if get_reference_sql(job)
}
JOBS_REQUIRING_GAMES = (
    "training_split",
    "feature_scaling",
    "expanding_folds",
    "standardize",
)
CASES = [
    (data, name)
    for data in ("awkward", "sample", "empty")
    for name in JOBS_WITH_SQL
    if data != "empty" or name not in JOBS_REQUIRING_GAMES
]


@pytest.fixture(scope="module")
def outcomes(start_cases, spark, strained, tables, awkward, sample, tmp_path_factory):
    """Return futures for each selected case's actual and expected results."""
    empty_data_dir = awkward_data.write(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(tables, [])
    )
    inputs = {
        "awkward": (strained, awkward),
        "sample": (spark, sample),
        "empty": (spark, empty_data_dir),
    }

    def run(data, name):
        session, data_dir = inputs[data]
        result_df = JOBS_WITH_SQL[name](session, data_dir)
        return result_df.toArrow(), run_sql(
            get_reference_sql(JOBS_WITH_SQL[name]), data_dir
        )

    return start_cases(test_job_matches_its_statement, run)


@pytest.mark.parametrize(("data", "name"), CASES)
def test_job_matches_its_statement(request, outcomes, data, name):
    actual, expected = outcomes.pop(request.node.name).result()
    assert_same_rows(actual, expected)
    assert (
        len(actual) > 0 or data == "empty"
    ), f"the {data} tables do not exercise {name}"
