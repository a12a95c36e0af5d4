"""Spark session and dataset fixtures shared by all tests."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from matchform.session import SLICE_ROWS_KEY, TASK_ROWS_KEY, build_session
from tests import awkward_data, faults

# Tests run many short jobs, for which the optimising JIT compiler costs more time than it saves.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=600m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session with the default skew thresholds, under which no test key is hot."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """Create a non-UTC session that forces small tables through the large-scale code paths."""
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_KEY, "8")
    session.conf.set(TASK_ROWS_KEY, "60")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    return session


@pytest.fixture(scope="session")
def tables():
    """Return the edge-case tables as lists of row dictionaries."""
    return awkward_data.build_tables()


@pytest.fixture(scope="session")
def awkward(tables, tmp_path_factory):
    """Write the edge-case tables to a temporary directory and return its path."""
    return awkward_data.write(tmp_path_factory.mktemp("awkward"), tables)


@pytest.fixture(scope="session")
def sample():
    """Return the path of the sample dataset, which has typical data for ten leagues."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample sf0.01", returncode=2
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session", autouse=True)
def stoppable():
    """Allow any test to inject a failure when a job commits."""
    with faults.stoppable_publishing():
        yield


@pytest.fixture(scope="module")
def pool():
    """Provide a thread pool to run a module's jobs concurrently, as small jobs are mostly idle."""
    executor = ThreadPoolExecutor(4)
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def start_cases(request, pool):
    """Provide a helper that submits ``run_case`` with the parameters of each selected test case.

    The helper returns futures keyed by case name.
    """

    def submit_cases(test_func, run_case):
        cases = [item for item in request.session.items if item.function is test_func]
        return {
            case.name: pool.submit(run_case, **case.callspec.params) for case in cases
        }

    return submit_cases
