"""Shared fixtures: a single Spark session and the input datasets used to test jobs."""

import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_inputs import write_edge_case_inputs, write_input_tables
from tests.comparing import SqlDefinitionEvaluator, Result
from waylake.catalog import all_queries
from waylake.session import build_session
from waylake.settings import BUCKET_ROWS, SLICE_ROWS


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("waylake-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def session_with(spark):
    """Return a factory that creates Spark sessions with config overrides."""

    def create_session(overrides: dict[str, object]) -> SparkSession:
        session = spark.newSession()
        for key, value in overrides.items():
            session.conf.set(key, str(value))
        return session

    return create_session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_inputs(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("empty"), {})


class JobRunner:
    """Runs jobs on a dataset ahead of their tests, since small jobs run well concurrently."""

    def __init__(self, spark: SparkSession, path: str, job_names: list[str]):
        self.sql = SqlDefinitionEvaluator(path)
        self.pool = ThreadPoolExecutor(max_workers=4)
        self.results = {
            name: self.pool.submit(self._run, spark, path, name) for name in job_names
        }

    @staticmethod
    def _run(spark: SparkSession, path: str, job_name: str) -> Result:
        return Result.of(all_queries()[job_name](spark, path))


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def folder(request, spark, session_with) -> Iterator[JobRunner]:
    """Yield a job runner for each input dataset.

    The edge-case dataset runs in a time zone with DST and with low hot-key thresholds.
    """
    if request.param == "awkward":
        timezone_conf = {"spark.sql.session.timeZone": "Europe/Madrid"}
        spark = session_with({**timezone_conf, SLICE_ROWS.key: 10, BUCKET_ROWS.key: 20})
    callspecs = (getattr(item, "callspec", None) for item in request.session.items)
    job_names = [
        spec.params["query"]
        for spec in callspecs
        if spec and spec.params.get("folder") == request.param
    ]
    runner = JobRunner(
        spark,
        request.getfixturevalue(f"{request.param}_dir"),
        list(dict.fromkeys(job_names)),
    )
    yield runner
    runner.pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(folder, query) -> Result:
    """Return the output rows of the job named by the test's ``query`` parameter."""
    return folder.results[query].result()


@pytest.fixture
def sql(folder) -> SqlDefinitionEvaluator:
    return folder.sql
