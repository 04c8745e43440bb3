"""Fixtures for the shared Spark session and for end-to-end job results in each scenario."""

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from fleetwake.session import build_local_session
from tests.scenarios import ScenarioRunner, create_stress_session

# Tests run many tiny jobs, so favor fast JIT compilation over peak performance.
_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:MetaspaceSize=512m"
_MAX_CONCURRENT_JOBS = 5


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": _JVM_OPTIONS,
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.log.level": "ERROR",
    }
    session = build_local_session(4, settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward(spark: SparkSession) -> SparkSession:
    return create_stress_session(spark)


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def scenarios(
    spark: SparkSession, samples: Path, tmp_path_factory: pytest.TempPathFactory
) -> ScenarioRunner:
    return ScenarioRunner(spark, samples, tmp_path_factory.mktemp("scenarios"))


@pytest.fixture(scope="session")
def job_runs(
    request: pytest.FixtureRequest, scenarios: ScenarioRunner
) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit each distinct (job, scenario) pair required by the selected tests to a thread pool."""
    test_params = (
        item.callspec.params
        for item in request.session.items
        if "result" in item.fixturenames
    )
    unique_runs = dict.fromkeys(
        (params["job"], params["scenario"]) for params in test_params
    )
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_JOBS)
    yield {run: pool.submit(scenarios.run, *run) for run in unique_runs}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(
    job_runs: dict[tuple[str, str], Future], job: str, scenario: str
) -> pa.Table:
    """Return the output of the test's ``job`` for its ``scenario``."""
    return job_runs[job, scenario].result()


@pytest.fixture
def data_dir(scenarios: ScenarioRunner, scenario: str) -> Path:
    """Return the input directory for the test's ``scenario``."""
    return scenarios.folders[scenario]
