from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from kerbstone import get_session
from kerbstone.session import run_concurrently
from tests.awkward_tables import write_edge_case_tables
from tests.support import MANY_PARTITIONS

# Codegen for thousands of small jobs far exceeds the JVM's default code cache size.
JVM_OPTIONS = (
    "-XX:ReservedCodeCacheSize=768m -XX:MetaspaceSize=512m -XX:+UseParallelGC -Xms3g"
    " -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession in an unusual time zone to expose code that assumes UTC."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.buffer.pageSize": "1m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return get_session("kerbstone-tests", "local[*]", settings)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session config."""

    @contextmanager
    def override_conf(overrides: dict[str, str]):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def many_partitions(settings):
    """Keep small inputs spread across multiple partitions to simulate large ones."""
    with settings(MANY_PARTITIONS):
        yield


@pytest.fixture(scope="session")
def run_ahead(spark):
    """Return a helper that concurrently precomputes results for selected tests using a fixture.

    Query planning dominates the runtime of small queries, so running them in parallel saves minutes.
    """

    def precompute(
        request, compute_fn: Callable[[SparkSession, str], object], overrides=None
    ) -> dict[str, Future]:
        session = spark.newSession()
        for key, value in (overrides or {}).items():
            session.conf.set(key, value)
        dependent_tests = (
            item
            for item in request.session.items
            if request.fixturename in item.fixturenames
        )
        names = [item.callspec.params["name"] for item in dependent_tests]

        def compute_result(name: str):
            return run_concurrently(session, partial(compute_fn, session, name))[0]

        with ThreadPoolExecutor(4) as pool:
            return {name: pool.submit(compute_result, name) for name in names}

    return precompute
