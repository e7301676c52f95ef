"""Shared fixtures for the Spark session and the generated test data directories."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.builders import (
    generate_skewed_retail_dataset,
    build_small_retail_dataset,
    write_tables,
)
from tests.compare import LARGE_DATA_CONF, settings
from tillframe.session import build_session
from tillframe.sources.warehouse import Warehouse

# The tests run thousands of tiny jobs, which benefit from fast JIT compilation and small buffers.
SMALL_JOBS_CONF = {
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -Xmn600m -XX:+UseTransparentHugePages"
        " -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        " -Djdk.lang.Process.launchMechanism=vfork"
    ),
    # Without its native library, Hadoop spawns a process for every file, including checksum files.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.buffer.pageSize": "1m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            **SMALL_JOBS_CONF,
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_data(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_skewed_retail_dataset()
    )


@pytest.fixture(scope="session")
def hand_worked_data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("hand-worked"), **build_small_retail_dataset()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    """Disable broadcast joins and partition coalescing, and use a time zone far from UTC."""
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def stopping(monkeypatch):
    """Return a context manager that fails the first matching commit, after its files are written."""

    @contextmanager
    def inject_commit_failure(when=lambda state: True):
        original_write_commit = Warehouse._write_commit

        def write_commit_or_fail(warehouse, state):
            if when(state):
                raise InterruptedError("stopped for the test")
            original_write_commit(warehouse, state)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(Warehouse, "_write_commit", write_commit_or_fail)
            yield

    return inject_commit_failure
