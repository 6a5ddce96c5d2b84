"""Shared pytest fixtures for the Spark session and test tables."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests import awkward, making
from tripledger.runtime import session_builder

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark():
    """Local Spark session with checksum files disabled, as their cost dominates on tiny tables."""
    session = (
        session_builder("tripledger-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.default.parallelism", "2")
        .config("spark.hadoop.fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        .config("spark.sql.streaming.checkpoint.fileChecksum.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of realistic sample tables with typical data quality issues."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables.")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Directory of small tables with key collisions and edge-case values in nearly every cell."""
    return making.write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory of empty tables."""
    return making.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Data directory, parametrized over the sample and edge-case tables."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def pool():
    """Thread pool for concurrent jobs, since one job on small tables leaves most cores idle."""
    with ThreadPoolExecutor(6) as executor:
        yield executor
        executor.shutdown(cancel_futures=True)
