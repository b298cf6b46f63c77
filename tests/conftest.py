"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from trendlines.session import get_session


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "trendlines-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8",
              "spark.default.parallelism": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="trendlines-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="trendlines-test-")
