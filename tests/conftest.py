"""Shared fixtures: one local Spark session and the test-data folder.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR
environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from shelfwise.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def star_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("shelfwise-tests", master="local[4]", shuffle_partitions=8,
                            conf={"spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwise-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="shelfwise-test-")
