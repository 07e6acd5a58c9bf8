"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from revsense.session import build_session


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="revsense-tests-")
    session = build_session(
        "local[4]", app_name="revsense-tests", shuffle_partitions=4,
        checkpoint_dir=os.path.join(scratch, "checkpoints"),
        extra={"spark.driver.memory": "4g",
               "spark.sql.streaming.stopTimeout": "60s"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def sf_medium() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def data_dir_large() -> str:
    return str(data_root() / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    odd = data_root() / "odd"
    if not odd.exists():
        odd = data_root().parent / "odd"
    return str(odd)
