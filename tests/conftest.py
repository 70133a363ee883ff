"""Shared fixtures: one local Spark session for the whole run (UTC, small
shuffle partitions, checkpoints in a fresh scratch folder) and the folder of
the shared test tables, taken from TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
# Python workers started by Spark import the package from the repository.
os.environ["PYTHONPATH"] = os.pathsep.join([str(ROOT), os.environ.get("PYTHONPATH", "")])


@pytest.fixture(scope="session")
def spark():
    from shoplens.session import build_session

    scratch = tempfile.mkdtemp(prefix="shoplens-test-")
    session = build_session(
        master="local[4]",
        app_name="shoplens-tests",
        shuffle_partitions=4,
        checkpoint_dir=f"{scratch}/checkpoints",
        extra={"spark.ui.showConsoleProgress": "false", "spark.default.parallelism": "4"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(root)


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    """The small table copy with nulls, repeated rows and repeated keys."""
    return str(data_root / "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="shoplens-case-")
