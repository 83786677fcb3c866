"""Shared fixtures: one local session for the whole run and the test tables.

The folder that holds the sf0.001, sf0.01 and sf0.1 table folders comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from readmitkit.session import build_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding the sf* test tables")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_medium(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="readmitkit-tests-")
    session = build_session("local[8]", "readmitkit-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g",
                                   "spark.checkpoint.dir": os.path.join(scratch, "checkpoints")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
