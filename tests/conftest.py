"""Shared fixtures: one local Spark session and the test table folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os

import pytest

from vidpulse.session import build_session, checkpoint_root


def data_dir(scale: str = "sf0.01") -> str:
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app="vidpulse-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_root(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")
