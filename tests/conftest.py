"""Shared fixtures: one local Spark session per test run, and the folders
holding the project's tables at each scale (``TEST_DATA_DIR`` names the folder
that holds ``sf0.001``, ``sf0.01`` and ``sf0.1``)."""

from __future__ import annotations

import os

import pytest

from pairlab.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores="*", shuffle_partitions=8, app_name="pairlab-tests")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def duck001(sf001):
    from tests.helpers import duck

    con = duck(sf001)
    yield con
    con.close()
