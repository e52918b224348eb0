"""Shared fixtures: one local Spark session and the folders of test tables.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 table
sets; tests that read those tables are skipped when it is not set.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("mailpulse-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """The smallest table set (sf0.001)."""
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    """The sf0.01 table set."""
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """A small table set with nulls, repeated rows and repeated keys."""
    path = os.path.join(_data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd table set beside the scaled ones")
    return path
