"""Shared fixtures: one local Spark session and the folder of test extracts.

``TEST_DATA_DIR`` names the folder that holds the extracts ``sf0.001``, ``sf0.01`` and
``sf0.1`` (and ``odd``, a small extract with nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from marketlake.session import RECOMMENDED_CONF


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("marketlake-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        scratch = tempfile.mkdtemp(prefix="run-")
        session.conf.set("spark.checkpoint.dir", scratch)
        session.sparkContext.setCheckpointDir(scratch)
    yield session
    session.stop()


@pytest.fixture()
def scratch(spark) -> str:
    """A new folder under the session's work root for one test."""
    from marketlake.session import fresh_dir

    return fresh_dir(spark, "test")
