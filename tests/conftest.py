"""Shared fixtures: one local Spark session and access to the test tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (required, no default)."""
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    """A scale folder under the test data folder; the small table set with
    nulls and repeats (``odd``) is optional and its cases skip without it."""
    path = os.path.join(data_dir(), sf)
    if sf == "odd" and not os.path.isdir(path):
        pytest.skip("no odd table set next to the scale folders")
    return path


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("marquee-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.streaming.stopTimeout", "60s")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root_small():
    return sf_dir("sf0.01")
