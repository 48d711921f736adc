"""Shared fixtures: one local session for the whole run and the folder of
the scale-factor tables (TEST_DATA_DIR holds sf0.001, sf0.01 and sf0.1)."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="ledgerline-tests-")
    session = (
        SparkSession.builder.master("local[2]")
        .appName("ledgerline-tests")
        .config("spark.driver.memory", "4g")  # a test reads a body of over 128 MiB
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.default.parallelism", "4")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoint"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoint"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny(data_dir: str) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture()
def root(tmp_path) -> str:
    """A fresh warehouse folder for jobs that write."""
    return str(tmp_path / "warehouse")


def payload_frame(spark, rows):
    """Payload rows (request_key, processing_date, fetched_at, payload)."""
    return spark.createDataFrame(
        rows, "request_key string, processing_date date, fetched_at timestamp, payload string")
