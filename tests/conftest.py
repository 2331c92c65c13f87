"""Shared fixtures: a local Spark session and the folder of test tables.

The tables folder comes from TEST_DATA_DIR, which holds sf0.001, sf0.01 and
sf0.1 subfolders of Parquet tables.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="marquee-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("marquee-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(work, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(work, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir():
    return data_dir("sf0.01")


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
