"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    s = (
        SparkSession.builder.master("local[4]")
        .appName("thermline-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    # The library reads spark.checkpoint.dir from the session; set a scratch
    # folder only where the session has none.
    if not (s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, no default)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


# Ten classic sample readings, in arrival order (seq = line number).
SAMPLE_READINGS = [
    (1, "Sensor_1", 1547718291, 11.4),
    (2, "Sensor_2", 1547718291, 32.5),
    (3, "Sensor_1", 1547718295, 38.0),
    (4, "Sensor_2", 1547718297, 32.5),
    (5, "Sensor_1", 1547718291, 50.0),
    (6, "Sensor_1", 1547718298, 50.0),
    (7, "Sensor_2", 1547718308, 31.0),
    (8, "Sensor_1", 1547718309, 22.0),
    (9, "Sensor_1", 1547718315, 20.5),
    (10, "Sensor_2", 1547718317, 35.9),
]

# Nineteen classic word-count sample lines.
SAMPLE_WORD_LINES = [
    "vyvyu vuyvuy",
    "nuin buif",
    "d oi denod",
    "nud onoid",
    "enu snuod",
    "dn oidnd",
    "vyv yivivyi",
    "biugyifyufuy",
    "byivuyvtuctycdyt",
    "vyvyu vuyvuy",
    "nuin buif",
    "d oi denod",
    "nud onoid",
    "enu snuod",
    "dn oidnd",
    "vyv yivivyi",
    "vyvyivivyi",
    "biugyifyufuy",
    "byivuyvtuctycdyt",
]

READINGS_SCHEMA = "seq bigint, sensor_id string, ts bigint, temperature double"


@pytest.fixture()
def sample_readings(spark):
    return spark.createDataFrame(SAMPLE_READINGS, READINGS_SCHEMA)
