"""Shared fixtures for the Spark session, sample data and per-test lakehouses."""

import os
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from kerbflow import Lakehouse, Namespaces
from tests.rows import SETTINGS, write_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session whose time zone observes DST and is neither UTC nor the city's."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", "-XX:ReservedCodeCacheSize=1g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.maxMetadataStringLength", "2000")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample extracts sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    """Create an empty lakehouse with isolated databases."""
    namespaces = Namespaces.prefixed(f"test_{uuid4().hex[:8]}")
    return Lakehouse(spark, str(tmp_path / "lake"), SETTINGS, namespaces)


@pytest.fixture
def extracts(spark, tmp_path):
    """Provide a factory that writes each feed's rows to a new extract directory and returns it."""
    return lambda **rows: write_extracts(tmp_path / uuid4().hex[:8], **rows)
