"""Shared fixtures for the Spark session and test data directories."""

import os
import time

import pytest
from pyspark.sql import SparkSession

from tarnflow.session import settings


@pytest.fixture(scope="session")
def spark():
    """Create a session in a non-UTC time zone with DST to expose time zone dependencies."""
    # Collected timestamps are converted to the Python process's time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
    jvm_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC"
    )
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.leafNodeDefaultParallelism", "2")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", jvm_options)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    if not (root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return root


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(params=["10MB", "-1"], ids=["broadcast", "salted"])
def either_join(request, spark):
    """Run a test with broadcast joins enabled, then disabled to simulate large lookup tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}):
        yield
