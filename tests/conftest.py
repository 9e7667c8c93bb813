"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from capstrata import Warehouse
from tests.hostile_market import write_adversarial_market


def start_session(scratch_dir: Path) -> SparkSession:
    """Start a session in a time zone with daylight saving, since results must not depend on the time zone.

    Partition coalescing is disabled so that small inputs span multiple partitions, as large ones do.
    A failed task is retried once, to mimic a cluster.
    """
    java_options = [
        # The inputs are too small to benefit from the JVM's optimizing compiler or a concurrent GC.
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC",
        f"-Dderby.stream.error.file={scratch_dir}/derby",
    ]
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "3g")
        .config("spark.driver.extraJavaOptions", " ".join(java_options))
        .config("spark.hadoop.fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.local.dir", str(scratch_dir / "disk"))
        .config("spark.checkpoint.dir", str(scratch_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(scratch_dir / "catalog"))
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "false")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield the SparkSession shared by all tests."""
    session = start_session(tmp_path_factory.mktemp("spark"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the standard-size sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory) -> str:
    """Write small adversarial tables of edge-case rows and return their directory."""
    data_dir = tmp_path_factory.mktemp("hostile")
    write_adversarial_market(data_dir)
    return str(data_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Return an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))
