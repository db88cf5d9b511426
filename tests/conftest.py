"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tests import awkward
from tests.support import write_tables
from wordlean.operators.joins import BROADCAST_LIMIT_CONF_KEY
from wordlean.session import build_session
from wordlean.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # The suite runs thousands of tiny jobs, so compilation and planning dominate runtime.
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            # Refresh the shuffle byte metrics after every task.
            "spark.ui.liveUpdate.period": "0",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value until the end of the test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tables_too_large_to_broadcast(configure):
    """Force small tables through the non-broadcast code paths used for large tables."""
    configure(BROADCAST_LIMIT_CONF_KEY, "600")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "3")


@pytest.fixture(scope="session")
def sample_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in SCHEMAS}
    )
