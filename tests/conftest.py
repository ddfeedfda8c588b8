"""Fixtures shared by all tests."""

import os
from contextlib import ExitStack

import pytest

from dockhour.session import build_session
from tests import odd_tables
from tests.building import write_tables
from tests.settings import NO_COALESCE_SETTINGS, changed_settings

# Thousands of small queries spend most of their time in code compilation and garbage collection.
TEST_SPARK_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-Xms2g -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.sql.codegen.cache.maxEntries": "3000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with different DST rules; results must not depend on it."""
    session = build_session(
        "local[*]",
        {
            **TEST_SPARK_SETTINGS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            # Keep the working directory off the Python workers' sys.path, as on a cluster.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(changed_settings(spark, settings))


@pytest.fixture
def many_tasks(configure):
    configure(NO_COALESCE_SETTINGS)


def generated_tables(scale):
    if not (data_root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(data_root, scale)


@pytest.fixture(scope="session")
def small_dir():
    return generated_tables("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return generated_tables("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write all input tables with edge cases: nulls, duplicates, DST changes, malformed files."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.all_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write all input tables with no rows, except for one calendar file with no events."""
    tables = dict.fromkeys(odd_tables.all_tables(), []) | {
        "calendar_files": [("none.ics", b"")]
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)
