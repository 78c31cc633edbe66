"""Shared fixtures: a local SparkSession and the test catalogs."""

import os

import pytest

from creditroll.operators.joins import MIN_BYTES_SETTING, SAMPLE_SETTING
from creditroll.session import start_session
from creditroll.sources.catalog import Catalog
from tests.catalogs import messy_tables, small_tables, write_catalog
from tests.helpers import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            # Tests run many tiny jobs, for which the JVM's optimising JIT compiler costs more than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Force the large-data code paths: disable automatic broadcast joins and enable hot-key detection and salting."""
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            MIN_BYTES_SETTING: "0",
            SAMPLE_SETTING: "1",
        },
    ):
        yield


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory):
    return write_catalog(tmp_path_factory.mktemp("small"), small_tables())


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_catalog(tmp_path_factory.mktemp("messy"), messy_tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_catalog(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def small(spark, small_dir):
    return Catalog(spark, small_dir)


@pytest.fixture
def messy(spark, messy_dir):
    return Catalog(spark, messy_dir)
