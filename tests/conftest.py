"""Shared fixtures: a small local Spark session and input data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from dayshare.session import build_session
from dayshare.sources.schemas import TABLES
from tests.building import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        # On tables this small, the JVM's optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    session = build_session("local[4]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def require_data_set(dataset: str) -> str:
    """Return the directory of an external dataset, or skip the test if ``TEST_DATA_DIR`` is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], dataset)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """The smallest external dataset."""
    return require_data_set("sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """An external dataset large enough to trigger sketch compression."""
    return require_data_set("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Edge-case tables with duplicates, nulls, gaps, ties and near-identical strings."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Empty input tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLES, []))
