"""Shared fixtures: a local Spark session and the test datasets."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import made_up
from tillcast import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-Xms4g -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*]", options)
    yield session
    session.stop()


def sample_data_dir(name: str) -> str:
    """Return the path of the named sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_chain() -> str:
    """Return the directory of raw tables for a three-store chain."""
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_chain() -> str:
    """Return the directory of raw tables for a thirty-store chain."""
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_chain(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small raw tables with frequent data quality issues of every kind."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_chain(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of empty raw tables."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))
