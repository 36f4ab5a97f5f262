"""Shared fixtures for the Spark session and test data folders."""

import os
from pathlib import Path

import pytest

from shelfcast.session import build_session
from tests.helpers import TINY_RANGE_CONF, settings
from tests.samples import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "shelfcast-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Dataset with about 8,000 sales rows."""
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Dataset with about 80,000 sales rows, enough for models to beat the naive forecasts."""
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Small synthetic edge-case dataset, skewed so one series has over a third of the sales."""
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def tiny_ranges(spark):
    with settings(spark, TINY_RANGE_CONF):
        yield
