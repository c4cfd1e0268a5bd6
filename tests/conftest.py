"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from orderlake.plans.refresh import publish_shop
from orderlake.session import SETTINGS
from orderlake.shop import Warehouse, open_shop
from orderlake.sources.scratch import CHECKPOINT_DIR_KEY
from tests.awkward_exports import write_edge_case_landing


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        # Use a time zone with DST to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR_KEY, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Parent of the sf0.001, sf0.01 and sf0.1 landing directories."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    """Landing directory with about 60,000 rows of dirty data."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Small landing directory with boundary values, duplicate keys and corrupt fields."""
    return write_edge_case_landing(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def large_sample(data_dir) -> str:
    """Landing directory with enough rows to evaluate estimates and models."""
    return str(data_dir / "sf0.1")


@pytest.fixture
def landing(request) -> str:
    """Landing directory selected by fixture name through indirect parametrization."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def warehouse(spark, sample, tmp_path_factory) -> str:
    """Warehouse published from the sample data. Tests must treat it as read-only."""
    root = str(tmp_path_factory.mktemp("warehouse"))
    publish_shop(open_shop(spark, sample), Warehouse(spark, root))
    return root
