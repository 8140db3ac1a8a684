"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tests import awkward
from tests.support import write_data_folder
from tillbook import Store, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with daylight saving and a half-hour offset to expose time zone dependence.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn500m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def sample_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample_data", "awkward_data", "empty_data"])
def data_dir(request):
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(request.param)
