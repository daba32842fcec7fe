import os
from pathlib import Path

import pytest

from tests.support import connect_duckdb
from tripledger.session import build_session
from tripledger.sources.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Retry each failed task once to mimic cluster behaviour.
        "local[*, 2]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def duck(data_dir):
    return connect_duckdb(data_dir)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def zones(spark):
    return spark.range(1, 266, numPartitions=1).toDF("location_id")
