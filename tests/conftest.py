import os
from pathlib import Path

import pytest

from ordermart import Warehouse, build_session
from ordermart.session import get_shared_dir
from tests import awkward
from tests.support import CLUSTER_LIKE_SETTINGS, settings, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    get_shared_dir(session)
    yield session
    session.stop()


@pytest.fixture
def cluster_like(spark):
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        yield spark


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
