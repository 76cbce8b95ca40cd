import os
from pathlib import Path

import pytest

from stationmart.session import build_session
from stationmart.sources.folders import Folder
from tests.awkward_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> Path:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, tmp_path)
