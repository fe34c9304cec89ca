import os
from pathlib import Path

import pytest

from tests.odd_tables import add_edge_case_tables
from tests.support import DataFolder
from trimestra.schemas import INPUT_TABLE_SCHEMAS
from trimestra.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("trimestra-tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """A data directory with all input tables, large enough to cover every data quality issue."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def data(tmp_path):
    """An empty data directory for the test to populate."""
    return DataFolder(tmp_path / "data")


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """A data directory of small tables that consist mostly of edge-case rows."""
    return add_edge_case_tables(DataFolder(tmp_path_factory.mktemp("odd"))).path


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """A data directory in which every input table exists but is empty."""
    folder = DataFolder(tmp_path_factory.mktemp("empty"))
    for table in INPUT_TABLE_SCHEMAS:
        folder.add(table, [])
    return folder.path
