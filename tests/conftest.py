import os
from contextlib import contextmanager

import pytest

from rxtrends.plans.warehouse import Warehouse
from rxtrends.session import build_session
from rxtrends.sources.table import Table
from tests.awkward import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalogue")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of medium-sized sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write small tables of edge-case rows and return their directory."""
    directory = tmp_path_factory.mktemp("awkward")
    write_tables(directory, make_edge_case_tables())
    return str(directory)


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return str(tmp_path / "landing")


@pytest.fixture
def failing_publish(monkeypatch):
    """Return a context manager that fails a job just before or after a given table's publish."""

    @contextmanager
    def inject_failure(table_name, afterwards=False):
        original_publish = Table._publish

        def fail_for_table(table, pointer):
            is_target = table.root.endswith(f"/{table_name}")
            if afterwards or not is_target:
                original_publish(table, pointer)
            if is_target:
                raise OSError("simulated outage")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated outage"
        ):
            patch.setattr(Table, "_publish", fail_for_table)
            yield

    return inject_failure
