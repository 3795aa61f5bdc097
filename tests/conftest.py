import os
from pathlib import Path

import pytest

from cartcast.operators.skew import MAX_GROUP_ROWS_SETTING
from cartcast.session import build_session
from cartcast.sources.storage import Location
from cartcast.sources.tables import Tables
from tests import odd_tables
from tests.support import write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # A fractional-hour UTC offset exposes any dependence on the session time zone.
    session = build_session(
        "cartcast-tests",
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    gateway = session.sparkContext._gateway
    yield session
    session.stop()
    # Streaming callback threads would otherwise keep test objects alive at exit.
    gateway.gateway_property.pool.clear()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.001")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    for name, rows in odd_tables.build_tables().items():
        write_table(folder / f"{name}.parquet", name, rows)
    return str(folder)


@pytest.fixture
def make_tables(spark, tmp_path_factory):
    """Return a factory that writes rows as input tables in a new temporary directory."""

    def create_tables(**rows_by_table) -> Tables:
        folder = tmp_path_factory.mktemp("tables")
        for name, rows in rows_by_table.items():
            write_table(folder / f"{name}.parquet", name, rows)
        return Tables(spark, str(folder))

    return create_tables


@pytest.fixture
def output(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path / "output"))


@pytest.fixture
def tiny_tasks(spark):
    """Lower the skew threshold so groups of more than a few rows are split across tasks."""
    spark.conf.set(MAX_GROUP_ROWS_SETTING, "4")
    yield
    spark.conf.unset(MAX_GROUP_ROWS_SETTING)


@pytest.fixture(params=["whole groups", "split groups"])
def either_plan(request):
    if request.param == "split groups":
        request.getfixturevalue("tiny_tasks")
