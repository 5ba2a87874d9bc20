"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from starmill.session import build_session
from starmill.sources.warehouse import Warehouse
from tests.support.oddities import with_oddities
from tests.support.tables import copy_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(spark_dir / "derby.log")
    )
    return session


def _get_data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data():
    return _get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return _get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return _get_data_folder("sf0.1")


@pytest.fixture(scope="session")
def given_odd_data():
    """Return the optional prebuilt dataset with nulls and duplicate rows, or skip the test if it is missing."""
    if not os.path.isdir(_get_data_folder("odd")):
        pytest.skip("TEST_DATA_DIR has no folder 'odd'")
    return _get_data_folder("odd")


@pytest.fixture(scope="session")
def odd_data(spark, medium_data, tmp_path_factory):
    return copy_sources(medium_data, tmp_path_factory.mktemp("odd"), with_oddities)


@pytest.fixture(scope="session")
def empty_data(spark, small_data, tmp_path_factory):
    """Return a dataset that is empty except for the layout feed, which defines the snowflake schema."""

    def keep_layout_rows(table, rows):
        return [row for row in rows if row.get("feed") == "layout"]

    return copy_sources(small_data, tmp_path_factory.mktemp("empty"), keep_layout_rows)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    apply_settings(dict(original_settings))


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so that small shuffles use all partitions, as large ones do."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
