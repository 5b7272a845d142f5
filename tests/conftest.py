import os
from contextlib import contextmanager

import pytest

from tablevec.session import build_session
from tests.support import write_warehouse
from tests.warehouses import EDGE_CASE_TABLES, BASELINE_TABLES


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a large UTC offset to expose time zone dependencies.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks once to mimic cluster behavior.
    session = build_session("tablevec-tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample(data_root):
    """Return the path to the sample tables."""
    return f"{data_root}/sf0.01"


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides Spark session settings."""

    @contextmanager
    def override_settings(settings):
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_settings


@pytest.fixture(scope="session")
def hand_worked(spark, tmp_path_factory):
    return write_warehouse(tmp_path_factory.mktemp("hand-worked"), **BASELINE_TABLES)


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    return write_warehouse(tmp_path_factory.mktemp("awkward"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return write_warehouse(tmp_path_factory.mktemp("empty"))
