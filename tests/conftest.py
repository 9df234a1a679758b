import os

import pytest

from qrelmill.schemas import INPUT_SCHEMAS
from qrelmill.session import build_session
from tests.building import write_tables
from tests.configuring import LARGE_DATA_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.stream.error.file={tmp_dir}/derby.log",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": f"{tmp_dir}/warehouse",
            "spark.checkpoint.dir": f"{tmp_dir}/shared",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def frame(spark):
    """Return a factory that creates a DataFrame with an input table's schema."""
    return lambda table, rows: spark.createDataFrame(rows, INPUT_SCHEMAS[table])


@pytest.fixture
def data_dir(spark, tmp_path_factory):
    """Return a factory that writes tables, passed as keyword arguments, to a new data directory."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("data"), tables)
