"""Shared SparkSession and data directory fixtures. ``TEST_DATA_DIR`` points to the directory of sample datasets."""

import os
from contextlib import nullcontext

import pytest
from pyspark.sql import SparkSession

from tests import made_up
from tests.compare import LARGE_DATA_CONF, settings, spilling


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("gameshelf-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a large UTC offset to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(samples):
    return f"{samples}/sf0.001"


@pytest.fixture(scope="session")
def sample_dir(samples):
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(params=[{}, LARGE_DATA_CONF], ids=["small", "as_if_large"])
def either_route(request, spark):
    with settings(spark, request.param), (
        spilling(spark, 500) if request.param else nullcontext()
    ):
        yield
