"""Shared fixtures: a local SparkSession and the test data directories."""

import os
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from cratemill.session import build_session
from tests.awkward import EdgeCaseCatalogGenerator
from tests.support import assert_scalable_plan, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session("cratemill-tests", cores=4)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", autouse=True)
def check_the_plan_of_every_written_table():
    original_parquet = DataFrameWriter.parquet

    def check_plan_and_write(writer, path):
        assert_scalable_plan(writer._df)
        original_parquet(writer, path)

    with patch.object(DataFrameWriter, "parquet", check_plan_and_write):
        yield


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples):
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(samples):
    return os.path.join(samples, "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseCatalogGenerator(seed=1).tables()
    )


@pytest.fixture
def data_dir(tmp_path):
    return str(tmp_path / "in")


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")
