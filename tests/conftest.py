"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from kithlens.session import build_session, settings
from kithlens.storage.scratch import scratch_scope
from tests.networks import make_edge_case_network, write_dataset
from tests.support import LARGE_DATA_OPTIONS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "kithlens tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(autouse=True)
def scratch_per_test():
    with scratch_scope():
        yield


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_OPTIONS):
        yield


@pytest.fixture(params=["plain", "as_if_large"])
def either_plan(request):
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")


def get_dataset_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the dataset {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dataset():
    return get_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dataset():
    return get_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def unruly_dataset(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("unruly"), **make_edge_case_network(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dataset(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))
