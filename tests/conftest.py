"""Shared Spark session and input dataset fixtures for the test suite."""

from __future__ import annotations

import os

import pytest

from quayside import build_session
from quayside.operators.lookup import BROADCAST_LIMIT_SETTING
from tests.made_up import copy_as_multi_file_tables, awkward_tables, write_tables
from tests.support import Dataset

# Limit JIT optimization, since most generated code runs only once per test.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


def pytest_addoption(parser):
    parser.addoption(
        "--data-sets",
        default="awkward,sf0.01",
        help="awkward, folders, empty or names in TEST_DATA_DIR, separated by commas",
    )
    parser.addoption(
        "--spark-conf", action="append", default=[], help="a setting as NAME=VALUE"
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--data-sets").split(",")
        metafunc.parametrize("data", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory, pytestconfig):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # Use a half-hour UTC offset to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kolkata",
            **dict(
                setting.split("=", 1)
                for setting in pytestconfig.getoption("--spark-conf")
            ),
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def data(request, tmp_path_factory):
    builders = {
        "awkward": awkward_tables,
        "folders": lambda folder: copy_as_multi_file_tables(
            awkward_tables(folder / "whole", seed=2), folder
        ),
        "empty": write_tables,
    }
    if request.param in builders:
        return Dataset(builders[request.param](tmp_path_factory.mktemp(request.param)))
    return Dataset(os.path.join(os.environ["TEST_DATA_DIR"], request.param))


@pytest.fixture
def without_broadcast(spark):
    """Disable broadcast joins to exercise the path used when neither side fits in memory."""
    config_keys = (BROADCAST_LIMIT_SETTING, "spark.sql.autoBroadcastJoinThreshold")
    for key in config_keys:
        spark.conf.set(key, "-1")
    yield
    for key in config_keys:
        spark.conf.unset(key)
