"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from forgepulse.session import build_session
from tests import builders


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with DST to expose unintended session time zone conversions.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.log.level": "ERROR",
    }
    return build_session("forgepulse-tests", settings)


def _sample_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of the sample datasets")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_data():
    """Realistic tables, large enough to train the models."""
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_data():
    return _sample_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    """Small edge-case tables with nulls, ties, duplicates, unusual text and boundary timestamps."""
    return builders.write_dataset(
        tmp_path_factory.mktemp("awkward"), **builders.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return builders.write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_data", "awkward_data", "empty_data"])
def any_data(request):
    return request.getfixturevalue(request.param)
