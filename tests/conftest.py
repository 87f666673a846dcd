"""Shared fixtures for the Spark session and sample data directories."""

import os
from pathlib import Path

import pytest

from panelforge.session import create_local_session
from tests.market import write_market

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark():
    session = create_local_session(config={"spark.sql.shuffle.partitions": "4"})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    """Return a sample data directory with enough dirty rows to exercise every job."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session", params=["made_up", "sample"])
def market_dir(request, tmp_path_factory):
    """Provide a complete market dataset: first a small synthetic one, then the sample data."""
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    return write_market(tmp_path_factory.mktemp("market"))


@pytest.fixture
def configure(spark):
    """Override Spark session options for one test and restore them afterwards."""
    original_values = {}

    def set_option(key, value):
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_option
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
