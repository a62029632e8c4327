"""Shared fixtures for the Spark session and the raw table directories."""

import logging
import os

import pytest

from shopmill.session import build_session, get_local_config
from tests.support.odd_shop import generate_edge_case_tables
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = get_local_config(cores=8, memory="2g") | {
        "spark.master": "local[*]",
        # The sample ends on the day DST starts in this zone. Results must not depend on the zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("shopmill-tests", config)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def log_level():
    """Restore the library's log level so changes made by the CLI do not leak into later tests."""
    logger = logging.getLogger("shopmill")
    original_level = logger.level
    yield
    logger.setLevel(original_level)


@pytest.fixture(scope="session")
def samples():
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples):
    """Return the directory of the small sample dataset."""
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def large_sample_dir(samples):
    """Return the directory of a sample large enough to evaluate estimates and models."""
    return f"{samples}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a directory of synthetic tables in which nearly every row is an edge case."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session", params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session", params=["odd_dir", "large_sample_dir"])
def estimate_dir(request):
    return request.getfixturevalue(request.param)
