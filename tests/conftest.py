import os

import pytest

from layerlake.session import (
    BLOCK_EDGES,
    BROADCAST_BYTES,
    HOT_KEY_ROWS,
    build_session,
    session_settings,
)
from layerlake.sources.lake import Lake
from tests.brute_force.tables import Tables
from tests.odd_tables import EdgeCaseTables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Far from both UTC and US Eastern, to verify that results ignore the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Generate the edge-case input tables."""
    folder = tmp_path_factory.mktemp("odd")
    EdgeCaseTables(seed=1).write(folder)
    return Tables(folder)


@pytest.fixture(scope="session")
def tiny():
    return Tables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def small():
    return Tables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def medium():
    return Tables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture
def tables(request):
    """Return the dataset fixture selected through indirect parametrization."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def as_if_large(spark):
    """Force the large-table code paths on small inputs: no broadcasts, salted keys, many blocks."""
    settings = {
        BROADCAST_BYTES: "-1",
        HOT_KEY_ROWS: "10",
        BLOCK_EDGES: "40",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield
