"""Shared fixtures. TEST_DATA_DIR must point to the directory with sf0.001, sf0.01 and sf0.1."""

import os

import pytest
from hypothesis import HealthCheck, settings

from shelfwatch.operators.joins import MAX_BROADCAST_ROWS
from shelfwatch.operators.skew import MIN_SPLIT_ROWS
from shelfwatch.session import build_session, configured
from shelfwatch.sources.tables import Tables
from tests import awkward
from tests.builders import write_tables

# Each generated example runs several Spark jobs, so use a small, deterministic set.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

# Forces small inputs through the code paths normally used only for large, skewed tables.
LARGE_SCALE_CONF = {
    MIN_SPLIT_ROWS: "2",
    MAX_BROADCAST_ROWS: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("tests", local_cores=4)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def at_scale(spark):
    with configured(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["small", "at_scale"])
def any_scale(request, spark):
    with configured(spark, LARGE_SCALE_CONF if request.param == "at_scale" else {}):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_tables(spark, tmp_path_factory):
    """Return a factory that builds input tables from lists of rows. Omitted tables are empty."""
    return lambda **rows: Tables(
        spark, write_tables(tmp_path_factory.mktemp("tables"), **rows)
    )
