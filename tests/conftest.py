"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from tallyforge.session import build_session
from tests.rough_tables import write_empty_copy, write_dirty_copy
from tests.support import Tables, settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # This zone's DST gap at midnight on 16 October 2016 must not affect wall-clock times.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable auto-broadcast joins and partition coalescing to plan small tables like large ones."""
    cluster_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, cluster_conf):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def large(data_root) -> Tables:
    """Return tables large enough to evaluate model accuracy."""
    return Tables(data_root / "sf0.1")


@pytest.fixture(scope="session")
def rough(data_root, tmp_path_factory) -> Tables:
    """Return the sample tables with injected nulls, duplicates and handwritten edge cases."""
    return Tables(
        write_dirty_copy(data_root / "sf0.01", tmp_path_factory.mktemp("rough"))
    )


@pytest.fixture(params=["rough", "large"])
def tables(request) -> Tables:
    """Test approximate and randomised results on dirty data, then on enough rows to expose errors."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty(data_root, tmp_path_factory) -> Tables:
    """Return an empty copy of every table."""
    return Tables(
        write_empty_copy(data_root / "sf0.001", tmp_path_factory.mktemp("empty"))
    )
