"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from panelforge import get_session, limits
from tests.sample_data import make_edge_case_tables, write_data_folder


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "local[4]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone far from UTC to expose any time zone dependence.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def set_conf(spark):
    """Override Spark session config for the duration of one test."""
    overridden_keys = []

    def override(key: str, value) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield override
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_huge(set_conf):
    """Lower the size thresholds so that small tables exercise the large-table code paths."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf(limits.TASK_ROWS.key, 50)
    for limit in (limits.BROADCAST_BYTES, limits.SMALL_TABLE_ROWS, limits.SHOP_MONTHS):
        set_conf(limit.key, 0)


@pytest.fixture(params=["small", "huge"])
def either_size(request):
    """Run a test once with the default limits and once on the large-table code paths."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR must name the folder that holds sf0.001 and sf0.01")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})
