"""Shared fixtures for the Spark session and the extract directories."""

import os
from pathlib import Path

import pytest

from reelmart.runtime.session import build_session
from reelmart.sources.store import TableStore
from tests.messy_site import generate_messy_site
from tests.support import write_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the extracts for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("messy"), generate_messy_site(seed=1))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of a test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def daylight_saving_zone(settings):
    """Use a session time zone with a DST gap in March, which must not affect any result."""
    settings({"spark.sql.session.timeZone": "America/New_York"})


@pytest.fixture
def no_broadcast(settings):
    """Disable automatic broadcast joins to exercise the large-table join path."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
