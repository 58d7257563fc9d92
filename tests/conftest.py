from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import tricky_tables
from tests.support.settings import LARGE_SCALE_CONF
from viatica.session import build_session

_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    # Tests run the same plans on different tables, so a larger codegen cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session("local[*]", _SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def at_scale(spark) -> Iterator[None]:
    for key, value in LARGE_SCALE_CONF.items():
        spark.conf.set(key, value)
    yield
    for key in LARGE_SCALE_CONF:
        spark.conf.unset(key)


@pytest.fixture
def daylight_saving(spark) -> Iterator[None]:
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tricky_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("tricky")
    tricky_tables.write(data_dir)
    return str(data_dir)


@pytest.fixture(params=["given", "tricky"])
def source(request) -> str:
    """Input directory: sample tables with the default config, then skewed edge-case tables with the large-scale one."""
    if request.param == "given":
        return request.getfixturevalue("medium_data")
    request.getfixturevalue("at_scale")
    return request.getfixturevalue("tricky_data")


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")
