"""Shared pytest fixtures for Spark sessions and input folders."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.landing import Landing
from tests.support.odd_tables import populate_edge_case_rows
from tidemark import Warehouse, limits
from tidemark.model.inputs import open_inputs

# The tests run thousands of tiny Spark jobs. These settings reduce per-job overhead without affecting query plans.
SMALL_DATA_SPARK_CONF = {
    "spark.driver.extraJavaOptions": "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages",
    "spark.driver.memory": "4g",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with cross joins disabled and a DST time zone, to expose time-zone-dependent results."""
    conf = {
        **SMALL_DATA_SPARK_CONF,
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.defaultJavaOptions": "-Duser.timezone=UTC",
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = SparkSession.builder.master("local[*]").config(map=conf).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    """Create a session with tiny size thresholds, so that small inputs exercise the large-table code paths."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for limit in (
        limits.BROADCAST_BYTES,
        limits.JOIN_PAIRS,
        limits.LOOKUP_BYTES,
        limits.WINDOW_ROWS,
    ):
        session.conf.set(limit.setting, "3")
    return session


@pytest.fixture(scope="session")
def data_folder() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(data_folder) -> str:
    return str(data_folder / "sf0.001")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    landing_zone = Landing(tmp_path_factory.mktemp("odd"))
    populate_edge_case_rows(landing_zone, seed=1)
    return landing_zone.root


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return Landing(tmp_path_factory.mktemp("empty")).root


@pytest.fixture
def landing(tmp_path) -> Landing:
    return Landing(tmp_path / "landing")


@pytest.fixture
def inputs(spark, landing):
    return open_inputs(spark, landing.root)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
