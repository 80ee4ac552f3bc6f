from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from loadline.session import FAST_PLANNING_CONF
from tests.edge_data import write_edge_tables
from tests.messy_data import write_messy_copy
from tests.support import get_shared_data_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "3",
        # A zone with daylight saving exposes expressions that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "6g",
        **FAST_PLANNING_CONF,
    }
    session = SparkSession.builder.master("local[4]").config(map=conf).getOrCreate()
    yield session
    session.stop()


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides the Spark session config for one test."""
    original_conf = {}

    def apply_overrides(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(set_conf):
    """Disable auto-broadcast and partition coalescing so small tables behave like large ones."""
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def messy_data(spark, tmp_path_factory):
    return write_messy_copy(
        get_shared_data_dir("sf0.001"), tmp_path_factory.mktemp("messy_data")
    )


@pytest.fixture(scope="session")
def edge_data(spark, tmp_path_factory):
    return write_edge_tables(tmp_path_factory.mktemp("edge_data"))


@pytest.fixture(scope="session")
def medium_data():
    return get_shared_data_dir("sf0.01")


@pytest.fixture(scope="session")
def no_data(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("no_data"))
