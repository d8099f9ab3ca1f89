"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from presswatch.session import LIMIT_PREFIX, build_session, configure_session
from tests.scenarios import Scenario, write_adversarial_copy

# These limits are low enough for the test data to exercise every large-group code path. Distributed training for a
# factory runs one Spark job per step, so `test_divided_training` covers that path with only a few epochs.
TIGHT_LIMITS = {
    "maxBroadcastBytes": 0,
    "maxGroupValues": 400,
    "maxRunRows": 150,
    "scoringShardRows": 40,
    "tileRows": 40,
    "blockRows": 128,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("presswatch tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tight(spark: SparkSession) -> SparkSession:
    """Return a session with low group size limits, and with broadcast joins and partition coalescing disabled."""
    session = configure_session(spark.newSession())
    for name, value in TIGHT_LIMITS.items():
        session.conf.set(LIMIT_PREFIX + name, value)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 5)
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def plain(spark: SparkSession, data_root: Path) -> Scenario:
    """Return a scenario with the unmodified sample tables. Set `TEST_SCALE` to use a different scale factor."""
    return Scenario(spark, data_root / os.environ.get("TEST_SCALE", "sf0.01"))


@pytest.fixture(scope="session")
def hostile(
    tight: SparkSession, data_root: Path, tmp_path_factory: pytest.TempPathFactory
) -> Scenario:
    """Return a scenario that adds skewed keys and edge-case values to the sample tables and uses tight limits."""
    data_dir = tmp_path_factory.mktemp("hostile")
    write_adversarial_copy(data_root / "sf0.01", data_dir)
    return Scenario(tight, data_dir)


@pytest.fixture(scope="module", params=["plain", "hostile"])
def scenario(request: pytest.FixtureRequest) -> Scenario:
    return request.getfixturevalue(request.param)
