"""Shared pytest fixtures."""

from collections.abc import Iterator
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from gaugehouse.session import build_session
from gaugehouse.sources.streams import Schedule
from gaugehouse.sources.topics import FolderTopic
from gaugehouse.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "6g",
        # On inputs this small, the JVM's optimizing compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("gaugehouse-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def awkward_time_zone(spark: SparkSession) -> None:
    """Use a session time zone far from UTC to catch time-zone-dependent results."""
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), f"test_{uuid4().hex}")


@pytest.fixture
def topic(spark: SparkSession, tmp_path: Path) -> FolderTopic:
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def schedule(tmp_path: Path) -> Schedule:
    return Schedule(str(tmp_path / "checkpoint"))
