"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.made_up_feeds import generate_edge_case_feeds, write_feeds
from touchledger.session import build_session
from touchledger.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A local SparkSession whose time zone has a DST transition in the reporting window, which must not affect results."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "6g",
            # The suite runs thousands of jobs too short to benefit from JIT optimization or large memory pages.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The directory containing the sample feeds in several sizes."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A directory of small synthetic feeds covering edge cases: ties, duplicates, nulls and malformed values."""
    return write_feeds(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_feeds(seed=1)
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """An empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them on teardown."""
    original_conf = {}

    def apply_overrides(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf[key] = spark.conf.get(key)
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def explained_writes(spark, monkeypatch):
    """Print each DataFrame's query plan before it is written, so that plans of staged steps are captured too."""
    df_class = type(spark.range(0))
    original_write_getter = df_class.write.fget

    def explain_then_write(df: DataFrame):
        df.explain("formatted")
        return original_write_getter(df)

    monkeypatch.setattr(df_class, "write", property(explain_then_write))
