"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ritornel import Catalog, Store, build_session, open_catalog
from ritornel.cli import main
from ritornel.sources.catalog_store import attach_folder
from tests.awkward import generate_edge_case_tables
from tests.tables import write_tables

# Thousands of tiny jobs don't benefit from the optimizing JIT compiler or a concurrent GC.
TEST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn256m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    # Use a time zone with DST to expose results that depend on the session time zone.
    return build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": tmp_path_factory.mktemp("shared").as_uri(),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": TEST_JVM_OPTIONS,
            "spark.buffer.pageSize": "1m",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01/.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder_of(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes tables to a new directory, leaving unspecified tables empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("tables"), **tables)


@pytest.fixture
def catalog_of(spark, folder_of) -> Callable[..., Catalog]:
    return lambda **tables: open_catalog(spark, folder_of(**tables))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def awkward_store(store, awkward_dir) -> Store:
    attach_folder(store, awkward_dir)
    return store


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def spread_out(configure) -> None:
    """Disable partition coalescing and automatic broadcast joins to simulate large inputs."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def command_line(spark, monkeypatch) -> Callable[[str], None]:
    """Return a CLI runner that uses the test session, with path environment variables unset."""
    monkeypatch.setattr("ritornel.cli.build_session", lambda name: spark)
    for location in ("CATALOG", "LANDING", "OUTPUT", "SOURCE", "STORE"):
        monkeypatch.delenv(f"RITORNEL_{location}", raising=False)
    return lambda command: main(command.split())
