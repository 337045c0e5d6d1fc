"""Shared fixtures for the Spark session and sample tables."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from riskmesh.session import build_session
from riskmesh.sources.lake import Lake
from tests.odd_rows import write_edge_case_tables
from tests.support import setting


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to a dataset of about 1,000 reports and their related tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path to a dataset of about 10,000 reports and their related tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory) -> str:
    """Return the path to a copy of the small dataset with nulls, duplicates and edge cases."""
    return write_edge_case_tables(small_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def no_broadcast(spark) -> Iterator[None]:
    """Disable automatic broadcast joins to simulate lookup tables too large to broadcast."""
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request) -> None:
    """Run the test once with broadcast joins and once with shuffle joins."""
    if request.param == "shuffle":
        request.getfixturevalue("no_broadcast")


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame written as Parquet during the test, including scratch tables."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def spy(writer, *args, **options):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy)
    return written_dfs
