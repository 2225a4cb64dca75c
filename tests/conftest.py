"""Shared pytest fixtures: the Spark session, test data extracts and a temporary warehouse."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cabyield.session import build_session, local_settings
from cabyield.sources.warehouse import Warehouse
from tests import builders


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = local_settings(cores=8) | {
        # Use all cores and allow one retry per task to mimic a cluster.
        "spark.master": "local[*, 2]",
        "spark.driver.memory": "4g",
        # The suite runs thousands of tiny jobs, too short to benefit from the C2 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("cabyield-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def city_extract() -> str:
    """Return the path to an extract with six months of citywide trips."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_extract(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small extract with every kind of dirty data, skewed so that one trip makes up a third of the rows."""
    return builders.write_extract(
        tmp_path_factory.mktemp("odd"), builders.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_extract(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write an extract in which every table is empty."""
    return builders.write_extract(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["city_extract", "odd_extract"])
def extract(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
