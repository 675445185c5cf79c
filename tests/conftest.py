"""Fixtures for a local SparkSession, shared test data, and per-test sources and destinations."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from footwatch.config import RUN_DATE_ENV_VAR
from footwatch.session import build_session
from footwatch.sources.tables import Destination
from tests.awkward import EdgeCaseTables
from tests.rows import RUN_DATE, Lake


@pytest.fixture(scope="session", autouse=True)
def run_as_of_the_sample_tables() -> Iterator[None]:
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(RUN_DATE_ENV_VAR, RUN_DATE.isoformat())
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "footwatch tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with daylight saving time to verify that no result depends on it.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_folder(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Return a folder of small edge-case tables with nulls, duplicates and malformed values."""
    return (
        Lake(spark, tmp_path_factory.mktemp("awkward"))
        .add(**EdgeCaseTables(seed=1).build())
        .path
    )


@pytest.fixture(scope="session")
def empty_folder(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return Lake(spark, tmp_path_factory.mktemp("empty")).path


@pytest.fixture(scope="session")
def all_folders(data_dir: Path, awkward_folder: str, empty_folder: str) -> list[str]:
    return [str(data_dir / "sf0.01"), awkward_folder, empty_folder]


@pytest.fixture(params=["large", "awkward"])
def varied_folder(
    request: pytest.FixtureRequest, data_dir: Path, awkward_folder: str
) -> str:
    """Parametrize over tables large enough to make sketches approximate, and edge-case tables."""
    return str(data_dir / "sf0.1") if request.param == "large" else awkward_folder


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, tmp_path / "sources")


@pytest.fixture
def destination(spark: SparkSession, tmp_path: Path) -> Destination:
    return Destination(spark, str(tmp_path / "tables"), f"test_{uuid.uuid4().hex}")
