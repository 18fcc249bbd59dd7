"""Shared fixtures for the Spark session and test data folders."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from erario.session import build_session
from tests.support import messy
from tests.support.compare import get_physical_plan
from tests.support.tables import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A local session with task retries. Its time zone is far from UTC to catch results that depend on it."""
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            # Thousands of generated classes would fill the default code cache and disable the JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=768m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Rio_Branco",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to realistic sample tables covering about a hundred municipalities."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Path to realistic sample tables covering about a thousand municipalities, enough to validate estimates."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to small tables with many edge-case values, ties and duplicates."""
    return write_data_folder(tmp_path_factory.mktemp("messy"), **messy.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to tables that are empty except for one year folder with no readable data."""
    placeholder_files = messy.files_to_rows(
        {"2020/note.txt": b"", "2020/broken.zip": b""}
    )
    return write_data_folder(
        tmp_path_factory.mktemp("empty"),
        extract_files=placeholder_files,
        archive_files=placeholder_files,
    )


@pytest.fixture
def written_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of every DataFrame written during the test."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans
