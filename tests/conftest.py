from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from panelwright.operators.skew import HOT_KEY_SETTING
from panelwright.session import build_session
from tests import awkward_tables
from tests.support import settings

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "panelwright-tests",
        master="local[4]",
        settings={
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_test_data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the smallest sample dataset."""
    return str(_get_test_data_dir() / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the directory of a sample dataset large enough for stable AUC estimates."""
    return str(_get_test_data_dir() / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.build_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    tables = {
        name: table.slice(0, 0) for name, table in awkward_tables.build_tables().items()
    }
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-input code paths: shuffle joins, hot-key splitting, no partition coalescing."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        HOT_KEY_SETTING: "20",
    }
    with settings(spark, overrides):
        yield
