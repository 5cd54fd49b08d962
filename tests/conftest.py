"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from starcart.operators.skew import HOT_ROWS_SETTING
from starcart.session import build_session
from starcart.sources.whole_files import WHOLE_BYTES_SETTING
from starcart.workspace import session_settings
from tests.awkward_shop import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with a half-hour UTC offset and DST to expose any dependence on local time."""
    settings = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def hot_keys_everywhere(spark: SparkSession) -> Iterator[None]:
    """Lower the hot-key threshold so that small tables exercise the skew-handling code paths."""
    with session_settings(spark, {HOT_ROWS_SETTING: 8}):
        yield


@pytest.fixture(params=[None, 1, 7], ids=["whole", "blocks of 1", "blocks of 7"])
def any_file_size(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Iterator[bool]:
    """Run with whole-file reads, then with large-file reads in many splits and blocks. Yield whether files are split."""
    split_settings = {
        WHOLE_BYTES_SETTING: 1,
        "spark.sql.files.maxPartitionBytes": 701,
        "spark.sql.files.openCostInBytes": 1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": request.param,
    }
    with session_settings(spark, split_settings if request.param else {}):
        yield bool(request.param)


@pytest.fixture(scope="session")
def test_data() -> str:
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "Set TEST_DATA_DIR to the folder with sf0.001 to sf0.1."
    )


@pytest.fixture(scope="session")
def usual_shop(test_data: str) -> str:
    return f"{test_data}/sf0.001"


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["usual_shop", "awkward_shop", "empty_shop"])
def shop(request: pytest.FixtureRequest) -> str:
    """Parametrize over the directories of standard, edge-case and empty landing tables."""
    if request.param == "awkward_shop":
        request.getfixturevalue("hot_keys_everywhere")
    return request.getfixturevalue(request.param)
