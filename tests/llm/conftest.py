"""Corpus fixtures, including settings that exercise large-scale code paths on small inputs."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from starcart.workspace import session_settings


@pytest.fixture(scope="session")
def corpus(test_data: str) -> str:
    return f"{test_data}/sf0.01"


@pytest.fixture
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Use small Arrow batches and disable partition coalescing and automatic broadcast joins."""
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(spark, settings):
        yield
