"""Spark job utilities: shared scratch storage, caching, repartitioning, session settings and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
TASK_ROWS_SETTING = "spark.starcart.tasks.rows"
DEFAULT_TASK_ROWS = 400_000

_MAX_CONCURRENT_JOBS = 16

T = TypeVar("T")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared directory configured for checkpoints and scratch tables.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="starcart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{unique_name(prefix)}"


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize `df` like `checkpoint`, but as a compressed Parquet table that supports column pruning.

    Upstream shuffle files are cleaned up immediately, so a multi-step job needs disk space for only one step at a time.
    """
    spark = df.sparkSession
    scratch_dir = make_scratch_path(spark, prefix)
    with session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        df.write.parquet(scratch_dir, compression="zstd")
    return spark.read.schema(df.schema).parquet(scratch_dir)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the duration of a `with` block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def partition_count(df: DataFrame) -> int:
    """Return the number of partitions in a stored or cached DataFrame (at least 1).

    Spark does not coalesce the small partitions of a cached shuffle. Matching the shuffle's partition count to its
    input avoids thousands of empty tasks and files for a small batch.
    """
    return max(df.rdd.getNumPartitions(), 1)


def repartition_for_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a stored DataFrame by `key` if it has fewer partitions than cores; otherwise return it unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism, key) if partition_count(df) < parallelism else df


def repartition_by_row_count(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with the estimated `row_count` to limit rows per task.

    Use this before aggregating on high-cardinality keys: such an aggregation holds nearly all of a task's rows in
    memory and gains nothing from partial aggregation before the shuffle.
    """
    spark = df.sparkSession
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    return df.repartition(
        max(row_count // rows_per_task + 1, spark.sparkContext.defaultParallelism),
        *keys,
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply session settings for the duration of a `with` block, then restore the previous values."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently, waiting for all of them to finish before raising the first failure."""
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
