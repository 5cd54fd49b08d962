"""Shared streaming helpers for reading file sources and running queries with the `availableNow` trigger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starcart.formats import JSON_OPTIONS

BatchHandler = Callable[[DataFrame, int], None]


def read_json_stream(
    spark: SparkSession,
    source_dir: str,
    schema: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream JSON Lines files from `source_dir`. Each file must be fully written before it appears there."""
    reader = spark.readStream.schema(schema).options(
        mode="FAILFAST", recursiveFileLookup=True, **JSON_OPTIONS
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).json(source_dir)


def start_available_now(
    stream: DataFrame, handler: BatchHandler, checkpoint_dir: str, mode: str = "append"
) -> StreamingQuery:
    """Start a query that processes all data that has arrived since the last run, then stops.

    Spark tracks progress in `checkpoint_dir`. On restart it replays the unfinished micro-batch with the same batch
    number and rows, so `handler` must be idempotent.
    """
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint_dir)
    )
    return writer.trigger(availableNow=True).start()


class BatchLog:
    """A Parquet table partitioned by `batch_no`. A replayed batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    def write(self, batch_no: int, df: DataFrame) -> DataFrame:
        """Write a batch to its partition and read it back."""
        partition_dir = self._folder(batch_no)
        df.write.mode("overwrite").parquet(partition_dir)
        return self.spark.read.schema(self.schema).parquet(partition_dir)

    def read(self) -> DataFrame:
        """Read all rows with their `batch_no`. At least one batch must have been written."""
        return self.spark.read.schema(f"{self.schema}, batch_no BIGINT").parquet(
            self.path
        )

    def _folder(self, batch_no: int) -> str:
        return f"{self.path}/batch_no={batch_no}"
