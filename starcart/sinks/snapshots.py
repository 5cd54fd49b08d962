"""Per-run JSON snapshots of raw input and rejected documents."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starcart.filesystem import FileSystem
from starcart.formats import JSON_OPTIONS

_PARTITION_PREFIX = "snapshot="


def snapshot_name(run_time: dt.datetime) -> str:
    """Return the snapshot name for `run_time` in UTC, e.g. 'orders_20250401_000000'."""
    return f"orders_{run_time.astimezone(dt.UTC):%Y%m%d_%H%M%S}"


class SnapshotFolder:
    """JSON Lines under `snapshot=NAME`. New snapshots are staged, then moved, so partial writes are never visible."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def names(self) -> list[str]:
        return [
            name.removeprefix(_PARTITION_PREFIX)
            for name in FileSystem(self.spark).names(self.path, f"{_PARTITION_PREFIX}*")
        ]

    def has(self, name: str) -> bool:
        return FileSystem(self.spark).exists(self.folder(name))

    def folder(self, name: str) -> str:
        return f"{self.path}/{_PARTITION_PREFIX}{name}"

    def add(self, name: str, df: DataFrame, compression: str | None = None) -> None:
        """Write `df` unchanged as snapshot `name` unless it already exists, so retries are idempotent."""
        if not self.has(name):
            self.replace(name, df, compression)

    def replace(self, name: str, df: DataFrame, compression: str | None = None) -> None:
        """Create or overwrite snapshot `name`, leaving all others untouched."""
        # The staging path is fixed so that the next run overwrites any files left by a killed run.
        write_path = self.folder(name) if self.has(name) else f"{self.path}/_pending"
        df.write.options(ignoreNullFields="false", **JSON_OPTIONS).json(
            write_path, "overwrite", compression
        )
        if write_path != self.folder(name):
            FileSystem(self.spark).move(write_path, self.folder(name))

    def read(self, schema: str) -> DataFrame:
        """Read all snapshots with `snapshot` as the first column. Returns an empty DataFrame if there are none."""
        if not self.names():
            return self.spark.createDataFrame([], f"snapshot STRING, {schema}")
        df = (
            self.spark.read.schema(f"{schema}, snapshot STRING")
            .options(**JSON_OPTIONS)
            .json(self.path)
        )
        return df.select("snapshot", *df.columns[:-1])
