"""Storage statistics for an output folder."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from starcart.filesystem import FileSystem
from starcart.sinks.curated import CuratedFolder
from starcart.sinks.output import OutputFolder
from starcart.sinks.snapshots import SnapshotFolder
from starcart.sinks.state import RunState

_SIZE_SCHEMA = "row_count BIGINT, file_count BIGINT, total_bytes BIGINT"


@dataclass(frozen=True)
class Inventory:
    """Table statistics, raw snapshot statistics and run state of an output folder."""

    tables: DataFrame
    raw_copies: DataFrame
    state: RunState | None


def inspect_output(output: OutputFolder) -> Inventory:
    """Compute storage statistics for an output folder, which may be only partially populated."""
    return Inventory(
        curated_sizes(output.curated), snapshot_sizes(output.raw), output.state.read()
    )


def curated_sizes(curated: CuratedFolder) -> DataFrame:
    """Return row, file and byte counts per dimension and per fact partition, omitting empty ones."""
    fs = FileSystem(curated.spark)
    size_dfs = []
    for name, table in curated.tables.items():
        if fs.exists(table.path):
            date_col = (
                col(table.spec.partition_column)
                if table.spec.partition_column
                else lit(None).cast("date")
            )
            size_dfs.append(
                file_sizes(table.scan(), table_name=lit(name), order_date=date_col)
            )
    if not size_dfs:
        return curated.spark.createDataFrame(
            [], f"table_name STRING, order_date DATE, {_SIZE_SCHEMA}"
        )
    return reduce(DataFrame.unionByName, size_dfs)


def snapshot_sizes(folder: SnapshotFolder) -> DataFrame:
    """Return row, file and byte counts per snapshot."""
    if not folder.names():
        return folder.spark.createDataFrame([], f"snapshot STRING, {_SIZE_SCHEMA}")
    return file_sizes(folder.spark.read.text(folder.path), snapshot=col("snapshot"))


def file_sizes(scan_df: DataFrame, **group_cols: Column) -> DataFrame:
    """Return `row_count`, `file_count` and `total_bytes` per group of a file scan, without reading data columns."""
    group_keys = [column.alias(name) for name, column in group_cols.items()]
    per_file_df = scan_df.groupBy(
        *group_keys, "_metadata.file_path", "_metadata.file_size"
    ).count()
    return per_file_df.groupBy(*group_cols).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("file_count"),
        F.sum("file_size").alias("total_bytes"),
    )
