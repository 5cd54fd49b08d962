"""Compaction of the small files that repeated loads leave in a date-partitioned table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, least, pmod, xxhash64

from starcart.sinks.inventory import file_sizes
from starcart.sinks.tables import DatePartitionedTable
from starcart.workspace import checkpoint

TARGET_FILE_BYTES = 128 * 1024 * 1024


def compact(
    table: DatePartitionedTable,
    dates: Iterable[dt.date] | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the given date partitions (all by default) into sorted files of about `target_bytes`.

    No rows are lost if the job is interrupted. Returns `files_before` and `files_after` per date.
    """
    table.recover()
    date_col = table.column
    selected_dates = (
        set(table.dates()) if dates is None else set(table.dates()).intersection(dates)
    )
    if not selected_dates:
        return table.spark.createDataFrame(
            [], f"{date_col} DATE, files_before BIGINT, files_after BIGINT"
        )

    def get_file_stats() -> DataFrame:
        return file_sizes(table.scan_dates(selected_dates), **{date_col: col(date_col)})

    target_files = least("file_count", ceil(col("total_bytes") / target_bytes))
    plan = checkpoint(
        get_file_stats().select(
            date_col,
            col("file_count").alias("files_before"),
            target_files.alias("files_wanted"),
        )
    )
    num_partitions = max(
        plan.agg(F.sum("files_wanted")).first()[0] or 1,
        table.spark.sparkContext.defaultParallelism,
    )

    def repartition_for_write(df: DataFrame) -> DataFrame:
        # Broadcast the plan, which has one row per date. Hash whole rows to split each date evenly despite key skew.
        file_index = pmod(xxhash64(*table.spec.columns), "files_wanted")
        return df.join(broadcast(plan), date_col).repartition(
            num_partitions, date_col, file_index
        )

    table.update(selected_dates, lambda df: df, repartition_for_write)
    counts_after = get_file_stats().select(
        date_col, col("file_count").alias("files_after")
    )
    return plan.drop("files_wanted").join(counts_after, date_col)
