"""Row numbering that avoids sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from starcart.workspace import checkpoint


def get_top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top `n` rows by `order_by`, with a leading 1-based `position`. Tasks emit only their local top `n`."""
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_column: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add BIGINT `output_column`: the `row_number` ordered by `order_by` and partitioned by `within`.

    Range partitioning splits a large group into consecutive slices. Each is numbered independently and offset by the
    row count of the preceding slices. Checkpointing pins the partitioning so counts and rows agree after a task retry.
    """
    sort_key = [*within, *order_by]
    partitioned = checkpoint(
        df.repartitionByRange(*sort_key)
        .sortWithinPartitions(*sort_key)
        .withColumn("_slice", struct(spark_partition_id().alias("number"), *within))
        .withColumn("_serial", monotonically_increasing_id())
    )
    preceding_window = (
        Window.partitionBy(*[col("_slice")[column] for column in within])
        .orderBy("_slice.number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_count = coalesce(F.sum("size").over(preceding_window), lit(0))
    offsets = (
        partitioned.groupBy("_slice")
        .agg(count("*").alias("size"), F.min("_serial").alias("first_serial"))
        .select("_slice", (preceding_count - col("first_serial") + 1).alias("_shift"))
    )
    # Without groups there is one offset per partition, so broadcast. Otherwise let Spark pick the join strategy by size.
    joined = partitioned.join(offsets if within else broadcast(offsets), "_slice")
    return joined.select(
        *df.columns, (col("_serial") + col("_shift")).alias(output_column)
    )
