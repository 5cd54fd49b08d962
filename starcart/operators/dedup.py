"""Deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, min_by, struct


def deduplicate_by_rank(
    df: DataFrame, keys: Sequence[str], rank: Column, count_as: str | None = None
) -> DataFrame:
    """Keep the row with the lowest `rank` per key. If set, `count_as` names an extra column with the key's row count.

    Map-side partial aggregation means each task shuffles one row per key, regardless of the number of duplicates.
    """
    value_columns = [name for name in df.columns if name not in keys]
    deduped = df.groupBy(*keys).agg(
        min_by(struct(*value_columns), rank).alias("_kept"), count("*").alias("_count")
    )
    columns = [
        name if name in keys else col("_kept")[name].alias(name) for name in df.columns
    ]
    return (
        deduped.select(*columns, col("_count").alias(count_as))
        if count_as
        else deduped.select(*columns)
    )
