"""Skew-aware joins and group aggregates for data in which a few hot keys account for many of the rows.

Adaptive Query Execution (AQE) splits skewed join partitions, but not window partitions. Joins are therefore written
so that AQE can split them, and rows with hot keys get their group aggregates from such a join instead of a window.
Hot keys stay in a DataFrame, so there can be any number of them. Splitting only affects where a row is processed, not
the result, and the plan is unchanged when there are no hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import array, col, element_at

from starcart.workspace import checkpoint

HOT_ROWS_SETTING = "spark.starcart.skew.hotKeyRows"
DEFAULT_HOT_ROWS = 100_000

# Keys are counted on a sample, sized so that a key at the threshold appears about this many times.
_HOT_KEY_SAMPLE_ROWS = 200

# A single-column DataFrame of hot keys, or None if there are none.
HotKeys = DataFrame | None


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the minimum row count for a key to be considered hot."""
    return int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))


def find_hot_keys(rows: DataFrame, key: str) -> HotKeys:
    """Find the values of `key` with too many rows for one task by sampling the column in a single pass."""
    threshold = get_hot_key_threshold(rows.sparkSession)
    fraction = min(1.0, _HOT_KEY_SAMPLE_ROWS / threshold)
    sample_counts = (
        rows.select(key).dropna().sample(fraction=fraction, seed=0).groupBy(key).count()
    )
    hot_keys = checkpoint(
        sample_counts.filter(col("count") >= threshold * fraction).select(key)
    )
    return None if hot_keys.isEmpty() else hot_keys


def aggregate_for_skew_join(
    rows: DataFrame, key: str, /, **aggregates: Column
) -> DataFrame:
    """Compute `aggregates` per `key`, for use in a join that may be skewed on that key."""
    return _reset_partitioning(
        rows.groupBy(key).agg(*[expr.alias(name) for name, expr in aggregates.items()]),
        key,
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join possibly skewed `rows` to a `lookup` that may still be partitioned by `key` after an aggregation."""
    return _reset_partitioning(
        rows.join(_reset_partitioning(lookup, key), key, how), key
    )


def _reset_partitioning(rows: DataFrame, key: str) -> DataFrame:
    """Hide any existing partitioning by `key` from the planner without changing the data.

    AQE splits a skewed join only if both sides come directly from a shuffle and no downstream operator relies on
    its output partitioning.
    """
    return rows.withColumn(key, element_at(array(key), 1))


def with_group_aggregates(
    rows: DataFrame, key: str, aggregates: dict[str, Column], hot_keys: HotKeys
) -> DataFrame:
    """Add `aggregates` to each row, computed over all rows with the same key."""
    window_columns = {
        name: expr.over(Window.partitionBy(key)) for name, expr in aggregates.items()
    }
    if hot_keys is None:
        return rows.withColumns(window_columns)
    hot_rows, other_rows = split_by_hot_keys(rows, key, hot_keys)
    joined = hot_rows.join(aggregate_for_skew_join(hot_rows, key, **aggregates), key)
    return other_rows.withColumns(window_columns).unionByName(joined)


def split_by_hot_keys(
    rows: DataFrame, key: str, hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those with a hot key and the rest."""
    hot_rows, other_rows = (
        _reset_partitioning(rows.join(hot_keys, key, how), key)
        for how in ("left_semi", "left_anti")
    )
    return hot_rows.select(*rows.columns), other_rows.select(*rows.columns)
