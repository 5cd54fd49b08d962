"""Temporal operators: validity periods (SCD Type 2) and as-of joins.

Both need each key's rows in time order, which takes a single window for most keys. Rows with a hot key are bucketed by
hour and sorted within each bucket. Dependencies across buckets are resolved on one summary row per hour, so that step
is bounded by the time range rather than the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    when,
)

from starcart.functions.times import to_epoch_hour
from starcart.operators.skew import HotKeys, split_by_hot_keys


def build_validity_periods(
    observations: DataFrame, key: str, hot_keys: HotKeys
) -> DataFrame:
    """Collapse observations into versions, starting a new version whenever a key's `state` changes.

    `observations` has `key`, `valid_from` and a non-null `state`, with one row per key and time. The result keeps the
    rows that start a version and adds a 1-based `version_no` and `valid_to`, the start of the next version.
    """
    if hot_keys is None:
        return _build_periods_per_group(observations, [key])
    hot_rows, other_rows = split_by_hot_keys(observations, key, hot_keys)
    return _build_periods_per_group(other_rows, [key]).unionByName(
        _build_periods_by_hour(hot_rows, key)
    )


def _build_periods_per_group(
    observations: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy("valid_from")
    flagged = observations.withColumn(
        "_repeat", col("state").eqNullSafe(lag("state").over(window))
    )
    return flagged.filter(~col("_repeat")).select(
        *partition_cols,
        row_number().over(window).alias("version_no"),
        "state",
        "valid_from",
        lead("valid_from").over(window).alias("valid_to"),
    )


def _build_periods_by_hour(observations: DataFrame, key: str) -> DataFrame:
    """Build periods per hourly bucket, then merge those whose state is unchanged across a bucket boundary."""
    bucket_cols = [key, "_hour"]
    periods = _build_periods_per_group(
        observations.withColumn("_hour", to_epoch_hour("valid_from")), bucket_cols
    )
    hourly_summary = periods.groupBy(*bucket_cols).agg(
        min_by("state", "version_no").alias("first_state"),
        max_by("state", "version_no").alias("last_state"),
        F.max("version_no").alias("periods"),
        F.min("valid_from").alias("first_start"),
        F.min("valid_to").alias("second_start"),
    )
    hour_window = Window.partitionBy(key).orderBy("_hour")
    earlier_hours = hour_window.rowsBetween(Window.unboundedPreceding, -1)
    later_hours = (
        Window.partitionBy(key)
        .orderBy(desc("_hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = (
        col("first_state").eqNullSafe(lag("last_state").over(hour_window)).cast("int")
    )
    first_change = when(col("carried") == 1, col("second_start")).otherwise(
        col("first_start")
    )
    boundaries = hourly_summary.withColumn("carried", is_continuation).select(
        *bucket_cols,
        "carried",
        coalesce(
            F.sum(col("periods") - col("carried")).over(earlier_hours), lit(0)
        ).alias("versions_before"),
        F.min(first_change).over(later_hours).alias("next_change"),
    )
    return (
        periods.join(boundaries, bucket_cols)
        .filter(col("version_no") > col("carried"))
        .select(
            key,
            (col("versions_before") + col("version_no") - col("carried"))
            .cast("int")
            .alias("version_no"),
            "state",
            "valid_from",
            coalesce("valid_to", "next_change").alias("valid_to"),
        )
    )


def as_of_join(
    events: DataFrame,
    changes: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    hot_keys: HotKeys,
) -> DataFrame:
    """Add `value_col` to each event from its key's latest change at or before the event time, or null if there is none.

    `changes` has `key`, `time_col` and a non-null `value_col`, with one row per key and time; keys are never null.
    Events and changes are unioned and forward-filled instead of joined pairwise, so the work is linear in both.
    """
    if hot_keys is None:
        return _forward_fill(events, changes, [key], time_col, value_col)
    (hot_events, other_events), (hot_changes, other_changes) = split_by_hot_keys(
        events, key, hot_keys
    ), split_by_hot_keys(changes, key, hot_keys)
    hot_joined = as_of_join_by_hour(hot_events, hot_changes, [key], time_col, value_col)
    return _forward_fill(
        other_events, other_changes, [key], time_col, value_col
    ).unionByName(hot_joined)


def as_of_join_by_hour(
    events: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Run an as-of join in hourly buckets, for hot keys or no keys. Each bucket is seeded with the last prior value."""
    bucket_cols = [*keys, "_hour"]
    events = events.withColumn("_hour", to_epoch_hour(time_col))
    changes = changes.withColumn("_hour", to_epoch_hour(time_col))
    closing_values = (
        changes.unionByName(
            events.select(*bucket_cols).distinct(), allowMissingColumns=True
        )
        .groupBy(*bucket_cols)
        .agg(max_by(value_col, time_col).alias(value_col))
    )
    earlier_hours = (
        Window.partitionBy(*keys)
        .orderBy("_hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_values = closing_values.withColumn(
        value_col, last(value_col, ignorenulls=True).over(earlier_hours)
    )
    seeded_changes = changes.unionByName(opening_values, allowMissingColumns=True)
    return _forward_fill(events, seeded_changes, bucket_cols, time_col, value_col).drop(
        "_hour"
    )


def _forward_fill(
    events: DataFrame,
    changes: DataFrame,
    partition_cols: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    # Nulls sort first: a change with no timestamp seeds the partition, and changes precede events at the same time.
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(time_col, "_is_event")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        events.withColumn("_is_event", lit(True))
        .unionByName(changes, allowMissingColumns=True)
        .withColumn(value_col, last(value_col, ignorenulls=True).over(running_window))
        .filter("_is_event")
        .select(*events.columns, value_col)
    )
