"""Incremental updates to an SCD Type 2 dimension from extracts that may arrive out of order.

A late extract can split a validity period, move its start or remove a version, and the resulting history depends on
observations that were no-ops when they arrived. All observations are therefore logged. Each micro-batch rebuilds only
the affected keys. The log and the history are both partitioned by key, so only the partitions containing those keys
are read and rewritten.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starcart.model import TableSpec
from starcart.operators.skew import find_hot_keys, lookup_join
from starcart.sinks.tables import KeyedTable
from starcart.star.history import Scd2Dimension
from starcart.streaming.runner import read_json_stream, start_available_now
from starcart.workspace import checkpoint


def maintain_history(
    spark: SparkSession,
    history: Scd2Dimension,
    extracts_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
) -> KeyedTable:
    """Merge the new extract files into the history table under `output_dir`, and return that table."""
    extracts = read_json_stream(
        spark, extracts_dir, history.extract_schema, files_per_batch
    )
    checkpoint_dir = f"{output_dir}/_progress/{history.spec.name}"
    start_available_now(
        extracts, partial(apply_extracts, history, output_dir), checkpoint_dir
    ).awaitTermination()
    return KeyedTable(spark, output_dir, history.spec)


def apply_extracts(
    history: Scd2Dimension, output_dir: str, extracts: DataFrame, batch_no: int
) -> None:
    """Apply one micro-batch. Idempotent, because logged observations are deduplicated."""
    spark, key = extracts.sparkSession, history.key
    new_observations = checkpoint(history.observations(extracts))
    if new_observations.isEmpty():
        return
    primary_key = (key, "valid_from")
    log_spec = TableSpec(
        f"{history.dimension.name}_observed",
        dict(new_observations.dtypes),
        primary_key,
        key,
        sort_key=primary_key,
    )
    observation_log = KeyedTable(spark, output_dir, log_spec)
    affected_keys = new_observations.select(key).distinct()
    observation_log.append(new_observations, history.settle_ties)

    # Include the start of each stored version: for a history built by a batch job, these are the only observations.
    table = KeyedTable(spark, output_dir, history.spec)
    observations = checkpoint(
        history.settle_ties(
            observation_log.read_keys(affected_keys).union(
                history.starts(table.read_keys(affected_keys))
            )
        )
    )
    rebuilt = history.versions(observations, find_hot_keys(observations, key))
    table.update_keys(
        affected_keys,
        lambda existing: lookup_join(
            existing, affected_keys, key, "left_anti"
        ).unionByName(rebuilt),
    )
