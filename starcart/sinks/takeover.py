"""Migration of an output folder written by a legacy single-node job.

The legacy job stores each dimension as a single file, NAME.parquet, alongside date-partitioned facts. Its extra
fact_order.parquet contains only the last batch and is never read. The single files are left in place.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, timestamp_micros

from starcart.filesystem import FileSystem
from starcart.model import TableSpec
from starcart.sinks.output import OutputFolder
from starcart.sinks.tables import DatePartitionedTable
from starcart.workspace import run_concurrently, session_settings

log = logging.getLogger(__name__)

# DataFrame libraries write timestamps with nanosecond precision, or as timezone-naive values that represent UTC.
_TIMESTAMP_COMPAT_SETTINGS = {
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    "spark.sql.session.timeZone": "UTC",
}


class IncompleteMartError(RuntimeError):
    """Raised when an output folder has facts and saved state but is missing a dimension."""


def adopt_existing_output(output: OutputFolder) -> None:
    """Migrate legacy tables so incremental runs see all users and products. Fails before writing if it cannot."""
    curated = output.curated
    fs = FileSystem(output.spark)
    missing_tables = [
        table for table in (curated.dim_user, curated.dim_product) if not table.exists()
    ]
    legacy_tables = [
        table for table in missing_tables if fs.exists(f"{table.path}.parquet")
    ]
    unrecoverable = [
        table.spec.name for table in missing_tables if table not in legacy_tables
    ]
    if unrecoverable and curated.fact_order.dates() and fs.exists(output.state.path):
        raise IncompleteMartError(
            f"{curated.path} has facts but no {' or '.join(unrecoverable)}; run a full load."
        )
    if not legacy_tables:
        return

    with session_settings(output.spark, _TIMESTAMP_COMPAT_SETTINGS):
        _conform_facts(curated.fact_order)
        for table in legacy_tables:
            log.info("Taking over %s.parquet.", table.path)
            curated.upsert(
                table.spec,
                _cast_to_schema(
                    output.spark.read.parquet(f"{table.path}.parquet"), table.spec
                ),
            )


def _conform_facts(table: DatePartitionedTable) -> None:
    """Rewrite partitions that do not match the declared schema. Inferred types may differ between partitions."""

    def read_parquet(*paths: str) -> DataFrame:
        return table.spark.read.parquet(*paths)

    table.recover()
    expected_dtypes = set(table.read().dtypes)
    paths_by_schema = defaultdict(list)
    paths = [table.folder(day) for day in table.dates()]
    for path, df in zip(
        paths,
        run_concurrently(table.spark, *[partial(read_parquet, path) for path in paths]),
    ):
        if not expected_dtypes.issuperset(df.dtypes):
            paths_by_schema[tuple(df.dtypes)].append(path)
    if paths_by_schema:
        table.overwrite(
            reduce(
                DataFrame.union,
                [
                    _cast_to_schema(read_parquet(*group), table.spec)
                    for group in paths_by_schema.values()
                ],
            )
        )


def _cast_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    nanosecond_cols = [
        name
        for name, dtype in df.dtypes
        if (dtype, spec.types.get(name)) == ("bigint", "TIMESTAMP")
    ]
    converted_df = df.withColumns(
        {name: timestamp_micros(expr(f"{name} div 1000")) for name in nanosecond_cols}
    )
    return converted_df.select(
        *[col(name).cast(sql_type) for name, sql_type in spec.types.items()]
    )
