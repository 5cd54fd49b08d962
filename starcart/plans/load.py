"""The batch load: read order documents, users and products, then write the raw copy, star schema and run state.

Every write is either an overwrite or an idempotent merge, and the state is saved last. Rerunning the load, whether
after success or a failure at any point, therefore produces the same tables as a single uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starcart.model import DIM_PRODUCT, DIM_USER, FACT_ORDER, TableSpec
from starcart.plans.batch import Batch, open_batch
from starcart.plans.inputs import Inputs, read_inputs
from starcart.plans.monitoring import RunMonitor, RunRecord, WriteResult
from starcart.plans.settings import LoadSettings
from starcart.sinks.curated import CuratedFolder
from starcart.sinks.order_merge import merge_purchases
from starcart.sinks.output import OutputFolder
from starcart.sinks.snapshots import SnapshotFolder
from starcart.sinks.state import RunState
from starcart.sinks.takeover import adopt_existing_output
from starcart.star.dimensions import build_product_rows, build_user_rows
from starcart.star.facts import fact_rows
from starcart.workspace import run_concurrently


def run_load(
    spark: SparkSession,
    settings: LoadSettings,
    budgets: Mapping[str, float] | None = None,
    on_phase: Callable[[str], None] | None = None,
) -> RunRecord:
    """Load the input folder into the output folder. See `RunMonitor` for `budgets` and `on_phase`."""
    output = OutputFolder(spark, settings.output_dir)
    monitor = RunMonitor(output, budgets, on_phase)
    with monitor.recording_failure():
        with monitor.phase("extract"):
            inputs = read_inputs(spark, settings)
            if settings.upserts:
                adopt_existing_output(output)
        return _load(inputs, output, settings, monitor)


def load_inputs(inputs: Inputs, output: OutputFolder) -> RunRecord:
    """Run a full load from sources that are already DataFrames."""
    monitor = RunMonitor(output)
    with monitor.recording_failure():
        return _load(inputs, output, LoadSettings("", output.path), monitor)


def _load(
    inputs: Inputs, output: OutputFolder, settings: LoadSettings, monitor: RunMonitor
) -> RunRecord:
    since = settings.start_date(output.state)
    curated = output.curated
    if not inputs.delivery.is_raw_copy:
        monitor.write(
            "raw_copy",
            partial(_save_snapshot, output.raw, monitor.name, inputs.delivery.received),
        )

    with ExitStack() as stack:
        with monitor.phase("transform"):
            batch = stack.enter_context(
                open_batch(inputs.delivery, since, settings.strict)
            )
        counts = batch.counts
        reject_count = sum(batch.counts.rejected.values())
        writers = {
            "rejects": partial(
                _save_snapshot,
                output.rejects,
                monitor.name,
                batch.rejects,
                reject_count,
            )
        }
        if settings.merge:
            writers["merge"] = partial(_merge_facts, curated, batch, inputs)
        else:
            users = build_user_rows(batch.purchases, inputs.users)
            products = build_product_rows(batch.purchases, inputs.products)
            save_dimension = partial(_save_dimension, curated, upsert=settings.upserts)
            # Every order produces a user row, but only valid line items produce product and fact rows.
            writers[DIM_USER.name] = partial(
                save_dimension, DIM_USER, users, is_empty=not counts.purchases
            )
            writers[DIM_PRODUCT.name] = partial(
                save_dimension, DIM_PRODUCT, products, is_empty=not counts.lines
            )
            writers[FACT_ORDER.name] = partial(
                _overwrite_fact_partitions, curated, batch
            )
        run_concurrently(
            output.spark,
            *[
                partial(monitor.write, phase, writer)
                for phase, writer in writers.items()
            ],
        )

    with monitor.phase("state"):
        if counts.dates:
            output.state.advance(
                RunState(
                    counts.dates[-1], monitor.started.isoformat(timespec="seconds")
                )
            )
    return monitor.finish(since, counts)


def _save_snapshot(
    snapshots: SnapshotFolder, name: str, rows: DataFrame, row_count: int | None = None
) -> WriteResult:
    snapshots.add(name, rows)
    return WriteResult([snapshots.folder(name)], row_count)


def _save_dimension(
    curated: CuratedFolder,
    spec: TableSpec,
    rows: DataFrame,
    is_empty: bool,
    upsert: bool,
) -> WriteResult:
    curated.store(spec, rows, is_empty=is_empty, upsert=upsert)
    table = curated.tables[spec.name]
    return (
        WriteResult([], 0)
        if is_empty
        else WriteResult([table.path], table.read().count())
    )


def _overwrite_fact_partitions(curated: CuratedFolder, batch: Batch) -> WriteResult:
    curated.store(
        FACT_ORDER, fact_rows(batch.purchases), is_empty=not batch.counts.lines
    )
    return WriteResult(
        [curated.fact_order.folder(day) for day in batch.counts.dates],
        batch.counts.lines,
    )


def _merge_facts(curated: CuratedFolder, batch: Batch, inputs: Inputs) -> WriteResult:
    table = curated.fact_order
    dates = merge_purchases(curated, batch.purchases, (inputs.users, inputs.products))
    return WriteResult(
        [table.folder(day) for day in dates], table.read_dates(dates).count()
    )
