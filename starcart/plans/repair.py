"""Repair drift left by incremental loads: missed late-arriving documents and superseded order versions."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, when

from starcart.functions.money import money_sum, coalesce_zero
from starcart.functions.times import utc_date
from starcart.model import DIM_PRODUCT, DIM_USER, FACT_ORDER
from starcart.plans.batch import open_batch
from starcart.plans.inputs import Inputs
from starcart.sinks.output import OutputFolder
from starcart.sinks.state import RunState
from starcart.sinks.takeover import adopt_existing_output
from starcart.star.dimensions import build_product_rows, build_user_rows
from starcart.star.facts import fact_rows
from starcart.workspace import checkpoint, run_concurrently

log = logging.getLogger(__name__)


def repair_dates(inputs: Inputs, output: OutputFolder) -> DataFrame:
    """Reconcile the stored facts with the full source and overwrite only the date partitions that differ.

    Returns the pre-repair result of `diff_facts_by_date`, plus each date's `rows_after` and `revenue_after`.
    """
    adopt_existing_output(output)
    curated = output.curated
    with open_batch(inputs.delivery) as batch:
        diff = checkpoint(
            diff_facts_by_date(curated.fact_order.read(), fact_rows(batch.purchases))
        )
        stale_dates = [
            row.order_date for row in diff.filter(col("action") != "kept").collect()
        ]
        log.info("Repairing %d date(s).", len(stale_dates))
        if stale_dates:
            purchases_to_reload = batch.purchases.filter(
                utc_date("created_at")
                .cast("string")
                .isin([day.isoformat() for day in stale_dates])
            )
            # Upsert dimensions first, because a retry after a failure skips dates whose facts are already correct.
            run_concurrently(
                output.spark,
                lambda: curated.upsert(
                    DIM_USER, build_user_rows(purchases_to_reload, inputs.users)
                ),
                lambda: curated.upsert(
                    DIM_PRODUCT,
                    build_product_rows(purchases_to_reload, inputs.products),
                ),
            )
            curated.fact_order.overwrite(fact_rows(purchases_to_reload), stale_dates)
    if batch.counts.dates:
        output.state.advance(
            RunState(
                batch.counts.dates[-1],
                dt.datetime.now(dt.UTC).isoformat(timespec="seconds"),
            )
        )

    aggregates = {"rows_after": count("*"), "revenue_after": money_sum("line_total")}
    totals_after = (
        curated.fact_order.read()
        .groupBy("order_date")
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
    )
    return diff.join(totals_after, "order_date", "left").withColumns(
        {name: coalesce_zero(name) for name in aggregates}
    )


def diff_facts_by_date(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Count stored, expected, missing and surplus rows per date, including duplicates, and add the repair `action`."""
    combined = stored.withColumn("is_stored", lit(True)).unionByName(
        expected.withColumn("is_stored", lit(False))
    )
    row_counts = combined.groupBy(*FACT_ORDER.columns).agg(
        count_if("is_stored").alias("stored"),
        count_if(~col("is_stored")).alias("expected"),
    )
    count_diff = col("stored") - col("expected")
    action = (
        when(col("missing_rows") + col("surplus_rows") == 0, "kept")
        .when(col("stored_rows") == 0, "added")
        .when(col("expected_rows") == 0, "removed")
        .otherwise("replaced")
    )
    return (
        row_counts.groupBy("order_date")
        .agg(
            F.sum("stored").alias("stored_rows"),
            F.sum("expected").alias("expected_rows"),
            F.sum(greatest(-count_diff, lit(0))).alias("missing_rows"),
            F.sum(greatest(count_diff, lit(0))).alias("surplus_rows"),
        )
        .withColumn("action", action)
    )
