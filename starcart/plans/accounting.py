"""What became of a load's input: the rejects that matter, and what each file contributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, nullif, when

from starcart.functions.money import money_sum, coalesce_zero
from starcart.operators.skew import aggregate_for_skew_join
from starcart.plans.inputs import OrderSource
from starcart.sinks.output import OutputFolder
from starcart.sources.order_feed import FEED_SCHEMA
from starcart.sources.raw_copies import compute_content_digests
from starcart.star.documents import current_versions
from starcart.star.facts import explode_order_lines
from starcart.workspace import checkpoint

_REJECTS_SCHEMA = f"{FEED_SCHEMA}, file_id STRING, doc_no INT, reject_reason STRING, order_id STRING, created_at TIMESTAMP"


def classify_rejects(output: OutputFolder) -> DataFrame:
    """Every stored reject, with the time of its order's stored version and the `outcome` for the mart.

    - unidentified: it names no order.
    - missing: the mart has no line of its order.
    - undated: its own time is unreadable, so it may or may not be newer than what is stored.
    - outdated: it is newer than the stored version.
    - covered: the stored version is at least as new.
    """
    rejects = output.rejects.read(_REJECTS_SCHEMA).withColumn(
        "order_id", nullif("order_id", lit(""))
    )
    stored = aggregate_for_skew_join(
        output.curated.fact_order.read(),
        "order_id",
        stored_created_at=F.max("created_at"),
    )
    outcome = (
        when(isnull("order_id"), "unidentified")
        .when(isnull("stored_created_at"), "missing")
        .when(isnull("created_at"), "undated")
        .when(col("created_at") > col("stored_created_at"), "outdated")
        .otherwise("covered")
    )
    matched = rejects.join(stored, "order_id", "left")
    return matched.select(
        *rejects.columns[:-1], "stored_created_at", outcome.alias("outcome")
    )


def summarize_order_files(delivery: OrderSource) -> DataFrame:
    """Per order file: its digest, its documents, and how many were rejected, were kept, and gave what facts.

    `documents` and `rejected` are null for an unreadable file.
    """
    checked = delivery.checked()
    kept = checkpoint(current_versions(checked, delivery.arrival))
    events = (
        compute_content_digests(delivery.received)
        .unionByName(
            checked.select("file_id", "doc_no", "reject_reason"),
            allowMissingColumns=True,
        )
        .unionByName(kept.select("file_id", "order_id"), allowMissingColumns=True)
        .unionByName(
            explode_order_lines(kept).select("file_id", "sku", "line_total"),
            allowMissingColumns=True,
        )
    )
    is_readable = count("doc_no") >= count("reject_reason")
    return events.groupBy("file_id").agg(
        F.max("content_sha256").alias("content_sha256"),
        when(is_readable, count("doc_no")).alias("documents"),
        when(is_readable, count("reject_reason")).alias("rejected"),
        count("order_id").alias("kept"),
        count("sku").alias("fact_rows"),
        coalesce_zero(money_sum("line_total")).alias("revenue"),
    )
