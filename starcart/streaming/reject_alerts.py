"""Reject rate monitoring over sliding windows, updated as feed files arrive."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, window

from starcart.operators.dedup import deduplicate_by_rank
from starcart.quality.feed import MAX_REJECT_RATE, is_above_reject_limit, reject_rate
from starcart.sources.order_feed import FEED_SCHEMA
from starcart.star.documents import validate_feed, is_rejected
from starcart.streaming.runner import BatchLog, read_json_stream, start_available_now
from starcart.workspace import session_settings

log = logging.getLogger(__name__)

WINDOW_DURATION = "6 hours"
SLIDE_DURATION = "1 hour"

# Counts are aggregated map-side, so only a few rows per window reach the state store regardless of volume.
_STATE_PARTITIONS = 4

_WINDOW_SCHEMA = "period_start TIMESTAMP, period_end TIMESTAMP, documents BIGINT, rejected BIGINT, reject_rate DOUBLE, alert BOOLEAN"


def watch_reject_rate(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
) -> None:
    """Count documents and rejects in new feed files and write the metrics for each updated window.

    There is no watermark, so late data is still counted. State grows by two counters per hour of history.
    """
    window_metrics = (
        validate_feed(read_json_stream(spark, feed_dir, FEED_SCHEMA, files_per_batch))
        .groupBy(window("fetched_at", WINDOW_DURATION, SLIDE_DURATION))
        .agg(count("*").alias("documents"), count_if(is_rejected()).alias("rejected"))
        .select(
            col("window.start").alias("period_start"),
            col("window.end").alias("period_end"),
            "documents",
            "rejected",
            reject_rate().alias("reject_rate"),
            is_above_reject_limit().alias("alert"),
        )
    )

    def write_batch(updated_windows: DataFrame, batch_no: int) -> None:
        written = _get_reject_rate_log(updated_windows.sparkSession, output_dir).write(
            batch_no, updated_windows
        )
        if alert_count := written.filter("alert").count():
            log.warning(
                "Batch %d: %d period(s) have over %.0f%% rejects.",
                batch_no,
                alert_count,
                100 * MAX_REJECT_RATE,
            )

    with session_settings(spark, {"spark.sql.shuffle.partitions": _STATE_PARTITIONS}):
        query = start_available_now(
            window_metrics,
            write_batch,
            f"{output_dir}/_progress/reject_rates",
            mode="update",
        )
    query.awaitTermination()


def read_reject_rates(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the latest metrics written for each window."""
    return deduplicate_by_rank(
        _get_reject_rate_log(spark, output_dir).read(),
        ["period_start"],
        -col("batch_no"),
    ).drop("batch_no")


def _get_reject_rate_log(spark: SparkSession, output_dir: str) -> BatchLog:
    return BatchLog(spark, f"{output_dir}/reject_rates", _WINDOW_SCHEMA)
