"""Streaming load of the star schema from incoming feed files, without a schedule or a high-water mark.

Each micro-batch is merged by order, and only the affected date partitions and dimension partitions are rewritten.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starcart.plans.batch import open_batch
from starcart.plans.inputs import OrderSource
from starcart.sinks.order_merge import merge_purchases
from starcart.sinks.output import OutputFolder
from starcart.sinks.takeover import adopt_existing_output
from starcart.sources.order_feed import FEED_ARRIVAL_COLUMNS, FEED_SCHEMA
from starcart.streaming.runner import read_json_stream, start_available_now
from starcart.workspace import run_concurrently


def load_feed_stream(
    spark: SparkSession,
    feed_dir: str,
    users: DataFrame,
    products: DataFrame,
    output_dir: str,
    files_per_batch: int | None = None,
) -> None:
    """Merge the new feed files into the output directory.

    Starting from an empty directory, the tables always match a full load of all data received, regardless of batch
    boundaries or arrival order. The job can also take over a directory populated by batch loads, which must then stop
    writing to it.
    """
    adopt_existing_output(OutputFolder(spark, output_dir))
    feed = read_json_stream(spark, feed_dir, FEED_SCHEMA, files_per_batch)
    handler = partial(apply_feed, users, products, output_dir)
    start_available_now(
        feed, handler, f"{output_dir}/_progress/star"
    ).awaitTermination()


def apply_feed(
    users: DataFrame,
    products: DataFrame,
    output_dir: str,
    feed: DataFrame,
    batch_no: int,
) -> None:
    """Apply one micro-batch. Idempotent, even when retried after a partial failure."""
    output = OutputFolder(feed.sparkSession, output_dir)
    batch_name = f"batch_{batch_no:08d}"
    output.raw.add(batch_name, feed, compression="gzip")
    with open_batch(OrderSource(feed)) as batch:
        run_concurrently(
            output.spark,
            lambda: output.rejects.add(batch_name, batch.rejects),
            lambda: merge_purchases(
                output.curated, batch.purchases, (users, products), FEED_ARRIVAL_COLUMNS
            ),
        )
