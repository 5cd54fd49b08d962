"""Mart storage strategies, exposed as queries over a folder of landed tables. Each writes to a new scratch folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starcart.filesystem import FileSystem
from starcart.model import FACT_ORDER
from starcart.sinks.curated import CuratedFolder
from starcart.sinks.inventory import inspect_output
from starcart.sinks.layout import BucketedStar, bucket_count
from starcart.sinks.order_merge import merge_purchases
from starcart.sinks.output import OutputFolder
from starcart.sinks.tables import DatePartitionedTable
from starcart.sinks.warehouse import Warehouse
from starcart.sources.tables import read_facts, read_for_parsing, read_mart
from starcart.star.documents import validate_feed, current_versions
from starcart.workspace import checkpoint, make_scratch_path, unique_name

# Thanksgiving to Cyber Monday.
SALE_WEEKEND = (dt.date(2024, 11, 28), dt.date(2024, 12, 2))


def scan_fact_date_range(
    spark: SparkSession,
    data_dir: str,
    date_range: tuple[dt.date, dt.date] = SALE_WEEKEND,
) -> DataFrame:
    """Write the facts partitioned by date, then read only the partitions in `date_range`."""
    table = DatePartitionedTable(spark, make_scratch_path(spark, "curated"), FACT_ORDER)
    table.overwrite(read_facts(spark, data_dir))
    return table.read_range(*date_range)


def merge_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facts partitioned by date, then upsert the feed so each newer version replaces its order's lines."""
    curated = CuratedFolder(spark, make_scratch_path(spark, "curated"))
    curated.fact_order.overwrite(read_facts(spark, data_dir))
    merge_purchases(
        curated,
        checkpoint(
            current_versions(
                validate_feed(read_for_parsing(spark, data_dir, "order_feed"))
            )
        ),
    )
    return curated.fact_order.read()


def inspect_output_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart to an output folder and return row, file and byte counts per table and date."""
    output = OutputFolder(spark, make_scratch_path(spark, "output"))
    output.curated.write(read_mart(spark, data_dir))
    return inspect_output(output).tables


def layout_fact_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart with a bucket count based on the fact table size, and return each user's bucket placement."""
    tables = BucketedStar(
        spark, unique_name("bucketed"), make_scratch_path(spark, "bucketed")
    )
    _, fact_bytes = FileSystem(spark).usage(f"{data_dir}/mart_fact_order.parquet")
    tables.write(read_mart(spark, data_dir), bucket_count(fact_bytes))
    return tables.placement()


def warehouse_load_reconciled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the mart into a new warehouse database, and return counts and checksums per date."""
    return Warehouse(
        spark, unique_name("warehouse"), make_scratch_path(spark, "warehouse")
    ).load(read_mart(spark, data_dir))
