"""Queries that run the source readers against a directory of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starcart.functions.json_values import as_integer, as_money, as_struct, as_string
from starcart.functions.money import parse_money
from starcart.functions.times import parse_timestamp
from starcart.sources.array_parts import split_array_blocks
from starcart.sources.order_files import audit_files, list_documents
from starcart.sources.schema_drift import align_batches, field_history
from starcart.sources.tables import PRODUCT_FIELDS, USER_FIELDS, read_for_parsing
from starcart.workspace import make_scratch_path


def read_order_files(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return one row per document in each readable order file."""
    return list_documents(
        split_array_blocks(read_for_parsing(spark, data_dir, "order_files")), strict
    )


def audit_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which order files are unreadable, empty or duplicates."""
    return audit_files(read_for_parsing(spark, data_dir, "order_files"))


def profile_order_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types in the order feed, and when each was first and last seen."""
    return field_history(read_for_parsing(spark, data_dir, "order_feed"))


def align_order_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all monthly batches to one table and select the store, channel and shipping fields that only some have."""
    aligned = align_batches(
        read_for_parsing(spark, data_dir, "order_feed"),
        make_scratch_path(spark, "aligned"),
    )
    shipping = as_struct(aligned.field("shipping"), "method", "fee")
    return aligned.table.select(
        "doc_seq",
        as_string(aligned.field("order_id")).alias("order_id"),
        as_integer(aligned.field("store"), "BIGINT").alias("store"),
        as_string(aligned.field("channel")).alias("channel"),
        as_string(shipping["method"]).alias("shipping_method"),
        as_money(shipping["fee"]).alias("shipping_fee"),
    )


def _read_csv_exports(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "csv_files").filter(col("kind") == kind)
