"""Readers for a load's input folder, which has the following layout.

order_feed/       feed rows as JSON Lines, or
order_files/      files that each contain one JSON array, or
*orders.json      JSON array files directly in the input folder
users.csv         a single file or a folder of part files
products.csv      a single file or a folder of part files
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, to_json, when

from starcart.filesystem import FileSystem
from starcart.plans.settings import LoadSettings
from starcart.sources.array_parts import read_array_blocks
from starcart.sources.database import read_source
from starcart.sources.order_feed import FEED_ARRIVAL_COLUMNS, read_feed_files
from starcart.sources.order_files import FILE_ARRIVAL_COLUMNS, parse_file_documents
from starcart.sources.raw_copies import read_raw_copies
from starcart.sources.tables import PRODUCT_FIELDS, USER_FIELDS
from starcart.star.documents import (
    ORDER_COLUMNS,
    validate_documents,
    validate_feed,
    is_rejected,
)
from starcart.workspace import run_concurrently

UNREADABLE_FILE = "unreadable_file"


@dataclass(frozen=True)
class OrderSource:
    """Raw order data as received: either feed rows or blocks of order files."""

    received: DataFrame
    is_raw_copy: bool = False

    @property
    def is_feed(self) -> bool:
        return "payload" in self.received.columns

    @property
    def arrival(self) -> tuple[str, ...]:
        """The columns that identify a document's position in the source and define arrival order."""
        return FEED_ARRIVAL_COLUMNS if self.is_feed else FILE_ARRIVAL_COLUMNS

    def checked(self, since: dt.date | None = None) -> DataFrame:
        """Return every document with its validation result. Only rejected documents keep their `payload`.

        An unreadable file counts as one rejected document, so files are parsed once and every failure is recorded.
        """

        def select_result_columns(
            validated: DataFrame, payload: Column, *extra_cols: str
        ) -> DataFrame:
            reject_payload = when(is_rejected(), payload).alias("payload")
            return validated.select(
                *self.arrival,
                *extra_cols,
                *ORDER_COLUMNS,
                "reject_reason",
                reject_payload,
            )

        def validate_file_documents(documents: DataFrame) -> DataFrame:
            reason = when(col("doc_no").isNull(), UNREADABLE_FILE).otherwise(
                col("reject_reason")
            )
            validated = validate_documents(documents, since).withColumn(
                "reject_reason", reason
            )
            return select_result_columns(
                validated, coalesce("unreadable_content", to_json("document"))
            )

        if self.is_feed:
            return select_result_columns(
                validate_feed(self.received, since), col("payload"), "fetched_at"
            )
        return parse_file_documents(self.received, validate_file_documents)


@dataclass(frozen=True)
class Inputs:
    """The order, user and product sources of a load."""

    delivery: OrderSource
    users: DataFrame
    products: DataFrame


def read_inputs(spark: SparkSession, settings: LoadSettings) -> Inputs:
    """Read all sources concurrently, raising an error if any is missing."""
    readers = [
        partial(read, spark, settings)
        for read in (read_delivery, read_users, read_products)
    ]
    return Inputs(*run_concurrently(spark, *readers))


def read_delivery(spark: SparkSession, settings: LoadSettings) -> OrderSource:
    """Read orders from raw copies if configured, otherwise from the first supported layout in the input folder."""
    if settings.raw_copies:
        return OrderSource(
            read_raw_copies(spark, settings.raw_copies), is_raw_copy=True
        )
    fs = FileSystem(spark)
    input_dir = settings.input_dir
    if fs.exists(f"{input_dir}/order_feed"):
        return OrderSource(read_feed_files(spark, f"{input_dir}/order_feed"))
    for pattern in ("order_files", "*orders.json"):
        if names := fs.names(input_dir, pattern):
            return OrderSource(
                read_array_blocks(spark, [f"{input_dir}/{name}" for name in names])
            )
    raise FileNotFoundError(
        f"{input_dir} has no order_feed, order_files or orders.json."
    )


def read_users(spark: SparkSession, settings: LoadSettings) -> DataFrame:
    """Read users from CSV, falling back to the database if the file is missing."""
    return _read_dimension_source(spark, settings, "users", USER_FIELDS)


def read_products(spark: SparkSession, settings: LoadSettings) -> DataFrame:
    """Read products from CSV, falling back to the database if the file is missing."""
    return _read_dimension_source(spark, settings, "products", PRODUCT_FIELDS)


def _read_dimension_source(
    spark: SparkSession, settings: LoadSettings, table: str, fields: tuple[str, ...]
) -> DataFrame:
    path = f"{settings.input_dir}/{table}.csv"
    has_file = FileSystem(spark).exists(path)
    if not has_file and settings.database is None:
        raise FileNotFoundError(f"{path} is missing, and no database is given.")
    return read_source(
        spark, table, fields, path if has_file else None, settings.database
    )
