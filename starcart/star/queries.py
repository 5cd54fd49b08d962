"""Queries for each step from order documents to the star schema, run against a directory of landed tables.

Queries that write a table use a new scratch directory and return the table as read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from starcart.model import DIM_PRODUCT, DIM_USER, TableSpec
from starcart.sinks.curated import CuratedFolder
from starcart.sinks.tables import DatePartitionedTable, UnpartitionedTable
from starcart.sources.tables import read_facts, read_for_parsing, read_table
from starcart.star.dimensions import build_product_rows, build_user_rows
from starcart.star.documents import (
    validate_feed,
    current_versions,
    is_valid_order,
    extract_order_times,
)
from starcart.star.facts import fact_rows, deduplicate_facts, explode_order_lines
from starcart.star.history import (
    LINKED_FACTS,
    PRODUCT_HISTORY,
    USER_HISTORY,
    link_facts,
)
from starcart.workspace import cached, make_scratch_path, run_concurrently

HISTORY_CUTOVER = dt.datetime(2025, 3, 1, tzinfo=dt.UTC)


def parse_order_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's created_at string with its parsed UTC timestamp and calendar columns."""
    return extract_order_times(read_for_parsing(spark, data_dir, "order_feed"))


def validate_order_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's first matching reject reason, or null if it is valid."""
    return _read_validated_feed(spark, data_dir).select(
        "doc_seq", "order_id", "reject_reason"
    )


def normalize_order_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid document, typed and normalized, including all versions and duplicates."""
    return (
        _read_validated_feed(spark, data_dir)
        .filter(is_valid_order())
        .select("doc_seq", *_header_columns())
    )


def dedup_latest_order_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid document for each order."""
    headers = current_versions(
        _read_validated_feed(spark, data_dir), columns=_header_columns()
    )
    return headers.select("order_id", *headers.drop("order_id").columns)


def explode_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line items of each order's latest version, with defaults and line totals."""
    return explode_order_lines(_read_latest_orders(spark, data_dir)).select(
        "order_id",
        "item_no",
        "user_id",
        "created_at",
        "sku",
        "qty",
        "price",
        "price_missing",
        "line_total",
    )


def build_fact_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact rows for the entire feed without writing them."""
    return fact_rows(_read_latest_orders(spark, data_dir))


def build_dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the user dimension for every user who placed an order."""
    return _write_and_read_back(DIM_USER, _build_users(spark, data_dir))


def build_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product dimension for every sku ordered."""
    return _write_and_read_back(DIM_PRODUCT, _build_products(spark, data_dir))


def upsert_dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's users into a working copy of the mart's dimension, reporting the action per row."""
    return _upsert_working_copy(
        DIM_USER,
        read_table(spark, data_dir, "mart_dim_user"),
        _build_users(spark, data_dir),
    )


def upsert_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's products into a working copy of the mart's dimension, reporting the action per row."""
    return _upsert_working_copy(
        DIM_PRODUCT,
        read_table(spark, data_dir, "mart_dim_product"),
        _build_products(spark, data_dir),
    )


def scd2_dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of user emails and countries, built from all extracts."""
    table = UnpartitionedTable(
        spark, make_scratch_path(spark, "history"), USER_HISTORY.spec
    )
    table.overwrite(USER_HISTORY.build(read_table(spark, data_dir, "user_extracts")))
    return table.read()


def scd2_dim_product(
    spark: SparkSession, data_dir: str, cutover: dt.datetime = HISTORY_CUTOVER
) -> DataFrame:
    """Write the SCD Type 2 product history from extracts before `cutover`, then merge in the later extracts."""
    extracts = read_table(spark, data_dir, "product_extracts")
    is_incremental = col("extracted_at") >= cutover
    table = UnpartitionedTable(
        spark, make_scratch_path(spark, "history"), PRODUCT_HISTORY.spec
    )
    table.overwrite(PRODUCT_HISTORY.build(extracts.filter(~is_incremental)))
    table.update(
        lambda existing: PRODUCT_HISTORY.merge(
            existing, extracts.filter(is_incremental)
        )
    )
    return table.read()


def link_facts_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 star schema and return each line with its country and category as of the order time."""
    scratch_dir = make_scratch_path(spark, "history")
    users = UnpartitionedTable(spark, scratch_dir, USER_HISTORY.spec)
    products = UnpartitionedTable(spark, scratch_dir, PRODUCT_HISTORY.spec)
    run_concurrently(
        spark,
        lambda: users.overwrite(
            USER_HISTORY.build(read_table(spark, data_dir, "user_extracts"))
        ),
        lambda: products.overwrite(
            PRODUCT_HISTORY.build(read_table(spark, data_dir, "product_extracts"))
        ),
    )
    facts = DatePartitionedTable(spark, scratch_dir, LINKED_FACTS)
    facts.overwrite(
        link_facts(read_facts(spark, data_dir), users.read(), products.read())
    )

    countries = users.read().selectExpr(
        "user_id", "version_no AS user_version_no", "country"
    )
    categories = products.read().selectExpr(
        "sku", "version_no AS product_version_no", "category"
    )
    with_countries = facts.read().join(
        countries, ["user_id", "user_version_no"], "left"
    )
    return with_countries.join(
        categories, ["sku", "product_version_no"], "left"
    ).select(
        "order_id",
        "user_id",
        "sku",
        "created_at",
        "line_total",
        *countries.columns[1:],
        *categories.columns[1:],
    )


def enforce_fact_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored facts to one row per order and sku."""
    return deduplicate_facts(read_facts(spark, data_dir))


def _read_validated_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_feed(read_for_parsing(spark, data_dir, "order_feed"))


def _read_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_versions(_read_validated_feed(spark, data_dir))


def _header_columns() -> list[Column | str]:
    item_count = array_size("items").alias("item_count")
    return [
        "order_id",
        "user_id",
        "amount",
        "currency",
        "created_at",
        item_count,
        "promo_code",
    ]


def _build_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_user_rows(
        _read_latest_orders(spark, data_dir),
        read_table(spark, data_dir, "user_accounts"),
    )


def _build_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_product_rows(
        _read_latest_orders(spark, data_dir),
        read_table(spark, data_dir, "product_catalog"),
    )


def _write_and_read_back(spec: TableSpec, df: DataFrame) -> DataFrame:
    curated = CuratedFolder(
        df.sparkSession, make_scratch_path(df.sparkSession, "curated")
    )
    with cached(df):
        curated.store(spec, df, is_empty=df.isEmpty())
    return curated.tables[spec.name].read()


def _upsert_working_copy(
    spec: TableSpec, existing: DataFrame, updates: DataFrame
) -> DataFrame:
    curated = CuratedFolder(
        existing.sparkSession, make_scratch_path(existing.sparkSession, "curated")
    )
    curated.tables[spec.name].overwrite(existing)
    return curated.upsert(spec, updates)
