"""Build the user and product dimensions for a batch of purchases and upsert them into the stored dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from starcart.functions.money import coalesce_zero, parse_money
from starcart.functions.text import has_text, text_or_default
from starcart.functions.times import parse_timestamp
from starcart.model import (
    DIM_PRODUCT,
    DIM_USER,
    UNKNOWN_CATEGORY,
    UNKNOWN_COUNTRY,
    UNKNOWN_EMAIL,
    UNKNOWN_PRODUCT,
)
from starcart.star.facts import explode_order_lines

# Rows with the same key are deduplicated by keeping the one that sorts highest on these columns.
USER_PRECEDENCE = ("created_at", "email", "country")
PRODUCT_PRECEDENCE = ("price", "name", "category")


def clean_users(users: DataFrame) -> DataFrame:
    """Fill missing text fields with placeholders and parse the sign-up timestamp, using null if it is invalid."""
    return users.withColumns(
        {
            "email": text_or_default(col("email"), UNKNOWN_EMAIL),
            "created_at": parse_timestamp(col("created_at")),
            "country": text_or_default(col("country"), UNKNOWN_COUNTRY),
        }
    )


def clean_products(products: DataFrame) -> DataFrame:
    """Fill missing text fields with placeholders and parse the price, defaulting to 0."""
    return products.withColumns(
        {
            "name": text_or_default(col("name"), UNKNOWN_PRODUCT),
            "category": text_or_default(col("category"), UNKNOWN_CATEGORY),
            "price": coalesce_zero(parse_money(col("price"))),
        }
    )


def build_user_rows(purchases: DataFrame, users: DataFrame) -> DataFrame:
    """Build dim_user rows for each user in `purchases`: one per matching source row, or a placeholder if none."""
    buyers = purchases.groupBy("user_id").agg(
        F.min("created_at").alias("first_order_date")
    )
    joined_df = users.filter(has_text(col("user_id"))).join(buyers, "user_id", "right")
    return clean_users(joined_df).select(*DIM_USER.columns)


def build_product_rows(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Build dim_product rows for each SKU in `purchases`: one per matching source row, or a placeholder if none."""
    purchased_skus = explode_order_lines(purchases).select("sku").distinct()
    joined_df = products.filter(has_text(col("sku"))).join(
        purchased_skus, "sku", "right"
    )
    return clean_products(joined_df).select(*DIM_PRODUCT.columns)


def merge_users(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert one row per user (SCD Type 1), taking the batch's attributes and the earliest `first_order_date`.

    `action` is 'inserted', 'updated' (in both inputs) or 'kept' (not in the batch).
    """
    first_order = F.min("first_order_date").alias("first_order_date")
    merged_df = _combine_by_key(stored, batch, "user_id", USER_PRECEDENCE, first_order)
    return merged_df.select(
        *DIM_USER.columns, _merge_action(on_both_sides=lit("updated"))
    )


def merge_products(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert one row per SKU (SCD Type 1), overwriting stored attributes with the batch's.

    `action` is 'inserted', 'updated', 'unchanged' or 'kept' (not in the batch).
    """
    matched_action = when(col("old").eqNullSafe(col("new")), "unchanged").otherwise(
        "updated"
    )
    merged_df = _combine_by_key(stored, batch, "sku", PRODUCT_PRECEDENCE)
    return merged_df.select(
        *DIM_PRODUCT.columns, _merge_action(on_both_sides=matched_action)
    )


def _combine_by_key(
    stored: DataFrame,
    batch: DataFrame,
    key: str,
    attributes: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return each key's `old` (stored) and `new` (batch) structs, plus its attributes as columns, preferring `new`.

    Aggregating over the union deduplicates keys and matches the two inputs in a single shuffle.
    """
    values = struct(*attributes)
    union_df = stored.withColumn("old", values).unionByName(
        batch.withColumn("new", values), allowMissingColumns=True
    )
    grouped_df = union_df.groupBy(key).agg(
        F.max("old").alias("old"), F.max("new").alias("new"), *extra_aggs
    )
    return grouped_df.withColumn("winner", coalesce("new", "old")).select(
        "*", "winner.*"
    )


def _merge_action(on_both_sides: Column) -> Column:
    unmatched_action = when(col("old").isNull(), "inserted").when(
        col("new").isNull(), "kept"
    )
    return unmatched_action.otherwise(on_both_sides).alias("action")
