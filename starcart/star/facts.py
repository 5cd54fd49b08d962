"""The fact table: one row per order item."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, posexplode

from starcart.functions.money import money_sum, coalesce_zero
from starcart.functions.text import has_text
from starcart.functions.times import order_calendar_columns
from starcart.model import FACT_ORDER, MONEY
from starcart.operators.skew import find_hot_keys, with_group_aggregates


def items_with_sku() -> Column:
    """The items of an order that become fact rows: those that name a sku."""
    return F.filter("items", lambda item: has_text(item["sku"]))


def explode_order_lines(purchases: DataFrame) -> DataFrame:
    """One row per item with a sku, carrying its order's columns. `item_no` is the item's place in the document."""
    price = coalesce_zero("item.price")
    return (
        purchases.select("*", posexplode("items").alias("index", "item"))
        .filter(has_text(col("item.sku")))
        .withColumns(
            {
                "item_no": col("index") + 1,
                "sku": col("item.sku"),
                "qty": col("item.qty"),
                "price": price,
                "price_missing": col("item.price").isNull(),
                "line_total": (col("item.qty") * price).try_cast(MONEY),
            }
        )
        .drop("items", "index", "item")
    )


def fact_rows(purchases: DataFrame) -> DataFrame:
    """The rows that `purchases` add to fact_order. A sku that an order lists twice stays two rows."""
    return explode_order_lines(
        purchases.withColumns(order_calendar_columns("created_at"))
    ).select(*FACT_ORDER.columns)


def get_latest_version_lines(facts: DataFrame, *columns: str) -> DataFrame:
    """`order_id`, `created_at` and `columns` of the lines at each order's latest created_at.

    Loads replace whole dates, so an order that was amended on a later day is stored in both versions.
    """
    lines = facts.select("order_id", "created_at", *columns)
    marked = with_group_aggregates(
        lines,
        "order_id",
        {"_latest": F.max("created_at")},
        find_hot_keys(facts, "order_id"),
    )
    return marked.filter(col("created_at") == col("_latest")).drop("_latest")


def deduplicate_facts(facts: DataFrame) -> DataFrame:
    """Reduce stored lines to the declared key: older versions go, and lines of one order and sku are added up."""
    return (
        get_latest_version_lines(facts, "sku", "qty", "line_total")
        .groupBy(*FACT_ORDER.primary_key, "created_at")
        .agg(
            F.sum("qty").alias("qty"),
            money_sum("line_total").alias("line_total"),
            count("*").alias("merged_lines"),
        )
    )
