"""Product sales and pricing reports. Lines are pre-aggregated by SKU so that best sellers do not skew joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_first,
    when,
)

from starcart.functions.money import money_sum, coalesce_zero, safe_divide
from starcart.functions.text import format_money, format_product_label
from starcart.model import DEFAULT_CURRENCY
from starcart.operators.ranking import with_row_number, get_top_n
from starcart.operators.skew import find_hot_keys, lookup_join
from starcart.operators.timeline import as_of_join
from starcart.star.history import PRODUCT_HISTORY

TOP_COUNT = 10


def _aggregate_product_sales(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Sum units and revenue by category, SKU and name. As in a plain join, duplicate dimension rows multiply totals."""
    sku_totals = facts.groupBy("sku").agg(
        F.sum("qty").alias("qty"), F.sum("line_total").alias("revenue")
    )
    return (
        lookup_join(products.select("category", "sku", "name"), sku_totals, "sku")
        .groupBy("category", "sku", "name")
        .agg(
            F.sum("qty").alias("total_qty"), money_sum("revenue").alias("total_revenue")
        )
    )


def products_by_category(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Rank sold products by revenue within each category. Null revenue ranks first so that it is easy to spot."""
    sales = _aggregate_product_sales(facts, products).withColumnRenamed(
        "total_qty", "total_quantity_sold"
    )
    ranked = with_row_number(
        sales,
        [desc_nulls_first("total_revenue"), "sku", "name"],
        "category_rank",
        ["category"],
    )
    return ranked.orderBy(asc_nulls_last("category"), "category_rank")


def top_products(
    facts: DataFrame, products: DataFrame, limit: int = TOP_COUNT
) -> DataFrame:
    """Return the top products by revenue, with chart labels. Excludes products with a null name or category."""
    sales = _aggregate_product_sales(
        facts, products.dropna(subset=["name", "category"])
    )
    filled = sales.withColumns(
        {name: coalesce_zero(name) for name in ("total_qty", "total_revenue")}
    )
    return get_top_n(
        filled, [desc("total_revenue"), "sku", "category", "name"], limit
    ).withColumns(
        {
            "label": format_product_label("name", "category"),
            "revenue_label": format_money("total_revenue"),
        }
    )


def top_skus(facts: DataFrame, limit: int = TOP_COUNT) -> DataFrame:
    """Return the top SKUs by units sold, net of returns, including SKUs missing from the product dimension."""
    units = facts.groupBy("sku").agg(coalesce_zero(F.sum("qty")).alias("total_qty"))
    return get_top_n(units, [desc("total_qty"), "sku"], limit)


def discounts_by_sku(facts: DataFrame, product_extracts: DataFrame) -> DataFrame:
    """Compute discounts per SKU by comparing the price paid with the list price in effect at order time.

    Only includes lines in the catalog currency with a positive quantity, price and list price.
    """
    qty = col("qty")
    price = col("price")
    list_price = col("list_price")
    sales = (
        facts.filter((col("currency") == DEFAULT_CURRENCY) & (qty > 0) & (price > 0))
        .groupBy("sku", "created_at", "price")
        .agg(count("*").alias("lines"), F.sum("qty").alias("qty"))
    )
    list_prices = PRODUCT_HISTORY.observations(product_extracts).select(
        "sku",
        col("valid_from").alias("created_at"),
        col("state.price").alias("list_price"),
    )
    hot_keys = find_hot_keys(
        facts.select("sku").union(product_extracts.select("sku")), "sku"
    )
    list_revenue = col("list_revenue")
    paid_revenue = col("paid_revenue")
    return (
        as_of_join(sales, list_prices, "sku", "created_at", "list_price", hot_keys)
        .filter(list_price > 0)
        .groupBy("sku")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum(when(price < list_price, col("lines")).otherwise(0)).alias(
                "discounted_lines"
            ),
            money_sum(qty * list_price).alias("list_revenue"),
            money_sum(qty * price).alias("paid_revenue"),
        )
        .withColumn(
            "discount_rate", safe_divide(list_revenue - paid_revenue, list_revenue)
        )
    )
