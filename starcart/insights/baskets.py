"""Market basket analysis. An order's basket is the set of SKUs in its latest stored version."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, expr, lit

from starcart.functions.money import safe_divide
from starcart.operators.cooccurrence import compute_item_centrality
from starcart.operators.itemsets import find_frequent_itemsets
from starcart.operators.skew import aggregate_for_skew_join
from starcart.star.facts import get_latest_version_lines
from starcart.workspace import checkpoint

MIN_BASKETS = 5
MIN_SUPPORT = Fraction(1, 10_000)

DAMPING = 0.85
PAGERANK_STEPS = 15


def build_basket_items(facts: DataFrame) -> DataFrame:
    """Return one row per `basket` (order) and `item` (SKU) with the basket's `size`, checkpointed for reuse."""
    order_lines = get_latest_version_lines(facts, "sku")
    basket_items = checkpoint(
        order_lines.select(
            col("order_id").alias("basket"), col("sku").alias("item")
        ).distinct()
    )
    return checkpoint(
        basket_items.join(
            aggregate_for_skew_join(basket_items, "basket", size=count("*")), "basket"
        )
    )


def find_frequent_product_sets(
    facts: DataFrame,
    min_baskets: int = MIN_BASKETS,
    min_support: Fraction = MIN_SUPPORT,
) -> DataFrame:
    """Find all itemsets of two or more SKUs that meet both the `min_baskets` count and the `min_support` fraction."""
    basket_items = build_basket_items(facts)
    basket_count = (
        basket_items.groupBy("size")
        .count()
        .agg(F.sum(expr("count div size")))
        .first()[0]
        or 0
    )
    return find_frequent_itemsets(
        basket_items, max(min_baskets, math.ceil(basket_count * min_support))
    ).select(
        col("items").alias("skus"),
        array_size("items").alias("set_size"),
        col("baskets").alias("order_count"),
        safe_divide(col("baskets"), lit(basket_count)).alias("support"),
    )


def compute_product_centrality(
    facts: DataFrame, damping: float = DAMPING, iterations: int = PAGERANK_STEPS
) -> DataFrame:
    """Compute each SKU's degree and PageRank in the co-purchase graph. PageRank scores sum to 1."""
    return compute_item_centrality(
        build_basket_items(facts), damping, iterations
    ).withColumnRenamed("item", "sku")
