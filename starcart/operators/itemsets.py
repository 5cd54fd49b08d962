"""Exact frequent itemset mining for baskets of any size.

Itemsets are extended one item at a time, and infrequent ones are pruned at each level. Long baskets would cause a
combinatorial explosion, as they do in FP-growth's prefix trees. To avoid this, each item is deferred in its longest
baskets, meaning it is excluded from candidate generation there. These baskets number fewer than the minimum support,
so every frequent itemset is still generated from another basket. Deferred baskets are only looked up to complete the
support counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    greatest,
    lit,
    posexplode,
    sequence,
    sort_array,
    when,
)

from starcart.operators.ranking import with_row_number
from starcart.workspace import checkpoint

# Items are never deferred in baskets up to this size, which already bounds the number of extensions per itemset.
LONG_BASKET_THRESHOLD = 16

# Broadcast a level's frequent itemsets if they contain at most this many item codes, to avoid shuffling the baskets.
MAX_BROADCAST_CODES = 2_000_000

# Long baskets that must still be expanded are spread across tasks in slices of this many starting items.
_FIRST_ITEMS_PER_SLICE = 64


def find_frequent_itemsets(
    basket_items: DataFrame,
    min_support: int,
    long_basket_threshold: int = LONG_BASKET_THRESHOLD,
) -> DataFrame:
    """Return all itemsets of two or more items that occur in at least `min_support` baskets.

    The result has the sorted `items` and their support count, `baskets`.
    `basket_items` has one row per `basket` and `item`, with the basket's `size`. It is scanned multiple times.
    """
    # With this ordering, an itemset has a deferred item in a basket if and only if its first item is deferred there.
    limits = _compute_basket_size_limits(
        basket_items, min_support, long_basket_threshold
    )
    codes = checkpoint(
        with_row_number(limits, ["size_limit", "baskets", "item"], "code")
    )
    is_deferred = (col("size") > col("size_limit")).alias("is_held")
    encoded = checkpoint(
        basket_items.join(codes, "item").select("basket", "code", is_deferred)
    )
    deferred_counts = codes.filter(col("held") > 0).select("code", "held")
    deferred_items = encoded.filter("is_held").drop("is_held")
    deferred_baskets = checkpoint(
        encoded.join(deferred_items.select("basket"), "basket", "left_semi").drop(
            "is_held"
        )
    )

    prefixes = _build_singleton_itemsets(encoded.filter(~col("is_held")))
    levels = []
    while True:
        candidates = _extend_itemsets(prefixes)
        counts = candidates.groupBy("itemset").agg(count("*").alias("baskets"))
        frequent = _filter_frequent_itemsets(
            counts, deferred_counts, deferred_items, deferred_baskets, min_support
        )
        levels.append(frequent)
        code_count = frequent.count() * (len(levels) + 1)
        if not code_count:
            return _decode_itemsets(reduce(DataFrame.unionByName, levels), codes)
        frequent_lookup = (
            broadcast(frequent) if code_count <= MAX_BROADCAST_CODES else frequent
        )
        prefixes = checkpoint(
            _keep_extendable_itemsets(
                candidates.join(frequent_lookup, "itemset", "left_semi")
            )
        )


def _compute_basket_size_limits(
    basket_items: DataFrame, min_support: int, long_basket_threshold: int
) -> DataFrame:
    """Return the basket `size_limit` above which each frequent item is deferred.

    `baskets` is the item's support count, and `held` is the number of baskets in which it is deferred.
    """
    size_counts = basket_items.groupBy(
        "item", greatest("size", lit(long_basket_threshold)).alias("size")
    ).count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy("item").orderBy(desc("size"))
    )
    is_within_limit = col("no_shorter") >= min_support
    return (
        size_counts.withColumn("no_shorter", cumulative_count)
        .groupBy("item")
        .agg(
            F.sum("count").alias("baskets"),
            F.max(when(is_within_limit, col("size"))).alias("size_limit"),
            F.sum(when(~is_within_limit, col("count"))).alias("held"),
        )
        .filter(col("baskets") >= min_support)
    )


def _build_singleton_itemsets(basket_items: DataFrame) -> DataFrame:
    """Build each basket's extendable single-item itemsets, with the basket's subsequent items in `rest`."""
    baskets = basket_items.groupBy("basket").agg(
        sort_array(collect_list("code")).alias("rest")
    )
    starts = explode(
        sequence(lit(0), array_size("rest") - 1, lit(_FIRST_ITEMS_PER_SLICE))
    ).alias("start")
    num_partitions = int(
        basket_items.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    slices = (
        baskets.filter(array_size("rest") > 1)
        .select("*", starts)
        .repartition(num_partitions, "basket", "start")
    )
    first_items = posexplode(
        F.slice("rest", col("start") + 1, _FIRST_ITEMS_PER_SLICE)
    ).alias("offset", "code")
    index = (col("start") + col("offset")).alias("index")
    return _keep_extendable_itemsets(
        slices.select("*", first_items).select(
            array("code").alias("itemset"), "rest", index
        )
    )


def _extend_itemsets(prefixes: DataFrame) -> DataFrame:
    """Generate candidates by appending each item in `rest` to the row's `itemset`."""
    extensions = prefixes.select(
        "itemset", "rest", posexplode("rest").alias("index", "code")
    )
    return extensions.select(
        array_append("itemset", col("code")).alias("itemset"), "rest", "index"
    )


def _keep_extendable_itemsets(candidates: DataFrame) -> DataFrame:
    """Trim `rest` to the items after the one just added, and drop itemsets that cannot be extended."""
    remaining = array_size("rest") - col("index") - 1
    return candidates.filter(remaining > 0).select(
        "itemset", F.slice("rest", col("index") + 2, remaining).alias("rest")
    )


def _filter_frequent_itemsets(
    counts: DataFrame,
    deferred_counts: DataFrame,
    deferred_items: DataFrame,
    deferred_baskets: DataFrame,
    min_support: int,
) -> DataFrame:
    """Add support from baskets where an itemset's first item was deferred, then filter by `min_support`."""
    candidates = checkpoint(
        counts.withColumn("code", get("itemset", 0))
        .join(deferred_counts, "code", "left")
        .filter(col("baskets") + coalesce("held", lit(0)) >= min_support)
    )
    partial_counts = candidates.filter(col("held").isNotNull())
    if partial_counts.isEmpty():
        return candidates.select("itemset", "baskets")
    deferred_matches = (
        partial_counts.join(deferred_items, "code")
        .select(
            "itemset",
            "basket",
            explode(F.slice("itemset", 2, array_size("itemset"))).alias("code"),
        )
        .join(deferred_baskets, ["basket", "code"], "left_semi")
        .groupBy("itemset", "basket")
        .count()
        .filter(col("count") == array_size("itemset") - 1)
        .select("itemset", lit(1).alias("baskets"))
    )
    combined_counts = candidates.select("itemset", "baskets").unionByName(
        deferred_matches
    )
    totals = combined_counts.groupBy("itemset").agg(F.sum("baskets").alias("baskets"))
    return checkpoint(totals.filter(col("baskets") >= min_support))


def _decode_itemsets(itemsets: DataFrame, codes: DataFrame) -> DataFrame:
    decoded = itemsets.withColumn("code", explode("itemset")).join(
        codes.select("code", "item"), "code"
    )
    aggregated = decoded.groupBy("itemset", "baskets").agg(
        sort_array(collect_list("item")).alias("items")
    )
    return aggregated.select("items", "baskets")
