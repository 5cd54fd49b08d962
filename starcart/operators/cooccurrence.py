"""Centrality in the item co-occurrence graph, computed without materializing its edges.

A basket of k items implies k * (k - 1) edges, so all computations work directly on basket membership.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    bitwise_not,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from starcart.functions.money import coalesce_zero
from starcart.operators.ranking import with_row_number
from starcart.operators.skew import (
    HotKeys,
    find_hot_keys,
    lookup_join,
    split_by_hot_keys,
    with_group_aggregates,
)
from starcart.workspace import cached, checkpoint, partition_count, run_concurrently

# Up to this many items, broadcast the scores (24 bytes each) to avoid shuffling the baskets.
MAX_BROADCAST_ITEMS = 2_000_000

_WORD_BITS = 64
_LARGE_BASKET_THRESHOLD = 1_024


def compute_item_centrality(
    basket_items: DataFrame,
    damping: float,
    iterations: int,
    max_broadcast_items: int = MAX_BROADCAST_ITEMS,
) -> DataFrame:
    """Return the degree (`partners`) and weighted PageRank `score` of each `item` after `iterations` iterations.

    `basket_items` has one row per `basket` and `item`, with the basket's `size`. It is scanned multiple times.
    """
    large_basket = when(col("size") > _LARGE_BASKET_THRESHOLD, struct("size", "basket"))
    item_stats = basket_items.groupBy("item").agg(
        F.sum(col("size") - 1).alias("strength"), F.max(large_basket).alias("anchor")
    )
    nodes = checkpoint(with_row_number(item_stats, [desc("strength"), "item"], "node"))
    num_nodes, num_isolated = nodes.agg(
        count("*"), count_if(col("strength") == 0)
    ).first()
    is_anchor = col("basket").eqNullSafe(col("anchor.basket")).alias("is_anchor")
    multi_item_baskets = basket_items.filter(col("size") > 1)
    basket_nodes = checkpoint(
        multi_item_baskets.join(nodes, "item").select(
            "basket", "size", "node", is_anchor
        )
    )

    base_scores = _compute_base_scores(
        max(num_nodes, 1), num_isolated, damping, iterations
    )
    initial_scores = nodes.select(
        "node", "strength", lit(base_scores[0]).alias("score")
    )
    scores, neighbour_counts = run_concurrently(
        basket_items.sparkSession,
        lambda: _propagate_scores(
            basket_nodes,
            initial_scores,
            base_scores[1:],
            damping,
            broadcast=num_nodes <= max_broadcast_items,
        ),
        lambda: checkpoint(_count_neighbours_outside_anchor(basket_nodes)),
    )
    # Subtract 1 because a non-isolated node is included in its own neighbour count.
    degree = greatest(coalesce_zero("anchor.size") + coalesce_zero("reach") - 1, lit(0))
    return (
        nodes.join(scores.drop("strength"), "node", "left")
        .join(neighbour_counts, "node", "left")
        .select(
            "item",
            degree.alias("partners"),
            coalesce("score", lit(base_scores[-1])).alias("score"),
        )
    )


def _compute_base_scores(
    num_nodes: int, num_isolated: int, damping: float, iterations: int
) -> list[float]:
    """Return the base score every item receives, initially and after each iteration. Isolated items get only this."""
    base_scores = [1 / num_nodes]
    for _ in range(iterations):
        base_scores.append(
            (1 - damping + damping * num_isolated * base_scores[-1]) / num_nodes
        )
    return base_scores


def _propagate_scores(
    basket_nodes: DataFrame,
    scores: DataFrame,
    base_scores: list[float],
    damping: float,
    broadcast: bool,
) -> DataFrame:
    """Run the PageRank iterations. Each item sums the score / strength contributions of the others in its baskets."""
    hot_baskets = find_hot_keys(basket_nodes, "basket")

    def with_basket_totals(
        members: DataFrame, scores: DataFrame, hot_keys: HotKeys
    ) -> DataFrame:
        scored = members.join(F.broadcast(scores) if broadcast else scores, "node")
        contributions = scored.withColumn("stake", try_divide("score", "strength"))
        return with_group_aggregates(
            contributions, "basket", {"pool": F.sum("stake")}, hot_keys
        )

    members = basket_nodes.select("basket", "node")
    hot_df, regular_df = (
        (members.limit(0), members)
        if hot_baskets is None
        else split_by_hot_keys(members, "basket", hot_baskets)
    )
    regular_df = regular_df.repartition(
        partition_count(basket_nodes), "basket"
    ).sortWithinPartitions("basket")
    with cached(hot_df), cached(regular_df):
        for base_score in base_scores:
            totals = with_basket_totals(regular_df, scores, None)
            if hot_baskets is not None:
                totals = totals.unionByName(
                    with_basket_totals(hot_df, scores, hot_baskets)
                )
            score = base_score + damping * F.sum(col("pool") - col("stake"))
            scores = checkpoint(
                totals.groupBy("node", "strength").agg(score.alias("score"))
            )
    return scores


def _count_neighbours_outside_anchor(basket_nodes: DataFrame) -> DataFrame:
    """Return the exact count of distinct nodes in each node's baskets, excluding those in its anchor basket.

    The anchor is the node's largest basket, if it exceeds `_LARGE_BASKET_THRESHOLD`. Each basket is encoded as a sparse
    bitmap of 64-bit words, and a node's bitmaps are ORed together. The anchor's size is known, so it is only masked
    out, keeping the cost of a single large basket linear. Identical baskets are deduplicated, and nodes with identical
    basket sets share one computed count.
    """
    basket_nodes = checkpoint(
        lookup_join(
            basket_nodes,
            _group_identical_sets(basket_nodes, "basket", "node").filter(
                "basket = twin"
            ),
            "basket",
            "semi",
        )
    )
    representatives = checkpoint(_group_identical_sets(basket_nodes, "node", "basket"))
    block = floor(col("node") / _WORD_BITS).alias("block")
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), (col("node") % _WORD_BITS).cast("int")
    )
    bitmaps = basket_nodes.groupBy("basket", "size", block).agg(
        bit_or(bit).alias("word")
    )

    # Salt the join between a large basket's non-anchored nodes and its bitmap to spread it across tasks.
    num_salts = ceil(col("size") / _LARGE_BASKET_THRESHOLD)
    neighbour_bitmaps = (
        basket_nodes.filter(~col("is_anchor"))
        .join(representatives.filter("node = twin"), "node", "left_semi")
        .select("basket", "node", (col("node") % num_salts).alias("slice"))
        .join(
            bitmaps.withColumn("slice", explode(sequence(lit(0), num_salts - 1))),
            ["basket", "slice"],
        )
        .groupBy("node", "block")
        .agg(bit_or("word").alias("met"))
    )
    non_anchor_bits = col("met").bitwiseAND(bitwise_not(coalesce_zero("word")))
    neighbour_counts = (
        neighbour_bitmaps.join(
            basket_nodes.filter("is_anchor").select("node", "basket"), "node", "left"
        )
        .join(
            bitmaps.filter(col("size") > _LARGE_BASKET_THRESHOLD),
            ["basket", "block"],
            "left",
        )
        .groupBy(col("node").alias("twin"))
        .agg(F.sum(bit_count(non_anchor_bits)).alias("reach"))
    )
    return lookup_join(representatives, neighbour_counts, "twin").drop("twin")


def _group_identical_sets(df: DataFrame, key: str, member: str) -> DataFrame:
    """Map each `key` to its representative (`twin`): the largest key whose members have the same 128-bit digest."""
    digest_parts = [
        bit_xor(xxhash64(lit(seed), member)).alias(f"half_{seed}") for seed in range(2)
    ]
    digests = df.groupBy(key).agg(struct(*digest_parts).alias("digest"))
    representatives = digests.groupBy("digest").agg(F.max(key).alias("twin"))
    return lookup_join(digests, representatives, "digest").drop("digest")
