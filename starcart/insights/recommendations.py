"""What each buyer is likely to order next, among the products they have not bought yet.

The model is a first-order Markov chain blended with popularity. Products that buyers take up one right after the other
become rules, so there are as many observations as purchases. A product's score for a buyer is its share of all
purchases plus the mean confidence of the rules that lead to it from what they own.

Without a rule, a product can only make a list by popularity. Scoring the rules' targets and the buyer's most popular
products not yet owned therefore finds the exact best of the whole catalog.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_size,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from starcart.functions.money import coalesce_zero, safe_divide
from starcart.operators.ranking import with_row_number
from starcart.operators.skew import aggregate_for_skew_join
from starcart.workspace import checkpoint, repartition_by_row_count

NUM_RECOMMENDATIONS = 10

# A rule needs this many sightings and this confidence. A product's confidences add up to less than 1.
MIN_SUPPORT_COUNT = 3
MIN_CONFIDENCE = 0.01

# Imagined sightings that lead nowhere, so that a product seen three times does not look certain.
PRIOR_COUNT = 20

# Every buyer asks for the first ranks, so these go to every task. Later ranks are rare enough for a shuffled join.
_MAX_BROADCAST_RANKS = 10_000


def recommend(
    facts: DataFrame, before: dt.date | None = None, length: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Per user, `length` skus by `position`, fewer only if fewer are left. Learns from order dates `before` a day."""
    if before is not None:
        facts = facts.filter(col("order_date") < before.isoformat())
    purchases = checkpoint(get_first_purchases(facts))
    popularity = checkpoint(_compute_popularity(purchases))
    purchase_count, user_count = purchases.agg(
        count("*"), count_if(col("turn") == 1)
    ).first()
    rules = checkpoint(_mine_rules(purchases, popularity, purchase_count))
    (rule_uses,) = rules.agg(
        coalesce_zero(F.sum(col("buyers") * array_size("rules")))
    ).first()

    by_rule = purchases.join(rules.drop("buyers"), "sku").select(
        "user_id", "owned", inline("rules")
    )
    already_owned = purchases.select("user_id", "sku", lit(True).alias("is_owned"))
    score = F.max("share") + coalesce_zero(
        safe_divide(F.sum("confidence"), F.max("owned"))
    )
    proposed = by_rule.unionByName(
        _get_popular_candidates(purchases, popularity, length), allowMissingColumns=True
    )
    candidates = proposed.unionByName(already_owned, allowMissingColumns=True)
    scored = (
        repartition_by_row_count(
            candidates,
            rule_uses + 2 * purchase_count + length * user_count,
            "user_id",
            "sku",
        )
        .groupBy("user_id", "sku")
        .agg(score.alias("score"), F.max("is_owned").alias("is_owned"))
        .filter(col("is_owned").isNull())
    )
    position = row_number().over(
        Window.partitionBy("user_id").orderBy(desc("score"), "sku")
    )
    return scored.select("user_id", position.alias("position"), "sku").filter(
        col("position") <= length
    )


def get_first_purchases(facts: DataFrame) -> DataFrame:
    """Per user and sku: the `turn` in which they first bought it, from 1, and how many skus they have `owned`.

    The history of a shared account, such as a guest checkout, is numbered by many tasks.
    """
    firsts = facts.groupBy("user_id", "sku").agg(
        F.min("created_at").alias("first_bought")
    )
    numbered = with_row_number(
        checkpoint(firsts),
        ["user_id", "first_bought", xxhash64("user_id", "sku")],
        "serial",
    )
    spans = aggregate_for_skew_join(
        numbered, "user_id", first=F.min("serial"), owned=count("*")
    )
    turn = (col("serial") - col("first") + 1).alias("turn")
    return numbered.join(spans, "user_id").select("user_id", "sku", turn, "owned")


def get_purchase_transitions(purchases: DataFrame) -> DataFrame:
    """Each `sku` of `first_purchases` with the `other` that its buyer took up next."""
    following = purchases.select(
        "user_id", (col("turn") - 1).alias("turn"), col("sku").alias("other")
    )
    return purchases.join(following, ["user_id", "turn"]).select("sku", "other")


def _compute_popularity(purchases: DataFrame) -> DataFrame:
    """Per sku: its `buyers`, its `rank` by them, and its `share` of all purchases."""
    counted = purchases.groupBy("sku").agg(count("*").alias("buyers"))
    share = safe_divide(col("buyers"), purchases.agg(count("*")).scalar())
    return with_row_number(counted, [desc("buyers"), "sku"], "rank").withColumn(
        "share", share
    )


def _mine_rules(
    purchases: DataFrame, popularity: DataFrame, purchase_count: int
) -> DataFrame:
    """Per sku, its `buyers` and the array of its `rules`. The minimum confidence bounds their number."""
    both_ways = array(
        struct("sku", "other"),
        struct(col("other").alias("sku"), col("sku").alias("other")),
    )
    # A purchase has at most two neighbours. Decimal confidences add up alike in any order.
    confidence = (col("count") / (2 * col("buyers") + PRIOR_COUNT)).cast("DECIMAL(7,6)")
    pairs = (
        get_purchase_transitions(purchases)
        .select(array_min(both_ways).alias("pair"))
        .select("pair.*")
    )
    return (
        repartition_by_row_count(pairs, purchase_count, "sku", "other")
        .groupBy("sku", "other")
        .count()
        .filter(col("count") >= MIN_SUPPORT_COUNT)
        .select("count", inline(both_ways))
        .join(popularity.select("sku", "buyers"), "sku")
        .withColumn("confidence", confidence)
        .filter(col("confidence") >= MIN_CONFIDENCE)
        .join(popularity.select(col("sku").alias("other"), "share"), "other")
        .groupBy("sku", "buyers")
        .agg(
            collect_list(
                struct(col("other").alias("sku"), "share", "confidence")
            ).alias("rules")
        )
    )


def _get_popular_candidates(
    purchases: DataFrame, popularity: DataFrame, length: int
) -> DataFrame:
    """For each user the most popular skus, so many that `length` are left even if they own all the others."""
    last_rank = when(col("turn") == col("owned"), col("turn") + length).otherwise(
        col("turn")
    )
    ranks = purchases.select(
        "user_id", explode(sequence("turn", last_rank)).alias("rank")
    )
    is_shared = col("rank") <= _MAX_BROADCAST_RANKS
    first = ranks.join(broadcast(popularity.filter(is_shared)), "rank")
    later = ranks.filter(~is_shared).join(popularity, "rank")
    return first.unionByName(later).select("user_id", "sku", "share")
