"""Find repeated substrings by prefix doubling, using Spark for the sorting.

The initial rank of each position is the byte prefix starting there. Each pass pairs a position's rank with the rank at
an offset, sorts by that pair, and assigns equal pairs the same new rank, doubling the prefix length. A position with a
unique rank cannot start a repeat and is discarded (Dementiev et al., "Better External Memory Suffix Array
Construction", JEA 2008). The positions remaining at the target prefix length each start a repeated substring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lead,
    lit,
    sequence,
    struct,
    substring,
    xxhash64,
)

from starcart.operators.skew import aggregate_for_skew_join

_PAIR_KEYS = ("group", "position", "first", "second")


def find_repeated_positions(
    strings: DataFrame, length: int, num_partitions: int, split_groups: bool
) -> DataFrame:
    """Return each `group`, `string` and `position` at which another string in the group has the same `length` bytes.

    `strings` has BIGINT columns `group` and `string`, plus `bytes` and `origin` (the position of the first byte).
    `length` must be a power of two and at least 4. Each group stays in one of `num_partitions` partitions, so the
    passes need no further shuffle. With `split_groups`, every pass shuffles instead, which allows groups of any size.
    """
    prefix_length = length // 4
    offsets = explode(sequence(lit(0), F.length("bytes") - 2 * prefix_length)).alias(
        "offset"
    )
    pairs = (
        strings.repartition(num_partitions, "string" if split_groups else "group")
        .select("*", offsets)
        .select(
            "group",
            "string",
            (col("origin") + col("offset")).alias("position"),
            substring("bytes", col("offset") + 1, prefix_length).alias("first"),
            substring("bytes", col("offset") + 1 + prefix_length, prefix_length).alias(
                "second"
            ),
        )
    )
    while True:
        ranked = _rerank(pairs, split_groups)
        prefix_length = 2 * prefix_length
        if prefix_length >= length:
            return ranked.drop("rank")
        pairs = _build_rank_pairs(ranked, prefix_length)


def _rerank(pairs: DataFrame, split_groups: bool) -> DataFrame:
    """Use the minimum `string` id among equal pairs as their new rank, and drop pairs that occur only once."""
    aggregations = {"rank": F.min("string"), "holders": count("*")}
    if split_groups:
        keyed = pairs.select("string", struct(*_PAIR_KEYS).alias("pair"))
        ranked = keyed.join(
            aggregate_for_skew_join(keyed, "pair", **aggregations), "pair"
        ).select("pair.*", "string", *aggregations)
    else:
        # A leading hash key lets the sort resolve most comparisons from the sort prefix, without reading the rows.
        pair_window = Window.partitionBy("order", *_PAIR_KEYS)
        ranked = pairs.withColumn("order", xxhash64(*_PAIR_KEYS))
        ranked = ranked.withColumns(
            {name: expr.over(pair_window) for name, expr in aggregations.items()}
        )
    return ranked.filter(col("holders") > 1).select(
        "group", "string", "position", "rank"
    )


def _build_rank_pairs(ranked: DataFrame, offset: int) -> DataFrame:
    """Pair each rank with the one `offset` positions ahead. Pairs spanning a unique position are unique and dropped."""
    position_window = Window.partitionBy("string", "group").orderBy("position")
    lead_cols = {
        "second": lead("rank", offset).over(position_window),
        "end": lead("position", offset).over(position_window),
    }
    return (
        ranked.withColumns(lead_cols)
        .filter(col("end") == col("position") + offset)
        .select("group", "string", "position", col("rank").alias("first"), "second")
    )
