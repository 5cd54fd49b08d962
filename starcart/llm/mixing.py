"""Source mixing to target weights by pivotal sampling (dependent rounding), using only built-in DataFrame functions.

A source's sampling rate, its target divided by its size, is the expected number of copies of each of its documents.
The integer part is assigned deterministically. The fractional part is rounded pairwise: expected words are transferred
between two documents in a random, unbiased direction until one is selected or rejected. The undecided document is then
paired with the next. Each step preserves the total, so a source misses its target by less than the size of the last
undecided document.

The method follows Deville and Tillé, "Unequal probability sampling without replacement through a splitting method"
(Biometrika 1998). It runs as a tree reduction over small groups, so that a source of any size is distributed across
the cluster. All randomness is hash-based, so results are reproducible regardless of partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    regexp_count,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from starcart.llm.columns import uniform, wrap_rows_in_struct
from starcart.operators.ranking import with_row_number
from starcart.workspace import store

WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixSettings:
    """Settings for source mixing.

    `total_share` is the target word count as a multiple of the corpus's, and `max_copies` caps the copies per document.
    `fan_in` is the approximate number of documents per node of the reduction tree.
    """

    total_share: float = 1.5
    max_copies: int = 2
    fan_in: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        if self.total_share < 0 or self.max_copies < 1 or self.fan_in < 2:
            raise ValueError(
                "A mix needs total_share >= 0, max_copies >= 1 and fan_in >= 2."
            )


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `pattern`, with sources in code-point order, nulls last."""
    sources = store(docs.select("source").distinct(), "sources")
    numbered = with_row_number(sources, [asc_nulls_last("source")], "number")
    weights = array(*[lit(float(weight)) for weight in pattern])
    return numbered.select(
        "source", weights[(col("number") - 1) % len(pattern)].alias("weight")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Compute the number of `copies` of each document, given a `weight` for each `source`.

    Returns one row per distinct `source`, `doc_id` and `content` (a hash of the text), with the word count (`size`),
    the input row count (`rows`), and the source's `source_size` and `target`. Duplicate rows all count toward the
    totals and are sampled as one unit. Null is a valid source or ID. Sources without a positive weight are excluded
    from the mix. A null or empty text has no words and gets the integer part of its source's sampling rate, which is
    zero if the source has no words at all. Empty input produces an empty plan.
    """
    word_count = coalesce(regexp_count("text", lit(WORD)), lit(0)).cast("long")
    doc_sizes = docs.select(
        "source", "doc_id", _content_hash().alias("content"), word_count.alias("size")
    )
    units = store(
        doc_sizes.groupBy(doc_sizes.columns).agg(count("*").alias("rows")), "mix_units"
    )
    sources = _allocate_source_targets(units, weights, settings)

    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    mass = col("size") * col("rows")
    unit_hash = xxhash64("source", "doc_id", "content", lit(settings.seed))
    unit = struct(
        "doc_id",
        "content",
        "size",
        "rows",
        "source_size",
        "target",
        floor(rate).alias("copies"),
    )
    entry = struct(
        mass.alias("mass"),
        unit_hash.alias("draw"),
        (rate % 1 * mass).alias("held"),
        unit.alias("unit"),
    )
    leaf_id = pmod(unit_hash, ceil(col("units") / settings.fan_in))
    entries = _join_on_source(units, sources).select(
        "source", leaf_id.alias("node"), entry.alias("entry")
    )

    decided = _run_pivotal_sampling(
        entries, sources.agg(F.max("units")).first()[0] or 0, settings.fan_in
    )
    copies = col("copies") + col("is_taken").cast("long")
    return (
        decided.select("source", "entry.unit.*", "is_taken")
        .withColumn("copies", copies)
        .drop("is_taken")
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of `docs`, unchanged, according to its number of `copies` in `plan`."""
    selected = plan.filter(col("copies") > 0).select(
        struct("source", "doc_id", "content").alias("unit"), "copies"
    )
    keyed_docs = wrap_rows_in_struct(
        docs, unit=struct("source", "doc_id", _content_hash().alias("content"))
    )
    return keyed_docs.join(selected, "unit").select(
        inline(array_repeat("row", col("copies").cast("int")))
    )


def _content_hash() -> Column:
    return xxhash64("text")


def _join_on_source(df: DataFrame, source_attrs: DataFrame) -> DataFrame:
    lookup = source_attrs.withColumnRenamed("source", "known_source")
    return df.join(lookup, col("source").eqNullSafe(col("known_source")), "left").drop(
        "known_source"
    )


def _allocate_source_targets(
    units: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess of capped sources to the rest (water-filling)."""
    sizes = units.groupBy("source").agg(
        F.sum(col("size") * col("rows")).alias("source_size"), count("*").alias("units")
    )
    sources = store(
        _join_on_source(
            sizes, weights.groupBy("source").agg(F.max("weight").alias("weight"))
        ),
        "mix_sources",
    )
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * settings.max_copies

    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        remaining_words = F.sum("source_size") * settings.total_share - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(cap.cast("double"), weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _run_pivotal_sampling(
    entries: DataFrame, max_source_units: int, fan_in: int
) -> DataFrame:
    """Add the selection flag `is_taken` to every entry.

    Each tree level decides all but one entry per node. A Bernoulli trial decides the last entry of each source.
    """
    decided_levels = []
    while not decided_levels or fan_in ** len(decided_levels) < max_source_units:
        level_df = store(_sample_tree_level(entries, len(decided_levels)), "mix_level")
        decided_levels.append(
            level_df.filter(col("place") > 0).withColumn(
                "is_taken", col("entry.held") > 0
            )
        )
        entries = level_df.filter(col("place") == 0).withColumn(
            "node", floor(col("node") / fan_in)
        )
    random_value = uniform("entry.draw", lit(len(decided_levels)))
    root_entries = entries.withColumn(
        "is_taken", random_value * col("entry.mass") < col("entry.held")
    )
    return reduce(DataFrame.unionByName, decided_levels, root_entries)


def _sample_tree_level(entries: DataFrame, level: int) -> DataFrame:
    """Apply pivotal steps sequentially to each node's entries, leaving the undecided entry at `place` 0.

    The largest entries go first and so have the most chances to be decided. The undecided one thus tends to be small.
    """
    nodes = entries.groupBy("source", "node").agg(
        sort_array(collect_list("entry"), asc=False).alias("queue")
    )
    processed = aggregate(
        _array_tail(col("queue")),
        F.slice("queue", 1, 1),
        lambda acc, entry: concat(
            _pivotal_step(acc[0], entry, level), _array_tail(acc)
        ),
    )
    return nodes.select("source", "node", posexplode(processed).alias("place", "entry"))


def _array_tail(items: Column) -> Column:
    return F.slice(items, 2, size(items))


def _pivotal_step(current: Column, incoming: Column, level: int) -> Column:
    """Run one pivotal step and return an array of the undecided entry followed by the decided one.

    An entry's `held` is its expected word count, and `mass` is its word count if selected. The step preserves the sum
    of `held`. Each direction's probability is inversely proportional to the amount it transfers, so the expected value
    of both entries is unchanged.
    """
    total = current["held"] + incoming["held"]
    gain, loss = (
        least(entry["mass"], total) - entry["held"] for entry in (current, incoming)
    )

    def transfer(receiver: Column, donor: Column) -> Column:
        capacity = receiver["mass"].cast("double")
        receiver_selected = array(
            donor.withField("held", total - capacity),
            receiver.withField("held", capacity),
        )
        donor_rejected = array(
            receiver.withField("held", total), donor.withField("held", lit(0.0))
        )
        return when((total >= capacity) & (capacity > 0), receiver_selected).otherwise(
            donor_rejected
        )

    current_receives = (
        uniform(incoming["draw"], lit(level)) * (gain + loss) < loss
    ) | (incoming["mass"] == 0)
    return when(current_receives, transfer(current, incoming)).otherwise(
        transfer(incoming, current)
    )
