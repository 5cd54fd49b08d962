"""Size-bounded, class-balanced sampling of labelled texts for classifier training."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, octet_length, struct

from starcart.llm.columns import uniform, sanitized_text
from starcart.operators.skew import aggregate_for_skew_join
from starcart.workspace import store


def sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample up to `max_rows` untruncated texts totalling at most `max_bytes`.

    Returns `text`, `label` and a unique sort key, `turn`. `labels` must have a `label` column; its other columns form
    the join key to `docs`. Classes are sampled round-robin, so a rare class is fully included before a common one
    fills the sample. Duplicates count once. Null labels, empty texts and texts larger than a quarter of `max_bytes`
    are skipped. Sampling is hash-based and deterministic.
    """
    join_key = struct(*[name for name in labels.columns if name != "label"]).alias(
        "key"
    )
    valid_labels = (
        labels.filter(col("label").isNotNull()).select(join_key, "label").distinct()
    )
    # Approximate rank of the row in a random ordering of its class.
    sample_rank = (uniform("key") * col("size")).alias("turn")
    sampled_keys = (
        valid_labels.join(
            aggregate_for_skew_join(valid_labels, "label", size=count("*")), "label"
        )
        .select("key", "label", sample_rank)
        .filter(col("turn") <= max_rows)
        .orderBy("turn", "label")
        .limit(max_rows)
    )
    examples = store(
        docs.select(join_key, "text")
        .join(broadcast(sampled_keys), "key")
        .filter(octet_length("text").between(1, max_bytes // 4))
        .groupBy(sanitized_text().alias("text"), "label")
        .agg(F.min("turn").alias("turn"))
        .withColumn("turn", col("turn") + uniform("text", "label")),
        "examples",
    )
    sizes = (
        examples.select("turn", octet_length("text").alias("size"))
        .orderBy("turn")
        .limit(max_rows)
        .collect()
    )
    ranks_in_budget = [
        row.turn
        for row, total in zip(sizes, accumulate(row.size for row in sizes))
        if total <= max_bytes
    ]
    return examples.filter(col("turn") <= max(ranks_in_budget, default=-1.0))
