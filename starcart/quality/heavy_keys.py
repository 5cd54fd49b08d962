"""Detection of heavy hitters: keys frequent enough to cause partition skew."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, spark_partition_id

MIN_SHARE = 0.005

# With this many counters per potential heavy hitter, a sketch overestimates by less than 10% of the threshold.
_COUNTERS_PER_KEY = 50

# Partially merge sketches across this many tasks, so no single task has to merge one from every input partition.
_MERGE_TASKS = 256


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = MIN_SHARE
) -> DataFrame:
    """Find values of the string `columns` that occur in at least `min_share` of rows, in one pass with bounded memory.

    Each task builds a frequent-items sketch per column, and only sketches are shuffled. Counts are never
    underestimated, so there are no false negatives, but values just below the threshold may be included.
    """
    num_counters = math.ceil(_COUNTERS_PER_KEY / min_share)
    sketches = (
        df.unpivot([], list(columns), "key_column", "key_value")
        .withColumn("merge_task", spark_partition_id() % _MERGE_TASKS)
        .groupBy("key_column", "merge_task")
        .agg(
            expr(f"approx_top_k_accumulate(key_value, {num_counters})").alias("sketch"),
            count("*").alias("lines"),
        )
        .groupBy("key_column")
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
            F.sum("lines").alias("total_lines"),
        )
    )
    top_k = expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
    return sketches.select(
        "key_column", inline(top_k).alias("key_value", "estimated_lines"), "total_lines"
    ).filter(col("estimated_lines") / col("total_lines") >= min_share)
