"""Equal-width histograms and gap-free sequences."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    least,
    lit,
    sequence,
    struct,
    when,
)

# Fits any BIGINT or money total, with headroom to multiply without losing precision.
_EXACT_DECIMAL = "DECIMAL(22,2)"


def histogram(
    df: DataFrame, column: str, num_bins: int, count_column: str
) -> DataFrame:
    """Count the non-null values of an integer or money column in equal-width bins between its minimum and maximum.

    Bins are assigned with exact arithmetic and include their lower edge; the last also includes its upper edge. Empty
    bins are kept. If all values are equal, the range is padded by 0.5 on each side. With no values, the result is empty.
    """
    value_counts = (
        df.groupBy(col(column).cast(_EXACT_DECIMAL).alias("value")).count().dropna()
    )
    padding = when(F.min("value") == F.max("value"), Decimal("0.5")).otherwise(0)
    bounds = value_counts.agg(
        struct(
            (F.min("value") - padding).cast(_EXACT_DECIMAL).alias("low"),
            (F.max("value") - F.min("value") + 2 * padding)
            .cast(_EXACT_DECIMAL)
            .alias("span"),
        ).alias("bounds")
    )
    low = col("bounds.low")
    span = col("bounds.span")
    bin_index = col("bin")
    value_bin = least(
        call_function("div", (col("value") - low) * num_bins, span), lit(num_bins - 1)
    ).alias("bin")
    counts = (
        value_counts.withColumn("bounds", bounds.scalar())
        .groupBy(value_bin)
        .agg(F.sum("count").alias("count"))
    )
    all_bins = bounds.filter(low.isNotNull()).withColumn(
        "bin", explode(sequence(lit(0), lit(num_bins - 1)))
    )
    return all_bins.join(broadcast(counts), "bin", "left").select(
        bin_index,
        (low + bin_index * span / num_bins).cast("double").alias("lower_edge"),
        (low + (bin_index + 1) * span / num_bins).cast("double").alias("upper_edge"),
        coalesce("count", lit(0)).alias(count_column),
    )


def build_spine(df: DataFrame, column: str) -> DataFrame:
    """Return one row per integer or date from the minimum to the maximum of `column`, inclusive."""
    bounds = df.agg(F.min(column).alias("first"), F.max(column).alias("last"))
    return bounds.select(explode(sequence("first", "last")).alias(column))
