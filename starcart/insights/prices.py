"""Impute prices that were missing from the order and loaded as 0.

A price is modelled as the product's base price level times a factor for its market (currency and month). The factor
captures exchange rates and seasonal discounts, so sales in any currency inform the estimates for all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    exp,
    lit,
    log,
    struct,
    to_json,
    trunc,
    when,
)

from starcart.functions.money import coalesce_zero, safe_divide
from starcart.functions.times import month_label
from starcart.operators.skew import lookup_join
from starcart.workspace import checkpoint

# The model's weight, in order lines, when averaged with observed prices for the same SKU, currency and month.
MODEL_WEIGHT = 2


def estimate_prices(facts: DataFrame, held_out: Column | None = None) -> DataFrame:
    """Return the unit `estimated_price` and the unpriced and held-out line counts per SKU, currency and month.

    The model is trained on all priced lines except those `held_out` for evaluation. A SKU with no observed price
    falls back to the mean price level. Estimates are null only if the training set is empty.
    """
    training_stats = checkpoint(
        _aggregate_training_stats(facts, lit(False) if held_out is None else held_out)
    )

    # One backfitting pass on log prices: fit initial SKU levels, then market factors, then final SKU levels.
    initial_levels = training_stats.groupBy("sku").agg(
        _mean_residual(lit(0)).alias("level")
    )
    stats_with_levels = lookup_join(training_stats, initial_levels, "sku")
    market_factors = checkpoint(
        stats_with_levels.groupBy("market").agg(
            coalesce_zero(_mean_residual(col("level"))).alias("factor")
        )
    )
    stats_with_factors = training_stats.join(market_factors, "market")
    sku_levels = checkpoint(
        stats_with_factors.groupBy("sku").agg(
            _mean_residual(col("factor")).alias("level")
        )
    )

    predicted_log_price = coalesce(
        "level", sku_levels.agg(avg("level")).scalar()
    ) + col("factor")
    smoothed_log_price = (col("log_sum") + MODEL_WEIGHT * predicted_log_price) / (
        col("lines") + MODEL_WEIGHT
    )
    rounded_price = F.round(exp(smoothed_log_price), 2)
    return stats_with_factors.join(sku_levels, "sku").select(
        "sku",
        "currency",
        "month_label",
        "unpriced_lines",
        "test_lines",
        when(rounded_price < 0.01, 0.01)
        .otherwise(rounded_price)
        .alias("estimated_price"),
    )


def _aggregate_training_stats(facts: DataFrame, held_out: Column) -> DataFrame:
    """Compute sufficient statistics per SKU, currency and month: line counts and the sum of training log prices."""
    has_price = coalesce_zero("price") > 0
    log_price = when(has_price & ~held_out, log("price").cast("DECIMAL(8,6)"))
    return (
        facts.groupBy("sku", "currency", trunc("order_date", "month").alias("month"))
        .agg(
            count_if(~has_price).alias("unpriced_lines"),
            count_if(has_price & held_out).alias("test_lines"),
            count_if(has_price & ~held_out).alias("lines"),
            coalesce_zero(F.sum(log_price)).cast("double").alias("log_sum"),
        )
        .withColumns(
            {
                "month_label": month_label("month"),
                "market": to_json(struct("currency", "month")),
            }
        )
    )


def _mean_residual(fitted_effect: Column) -> Column:
    """Aggregate the training lines into their mean log price after subtracting `fitted_effect`."""
    return safe_divide(
        F.sum(col("log_sum") - col("lines") * fitted_effect), F.sum("lines")
    )
