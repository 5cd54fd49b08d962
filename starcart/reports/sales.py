"""Sales by day, month and order.

Like all reports, these count every stored line, including duplicates and older order versions, and apply no currency
conversion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, desc, trunc

from starcart.functions.money import money_sum, coalesce_zero, safe_divide
from starcart.functions.times import month_label
from starcart.operators.bins import histogram

HISTOGRAM_BINS = 20


def sales_by_day(facts: DataFrame) -> DataFrame:
    """Return order count, line count and revenue per date, newest first.

    `avg_order_value` averages the order amount over lines, so each order is weighted by its line count.
    """
    return (
        facts.groupBy("order_date")
        .agg(
            count_distinct("order_id").alias("total_orders"),
            count("*").alias("total_items"),
            money_sum("line_total").alias("total_revenue"),
            safe_divide(F.sum("amount"), count("amount")).alias("avg_order_value"),
        )
        .orderBy(desc("order_date"))
    )


def daily_totals(facts: DataFrame) -> DataFrame:
    """Compute control totals per date, for reconciling a table before and after a load or rewrite."""
    return facts.groupBy("order_date").agg(
        count("*").alias("line_count"),
        count_distinct("order_id").alias("order_count"),
        money_sum("line_total").alias("revenue"),
    )


def order_count_per_month(facts: DataFrame) -> DataFrame:
    """Count distinct orders per calendar month, oldest first."""
    by_month = facts.groupBy(trunc("order_date", "month").alias("month"))
    monthly_counts = by_month.agg(count_distinct("order_id").alias("total_orders"))
    return monthly_counts.select(
        month_label("month").alias("month_label"), "total_orders"
    ).orderBy("month_label")


def last_updates(facts: DataFrame) -> DataFrame:
    """Return the timestamp of the latest stored version for each (`order_id`, `user_id`) pair."""
    return facts.groupBy("order_id", "user_id").agg(
        F.max("created_at").alias("last_updated")
    )


def totals_per_order(facts: DataFrame) -> DataFrame:
    """Return the line count, total units and value of each order. `amount` repeats on every line, so use its max."""
    return facts.groupBy("order_id").agg(
        count("*").alias("line_count"),
        coalesce_zero(F.sum("qty")).alias("total_qty"),
        F.max("amount").alias("order_value"),
    )


def units_histogram(facts: DataFrame, num_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Build a histogram of units per order."""
    return histogram(totals_per_order(facts), "total_qty", num_bins, "order_count")


def value_histogram(facts: DataFrame, num_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Build a histogram of order values, excluding orders with a null amount."""
    return histogram(totals_per_order(facts), "order_value", num_bins, "order_count")
