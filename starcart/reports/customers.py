"""Customer reports by country and cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asc_nulls_last,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    desc_nulls_first,
    explode,
    inline,
    min_by,
    month,
    struct,
    trunc,
    year,
)

from starcart.functions.money import money_sum, coalesce_zero, safe_divide
from starcart.functions.text import format_percent
from starcart.functions.times import month_label
from starcart.operators.ranking import with_row_number
from starcart.star.facts import get_latest_version_lines
from starcart.workspace import checkpoint


def summarize_orders(facts: DataFrame) -> DataFrame:
    """Pre-aggregate lines by order, user and date. `qty`, `line_total` and `amount` roll up as they do on raw lines."""
    return facts.groupBy("order_id", "user_id", "order_date").agg(
        F.sum("qty").alias("qty"),
        F.sum("line_total").alias("line_total"),
        F.max("amount").alias("amount"),
        F.sum("amount").alias("amounts"),
        count("amount").alias("valued_lines"),
    )


def _aggregate_by_country(users: DataFrame, summaries: DataFrame) -> DataFrame:
    """Compute country totals in one pass over `summarize_orders` output, as if left joining users to their lines.

    Monetary values count once per matching dimension row, duplicates included. An order may appear under several users.
    """
    user_row_counts = users.groupBy("user_id", "country").agg(
        count("*").alias("copies")
    )
    weighted = [
        (col(name) * col("copies")).alias(name)
        for name in ("line_total", "amounts", "valued_lines")
    ]
    return (
        summaries.join(user_row_counts, "user_id")
        .select("country", "order_id", *weighted)
        .unionByName(
            user_row_counts.select("country", "user_id"), allowMissingColumns=True
        )
        .groupBy("country")
        .agg(
            count("user_id").alias("total_users"),
            count_distinct("order_id").alias("total_orders"),
            money_sum("line_total").alias("total_revenue"),
            safe_divide(F.sum("amounts"), F.sum("valued_lines")).alias(
                "avg_order_value"
            ),
        )
    )


def users_by_country(users: DataFrame, facts: DataFrame) -> DataFrame:
    """Aggregate users, orders and revenue by country, including users with no orders. Null revenue sorts first.

    `avg_order_value` is the average order amount weighted by line count.
    """
    totals = _aggregate_by_country(users, summarize_orders(facts))
    return totals.orderBy(desc_nulls_first("total_revenue"), asc_nulls_last("country"))


def country_shares(users: DataFrame, summaries: DataFrame) -> DataFrame:
    """Build the chart version of `users_by_country`: non-null countries ranked by revenue, with their user share."""
    totals = _aggregate_by_country(users.dropna(subset=["country"]), summaries)
    filled = checkpoint(
        totals.withColumn("total_revenue", coalesce_zero("total_revenue"))
    )
    ranked = with_row_number(filled, [desc("total_revenue"), "country"], "position")
    share = safe_divide(col("total_users"), ranked.agg(F.sum("total_users")).scalar())
    with_share = ranked.select(
        col("position").cast("int"), *totals.columns, share.alias("user_share")
    )
    return with_share.withColumn("share_label", format_percent(col("user_share")))


def cohort_retention(facts: DataFrame) -> DataFrame:
    """Compute monthly retention for user cohorts defined by first-order month."""
    lines = get_latest_version_lines(facts, "user_id", "order_date")
    # Both collected arrays hold at most one entry per calendar month, regardless of the number of lines or users.
    user_months = lines.groupBy("user_id").agg(
        collect_set(trunc("order_date", "month")).alias("months")
    )
    activity = (
        user_months.select(
            array_min("months").alias("cohort"), explode("months").alias("month")
        )
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_users"))
    )
    cohorts = activity.groupBy("cohort").agg(
        min_by("active_users", "month").alias("cohort_users"),
        collect_list(struct("month", "active_users")).alias("months"),
    )
    months_since = (
        (year("month") - year("cohort")) * 12 + month("month") - month("cohort")
    )
    return cohorts.select("*", inline("months")).select(
        month_label("cohort").alias("cohort_month"),
        months_since.alias("months_since"),
        "cohort_users",
        "active_users",
        safe_divide(col("active_users"), col("cohort_users")).alias("retention"),
    )
