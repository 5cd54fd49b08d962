"""Data quality metrics for the order feed: rejects, repairs, version conflicts and late arrivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    isnull,
    lit,
    min_by,
    sha2,
    struct,
    timestamp_micros,
    to_json,
    transform,
    unhex,
    unix_micros,
    when,
)

from starcart.functions.money import coalesce_zero, safe_divide
from starcart.functions.times import to_epoch_hour, from_epoch_hour, utc_date
from starcart.operators.bins import build_spine
from starcart.operators.dedup import deduplicate_by_rank
from starcart.operators.timeline import as_of_join_by_hour
from starcart.star.documents import (
    validate_feed,
    current_versions,
    is_rejected,
    is_valid_order,
    version_sort_key,
)
from starcart.star.facts import items_with_sku
from starcart.workspace import checkpoint

MAX_REJECT_RATE = 0.10


def reject_rate() -> Column:
    """Return `rejected` / `documents`, or null if there are no documents."""
    return safe_divide(col("rejected"), col("documents"))


def is_above_reject_limit() -> Column:
    """Return whether `reject_rate` exceeds `MAX_REJECT_RATE`; false if there are no documents."""
    return coalesce(reject_rate() > MAX_REJECT_RATE, lit(False))


def rejects_by_reason(feed: DataFrame) -> DataFrame:
    """Count rejects by fetch date and reason, with their share of the day's documents and a sample `doc_seq`."""
    outcome_counts = (
        validate_feed(feed)
        .groupBy(utc_date("fetched_at").alias("fetch_date"), "reject_reason")
        .agg(count("*").alias("rejected"), F.min("doc_seq").alias("first_doc_seq"))
    )
    share = safe_divide(
        col("rejected"), F.sum("rejected").over(Window.partitionBy("fetch_date"))
    )
    rejects = outcome_counts.withColumn("share_of_day", share).filter(is_rejected())
    return rejects.select(
        "fetch_date", "reject_reason", "rejected", "share_of_day", "first_doc_seq"
    )


def _compute_load_counts(validated: DataFrame, *group_cols: str) -> DataFrame:
    """Compute load counts as if each group were loaded separately. Rejects are grouped under a null order ID."""
    valid_order_id = when(is_valid_order(), col("order_id")).alias("usable_id")
    per_order = validated.groupBy(*group_cols, valid_order_id).agg(
        count("*").alias("documents"),
        min_by(array_size(items_with_sku()), version_sort_key()).alias("lines"),
    )
    is_valid = col("usable_id").isNotNull()
    return per_order.groupBy(*group_cols).agg(
        coalesce_zero(F.sum("documents")).alias("documents"),
        coalesce_zero(F.sum(when(~is_valid, col("documents")))).alias("rejected"),
        coalesce_zero(F.sum(when(is_valid, col("documents") - 1))).alias("superseded"),
        count("usable_id").alias("orders"),
        coalesce_zero(F.sum(when(is_valid, col("lines")))).alias("fact_rows"),
    )


def _with_alerts(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {
            "reject_rate": reject_rate(),
            "reject_alert": is_above_reject_limit(),
            "empty_alert": col("fact_rows") == 0,
        }
    )


def compute_batch_counts(feed: DataFrame) -> DataFrame:
    """Return a one-row dry-run summary: rejected, superseded and retained documents, fact row count and alerts."""
    return _with_alerts(_compute_load_counts(validate_feed(feed)))


def hourly_alerts(feed: DataFrame) -> DataFrame:
    """Flag high reject rates and empty loads for each hour from the first fetch to the last, including gaps."""
    with_hour = feed.withColumn("hour", to_epoch_hour("fetched_at"))
    counts = (
        build_spine(with_hour, "hour")
        .join(_compute_load_counts(validate_feed(with_hour), "hour"), "hour", "left")
        .fillna(0)
    )
    return _with_alerts(counts).select(
        from_epoch_hour(col("hour")).alias("hour_start"),
        "documents",
        "rejected",
        "reject_rate",
        "fact_rows",
        "reject_alert",
        "empty_alert",
    )


def repairs_by_day(feed: DataFrame) -> DataFrame:
    """Count the values the loader imputes and the items it drops in the latest order versions, per order date."""
    orders = current_versions(validate_feed(feed)).withColumn("lines", items_with_sku())
    amount_missing = col("amount_missing")

    def count_lines_missing(field: str) -> Column:
        return F.sum(array_size(F.filter(col("lines")[field], isnull)))

    return orders.groupBy(utc_date("created_at").alias("order_date")).agg(
        count("*").alias("orders"),
        count_if(amount_missing & col("amount").isNotNull()).alias("amounts_computed"),
        count_if(amount_missing & col("amount").isNull()).alias("amounts_unknown"),
        F.sum(array_size("items") - array_size("lines")).alias("items_without_sku"),
        count_lines_missing("price").alias("lines_without_price"),
        count_lines_missing("qty").alias("lines_without_qty"),
    )


def find_conflicting_versions(feed: DataFrame) -> DataFrame:
    """Find orders whose latest documents tie on `created_at` but differ in content, so arrival order breaks the tie.

    Only fields written to the fact table are compared. They are hashed first to avoid shuffling large orders.
    """
    lines = transform(
        items_with_sku(),
        lambda item: item.withField("price", coalesce_zero(item["price"])),
    )
    content_hash = sha2(
        to_json(
            struct("user_id", "amount", "currency", "promo_code", lines.alias("lines"))
        ),
        256,
    )
    versions = (
        validate_feed(feed)
        .filter(is_valid_order())
        .groupBy("order_id", "created_at")
        .agg(
            count("*").alias("tied_documents"),
            count_distinct(unhex(content_hash)).alias("variants"),
            F.min("doc_seq").alias("kept_doc_seq"),
        )
    )
    return deduplicate_by_rank(
        versions, ["order_id"], -unix_micros("created_at")
    ).filter(col("variants") > 1)


def profile_late_arrivals(feed: DataFrame) -> DataFrame:
    """Count order versions by days behind the high-water mark, the latest order date seen before they arrived.

    An incremental run misses any version with a positive lag. `covered_share` is the fraction of all versions that a
    lookback window of that many days would capture.
    """
    arrivals = checkpoint(
        validate_feed(feed)
        .filter(is_valid_order())
        .groupBy("order_id", "created_at")
        .agg(F.min("fetched_at").alias("at"))
        .groupBy("at", utc_date("created_at").alias("order_date"))
        .agg(count("*").alias("versions"))
    )
    # The high-water mark can only advance when a date first appears, so one row per date is enough.
    # Each new value applies only to later arrivals.
    effective_from = timestamp_micros(unix_micros(F.min("at")) + 1)
    high_water_marks = (
        arrivals.groupBy("order_date")
        .agg(effective_from.alias("at"))
        .select("at", F.max("order_date").over(Window.orderBy("at")).alias("mark"))
        .distinct()
    )
    days_behind = greatest(datediff("mark", "order_date"), lit(0)).alias("days_behind")
    joined = as_of_join_by_hour(arrivals, high_water_marks, [], "at", "mark")
    lag_counts = joined.groupBy(days_behind).agg(F.sum("versions").alias("versions"))
    running_window = Window.orderBy("days_behind")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return lag_counts.withColumn(
        "covered_share",
        safe_divide(
            F.sum("versions").over(running_window), F.sum("versions").over(total_window)
        ),
    )
