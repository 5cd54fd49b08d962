"""Data quality and profiling queries over a directory of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcart.model import FACT_ORDER
from starcart.quality import constraints, feed, profiles
from starcart.quality.heavy_keys import find_heavy_hitters
from starcart.sources.tables import read_facts, read_for_parsing, read_mart


def dq_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents that a full load of the feed would reject, supersede and retain."""
    return feed.compute_batch_counts(read_for_parsing(spark, data_dir, "order_feed"))


def dq_rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected documents by fetch date and reason."""
    return feed.rejects_by_reason(read_for_parsing(spark, data_dir, "order_feed"))


def dq_hourly_run_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hourly fetches with a high reject rate or no output."""
    return feed.hourly_alerts(read_for_parsing(spark, data_dir, "order_feed"))


def dq_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the amounts, prices and quantities imputed by the loader, per order date."""
    return feed.repairs_by_day(read_for_parsing(spark, data_dir, "order_feed"))


def dq_conflicting_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose latest documents have the same timestamp but different content."""
    return feed.find_conflicting_versions(
        read_for_parsing(spark, data_dir, "order_feed")
    )


def dq_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order versions by how many days they arrive behind the high-water mark."""
    return feed.profile_late_arrivals(read_for_parsing(spark, data_dir, "order_feed"))


def dq_primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys in the three star schema tables."""
    return constraints.primary_key_violations(read_mart(spark, data_dir))


def dq_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact table user IDs and SKUs with no matching dimension row."""
    return constraints.orphan_keys(read_mart(spark, data_dir))


def dq_column_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check string columns against the warehouse length limits."""
    return constraints.column_limits(read_mart(spark, data_dir))


def dq_amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order versions whose amount differs from the sum of their lines."""
    return constraints.find_amount_mismatches(read_facts(spark, data_dir))


def profile_fact_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows per date, including dates with no data."""
    return profiles.date_coverage(read_facts(spark, data_dir))


def profile_star_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of every column in the star schema."""
    return profiles.column_profiles(read_mart(spark, data_dir))


def preview_fact_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten fact rows in sort-key order."""
    return profiles.preview(FACT_ORDER, read_facts(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter user IDs and SKUs in the fact table, using approximate counts."""
    return find_heavy_hitters(read_facts(spark, data_dir), ["user_id", "sku"])
