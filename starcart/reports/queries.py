"""Report queries over a directory of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcart.reports import charts, customers, products, sales
from starcart.sinks.curated import CuratedFolder
from starcart.sources.tables import read_facts, read_mart, read_table
from starcart.workspace import make_scratch_path


def report_sales_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, line count, revenue and average order value per date."""
    return sales.sales_by_day(read_facts(spark, data_dir))


def orders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders per calendar month."""
    return sales.order_count_per_month(read_facts(spark, data_dir))


def order_count_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders per calendar month as `total_order_count`, oldest first."""
    return sales.order_count_per_month(read_facts(spark, data_dir)).toDF(
        "month_label", "total_order_count"
    )


def report_order_last_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp of each order's latest stored version."""
    return sales.last_updates(read_facts(spark, data_dir))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count, total units and value of each order."""
    return sales.totals_per_order(read_facts(spark, data_dir))


def histogram_items_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of units per order."""
    return sales.units_histogram(read_facts(spark, data_dir))


def histogram_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of order values."""
    return sales.value_histogram(read_facts(spark, data_dir))


def report_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and revenue per product, ranked within each category."""
    return products.products_by_category(
        read_facts(spark, data_dir), read_table(spark, data_dir, "mart_dim_product")
    )


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return products.top_products(
        read_facts(spark, data_dir), read_table(spark, data_dir, "mart_dim_product")
    )


def top_skus_by_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten SKUs by units sold."""
    return products.top_skus(read_facts(spark, data_dir))


def discounts_against_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute discounts per SKU relative to the list price at order time."""
    return products.discounts_by_sku(
        read_facts(spark, data_dir), read_table(spark, data_dir, "product_extracts")
    )


def report_users_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user count, order count, revenue and average order value per country."""
    return customers.users_by_country(
        read_table(spark, data_dir, "mart_dim_user"), read_facts(spark, data_dir)
    )


def country_user_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by revenue, with each country's share of users."""
    summaries = customers.summarize_orders(read_facts(spark, data_dir))
    return customers.country_shares(
        read_table(spark, data_dir, "mart_dim_user"), summaries
    )


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for user cohorts defined by first-order month."""
    return customers.cohort_retention(read_facts(spark, data_dir))


def export_chart_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart to a scratch curated directory, export all chart points from it, and return them."""
    curated = CuratedFolder(spark, make_scratch_path(spark, "curated"))
    curated.write(read_mart(spark, data_dir))
    return charts.export_charts(
        spark, curated.path, make_scratch_path(spark, "dashboard")
    )
