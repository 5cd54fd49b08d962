"""Data mining and ML queries over a directory of landing tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring

from starcart.insights.accounts import group_accounts_by_email
from starcart.insights.baskets import (
    compute_product_centrality,
    find_frequent_product_sets,
)
from starcart.insights.categories import predict_categories
from starcart.insights.prices import estimate_prices
from starcart.insights.recommendations import recommend
from starcart.sources.tables import read_facts, read_table

# Purchases on or after this date are held out of training and used to evaluate the recommendations.
HOLDOUT_START = dt.date(2025, 2, 1)


def link_duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user ids by shared email address across current accounts and all historical extracts."""
    accounts = read_table(spark, data_dir, "user_accounts")
    return group_accounts_by_email(
        accounts.unionByName(
            read_table(spark, data_dir, "user_extracts").drop("extracted_at")
        )
    )


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all sets of products that are frequently ordered together."""
    return find_frequent_product_sets(read_facts(spark, data_dir))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph."""
    return compute_product_centrality(read_facts(spark, data_dir))


def predict_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every named product, holding SKUs that end in 0, 1 or 2 out of training."""
    held_out = substring("sku", -1, 1).isin("0", "1", "2")
    return predict_categories(read_table(spark, data_dir, "product_catalog"), held_out)


def impute_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the unit price per SKU, currency and month, holding order ids that end in 0 out of training."""
    return estimate_prices(
        read_facts(spark, data_dir), held_out=col("order_id").endswith("0")
    )


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff_date: dt.date | None = HOLDOUT_START
) -> DataFrame:
    """Recommend ten products that each buyer is likely to order next."""
    return recommend(read_facts(spark, data_dir), cutoff_date)
