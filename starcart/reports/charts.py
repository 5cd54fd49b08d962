"""Dashboard datasets: one small dataset per chart, usable with any plotting tool."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, row_number, struct

from starcart.functions.money import coalesce_zero
from starcart.model import StarSchema
from starcart.reports.customers import country_shares, summarize_orders
from starcart.reports.products import top_products, top_skus
from starcart.reports.sales import (
    order_count_per_month,
    sales_by_day,
    units_histogram,
    value_histogram,
)
from starcart.sinks.curated import CuratedFolder
from starcart.workspace import store

CHART_SCHEMA = "chart STRING, position INT, label STRING, value DOUBLE"


def export_charts(spark: SparkSession, curated_dir: str, output_dir: str) -> DataFrame:
    """Write each chart's points to `output_dir`/charts/chart=NAME, overwriting the last export, and return all points.

    Fails before writing if a table is missing from the curated directory.
    """
    path = f"{output_dir}/charts"
    points = build_chart_points(CuratedFolder(spark, curated_dir).read())
    points.write.partitionBy("chart").mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).parquet(path)
    return spark.read.schema(CHART_SCHEMA).parquet(path).select(*points.columns)


def build_chart_points(star: StarSchema) -> DataFrame:
    """Build one row per data point for all charts. Scans the fact table twice, to aggregate by order and by SKU."""
    per_sku = star.fact_order.groupBy("sku").agg(
        F.sum("qty").alias("qty"), F.sum("line_total").alias("line_total")
    )
    summaries = store(summarize_orders(star.fact_order), "order_summaries")
    sku_totals = store(per_sku, "sku_totals")
    daily = _with_period_position(sales_by_day(summaries), "order_date")
    monthly = _with_period_position(order_count_per_month(summaries), "month_label")
    charts = [
        _points(
            daily,
            "order_date",
            daily_revenue=coalesce_zero("total_revenue"),
            daily_orders=col("total_orders"),
        ),
        _points(
            top_products(sku_totals, star.dim_product),
            "label",
            top_products=col("total_revenue"),
        ),
        _points(
            country_shares(star.dim_user, summaries),
            "country",
            country_revenue=col("total_revenue"),
            country_users=col("total_users"),
            country_orders=col("total_orders"),
            country_avg_order_value=col("avg_order_value"),
        ),
        _points(
            _with_bin_position(units_histogram(summaries)),
            "bin",
            items_histogram=col("order_count"),
        ),
        _points(
            _with_bin_position(value_histogram(summaries)),
            "bin",
            value_histogram=col("order_count"),
        ),
        _points(monthly, "month_label", monthly_orders=col("total_orders")),
        _points(top_skus(sku_totals), "sku", top_skus=col("total_qty")),
    ]
    return reduce(DataFrame.unionByName, charts)


def _points(report: DataFrame, label_col: str, **chart_values: Column) -> DataFrame:
    points = [
        struct(
            lit(chart).alias("chart"),
            "position",
            col(label_col).cast("string").alias("label"),
            value.cast("double").alias("value"),
        )
        for chart, value in chart_values.items()
    ]
    return report.select(inline(array(*points)))


def _with_period_position(report: DataFrame, period_col: str) -> DataFrame:
    """Number rows chronologically. The unpartitioned window is safe because there is only one row per day or month."""
    return report.withColumn("position", row_number().over(Window.orderBy(period_col)))


def _with_bin_position(bins: DataFrame) -> DataFrame:
    return bins.withColumn("position", col("bin") + 1)
