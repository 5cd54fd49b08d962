"""Previews and data profiling for the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from starcart.model import StarSchema, TableSpec
from starcart.operators.bins import build_spine
from starcart.operators.ranking import get_top_n

PREVIEW_ROWS = 10


def preview(spec: TableSpec, df: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first `limit` rows, ordered by sort key and then the other columns, with the total row count."""
    sort_cols = [
        *spec.sort_key,
        *[name for name in spec.columns if name not in spec.sort_key],
    ]
    return get_top_n(df, sort_cols, limit).withColumn(
        "total_rows", df.agg(count("*")).scalar()
    )


def date_coverage(facts: DataFrame) -> DataFrame:
    """Return daily counts from the first order date to the last, flagging dates with no data."""
    daily_counts = facts.groupBy("order_date").agg(
        count("*").alias("line_count"),
        count_distinct("order_id").alias("order_count"),
        count_distinct("user_id").alias("user_count"),
        count_distinct("sku").alias("sku_count"),
    )
    coverage = (
        build_spine(facts, "order_date")
        .join(daily_counts, "order_date", "left")
        .fillna(0)
    )
    return coverage.withColumn("is_missing", col("line_count") == 0)


def column_profiles(star: StarSchema) -> DataFrame:
    """Count rows, nulls, exact distinct values and loader placeholder values for every column of each table."""
    return reduce(
        DataFrame.unionByName,
        [_profile_columns(spec, df) for spec, df in star.with_specs()],
    )


def _profile_columns(spec: TableSpec, df: DataFrame) -> DataFrame:
    # Add a zero-weight row so that empty tables still appear in the report.
    padding_row = df.sparkSession.range(1).select(lit(0).alias("weight"))
    value_counts = (
        df.withColumn("weight", lit(1))
        .unionByName(padding_row, allowMissingColumns=True)
        .select(
            "weight",
            inline(array(*[_to_canonical_string(spec, name) for name in spec.columns])),
        )
        .groupBy("column_name", "value", "is_placeholder")
        .agg(F.sum("weight").alias("rows"))
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    return value_counts.groupBy(lit(spec.name).alias("table_name"), "column_name").agg(
        F.sum("rows").alias("row_count"),
        count_rows_where(col("value").isNull()).alias("null_count"),
        count("value").alias("distinct_count"),
        count_rows_where(col("is_placeholder")).alias("default_count"),
    )


def _to_canonical_string(spec: TableSpec, name: str) -> Column:
    """Build a struct of the column name, its value as a lossless string, and a placeholder flag.

    Timestamps use epoch microseconds, because local time is ambiguous for an hour when daylight saving time ends.
    """
    value = unix_micros(name) if spec.types[name] == "TIMESTAMP" else col(name)
    is_placeholder = (
        col(name).eqNullSafe(spec.placeholders[name])
        if name in spec.placeholders
        else lit(False)
    )
    return struct(
        lit(name).alias("column_name"),
        value.cast("string").alias("value"),
        is_placeholder.alias("is_placeholder"),
    )
