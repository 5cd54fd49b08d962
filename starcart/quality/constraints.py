"""The constraints that the star schema declares but storage does not enforce."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    octet_length,
    struct,
    when,
)

from starcart.functions.money import money_sum, coalesce_zero
from starcart.model import MONEY_TOTAL, StarSchema, TableSpec
from starcart.operators.skew import lookup_join


def primary_key_violations(star: StarSchema) -> DataFrame:
    """Every key that a table holds more than once. `distinct_rows` is 1 where the rows are plain copies."""
    return reduce(
        DataFrame.unionByName,
        [_find_duplicate_keys(spec, rows) for spec, rows in star.with_specs()],
    )


def _find_duplicate_keys(spec: TableSpec, rows: DataFrame) -> DataFrame:
    first, second, *_ = [*map(col, spec.primary_key), lit(None).cast("string")]
    return (
        rows.groupBy(*spec.columns)
        .count()
        .groupBy(*spec.primary_key)
        .agg(F.sum("count").alias("row_count"), count("*").alias("distinct_rows"))
        .filter(col("row_count") > 1)
        .select(
            lit(spec.name).alias("table_name"),
            first.alias("key_1"),
            second.alias("key_2"),
            "row_count",
            "distinct_rows",
        )
    )


def orphan_keys(star: StarSchema) -> DataFrame:
    """Users and skus that facts point to but the dimensions lack, with the business they touch."""
    users = _find_orphan_keys(star.fact_order, star.dim_user, "user_id")
    return users.unionByName(
        _find_orphan_keys(star.fact_order, star.dim_product, "sku")
    )


def _find_orphan_keys(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    return (
        lookup_join(facts, dimension.select(key).distinct(), key, "left_anti")
        .groupBy(lit(key).alias("key_column"), col(key).alias("key_value"))
        .agg(
            count("*").alias("line_count"),
            count_distinct("order_id").alias("order_count"),
            money_sum("line_total").alias("revenue"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
        )
    )


def column_limits(star: StarSchema) -> DataFrame:
    """Each text column against the length that the warehouse allows, in UTF-8 bytes. One scan per table."""
    return reduce(
        DataFrame.unionByName,
        [_profile_column_lengths(spec, rows) for spec, rows in star.with_specs()],
    )


def _profile_column_lengths(spec: TableSpec, rows: DataFrame) -> DataFrame:
    cells = [
        struct(
            lit(name).alias("column_name"),
            lit(limit).alias("limit_bytes"),
            octet_length(name).alias("bytes"),
            when(octet_length(name) > limit, col(name)).alias("too_long"),
        )
        for name, limit in spec.byte_limits.items()
    ]
    # A row of nulls changes no figure, and gives an empty table its lines in the report.
    padded = rows.unionByName(
        rows.sparkSession.range(1).select(), allowMissingColumns=True
    )
    return (
        padded.select(inline(array(*cells)))
        .groupBy(lit(spec.name).alias("table_name"), "column_name", "limit_bytes")
        .agg(
            F.max("bytes").alias("max_bytes"),
            count("too_long").alias("rows_over"),
            count_distinct("too_long").alias("values_over"),
        )
    )


def find_amount_mismatches(facts: DataFrame) -> DataFrame:
    """Stored order versions whose amount is not the sum of their lines, and how many lines lack a price."""
    unpriced = (coalesce_zero("price") == 0) | col("line_total").isNull()
    amount = F.max("amount")
    lines_total = coalesce_zero(money_sum("line_total"))
    return (
        facts.groupBy("order_id", "created_at")
        .agg(
            amount.alias("amount"),
            lines_total.alias("lines_total"),
            (amount - lines_total).cast(MONEY_TOTAL).alias("difference"),
            count("*").alias("line_count"),
            count_if(unpriced).alias("unpriced_lines"),
        )
        .filter(col("difference") != 0)
    )
