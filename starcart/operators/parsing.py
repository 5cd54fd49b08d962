"""Strict JSON parsing of text columns, without repeated evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnull,
    lit,
    octet_length,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
)

from starcart.operators.oversized_json import MAX_NUMBER_LENGTH, trim_oversized_json


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, but evaluate each expensive expression only once.

    Predicate pushdown inlines a derived column's expression into filters, which would re-parse every document for
    each condition. Emitting the columns from a generator blocks the pushdown.
    """
    passthrough_columns = [name for name in df.columns if name not in columns]
    return df.withColumns(columns).selectExpr(
        *passthrough_columns, f"inline(array(struct({', '.join(columns)})))"
    )


def with_parsed_json(df: DataFrame, text_column: str, output_column: str) -> DataFrame:
    """Parse `text_column` into VARIANT `output_column`, which is null unless the text is exactly one strict JSON value.

    Only long texts that fail to parse are trimmed and retried, since they may be valid but exceed Spark's limits.
    """
    text = col(text_column)
    parsed = _with_strict_json(df, text, "_as_sent")
    retry_text = when(
        isnull("_as_sent") & (octet_length(text) > MAX_NUMBER_LENGTH), text
    )
    trimmed = parsed.withColumn("_trimmed", trim_oversized_json(retry_text))
    reparsed = _with_strict_json(trimmed, col("_trimmed"), "_as_trimmed")
    value = coalesce("_as_sent", "_as_trimmed")
    return with_columns_once(reparsed, {output_column: value}).drop(
        "_as_sent", "_trimmed", "_as_trimmed"
    )


def _with_strict_json(df: DataFrame, text: Column, output_column: str) -> DataFrame:
    """Parse JSON and reject trailing content, which Spark's parser would otherwise ignore.

    The text is wrapped in an array with its own hash appended as a sentinel. The sentinel is parsed as the second
    element only if the text is exactly one complete value.
    """
    sentinel = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    value = when(
        try_variant_get("_sealed", "$[1]", "bigint") == sentinel,
        variant_get("_sealed", "$[0]", "variant"),
    )
    return (
        df.withColumn("_sealed", wrapped)
        .withColumn(output_column, value)
        .drop("_sealed")
    )
