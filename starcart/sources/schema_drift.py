"""Handle schema drift in order documents: added fields, removed fields and type changes."""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    flatten,
    inline,
    lit,
    map_entries,
    map_keys,
    struct,
    transform,
    try_element_at,
)

from starcart.functions.json_values import as_array, as_map, json_type
from starcart.functions.times import month_label, utc_date
from starcart.operators.parsing import with_columns_once
from starcart.sources.order_feed import parse_feed_documents
from starcart.workspace import session_settings

_RESERVED_COLUMNS = ("doc_seq", "batch")


def _parse_json_objects(feed: DataFrame) -> DataFrame:
    """Return feed rows whose payload is a JSON object, with its top-level keys and values in the `fields` map."""
    parsed_df = with_columns_once(
        parse_feed_documents(feed), {"fields": as_map(col("document"))}
    )
    return parsed_df.filter(col("fields").isNotNull()).select(
        "doc_seq", "fetched_at", "fields"
    )


def _get_field(key: str) -> Column:
    return try_element_at("fields", lit(key))


def field_history(feed: DataFrame) -> DataFrame:
    """Return document counts and first and last seen times for each order, metadata and item field, by JSON type."""

    def describe_fields(scope: str, fields: Column) -> Column:
        field_types = transform(
            map_entries(fields),
            lambda entry: struct(
                lit(scope).alias("scope"),
                entry["key"].alias("field_name"),
                json_type(entry["value"]).alias("json_type"),
            ),
        )
        return coalesce(field_types, array())

    item_fields = flatten(
        transform(
            as_array(_get_field("items")),
            lambda item: describe_fields("item", as_map(item)),
        )
    )
    document_fields = concat(
        describe_fields("order", col("fields")),
        describe_fields("metadata", as_map(_get_field("metadata"))),
        coalesce(array_distinct(item_fields), array()),
    )
    return (
        _parse_json_objects(feed)
        .select("fetched_at", inline(document_fields))
        .groupBy("scope", "field_name", "json_type")
        .agg(
            count("*").alias("documents"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


@dataclass(frozen=True)
class AlignedDocuments:
    """Documents from all batches in one table, with a mapping from top-level keys to column names."""

    table: DataFrame
    columns: dict[str, str]

    def field(self, key: str) -> Column:
        """Return the VARIANT value of `key`, or null where it is missing, even if no document has it."""
        return (
            col(self.columns[key]) if key in self.columns else lit(None).cast("variant")
        )


def align_batches(feed: DataFrame, output_dir: str) -> AlignedDocuments:
    """Combine the monthly batches of the feed by field name.

    Writes `batch_fields`, which lists the fields in each batch, and `documents`, which has a column for every field in
    any batch. Fields are stored as VARIANT, so type changes need no migration and lose no data.
    """
    spark = feed.sparkSession
    documents = _parse_json_objects(feed).withColumn(
        "batch", month_label(utc_date("fetched_at"))
    )

    batch_fields = documents.select(
        "batch", explode(map_keys("fields")).alias("field_name")
    )
    batch_fields = batch_fields.groupBy("batch", "field_name").agg(
        count("*").alias("documents")
    )
    batch_fields.write.mode("overwrite").parquet(f"{output_dir}/batch_fields")
    field_names = (
        spark.read.schema(batch_fields.schema)
        .parquet(f"{output_dir}/batch_fields")
        .select("field_name")
        .distinct()
    )
    columns = {key: _column_name(key) for (key,) in sorted(field_names.collect())}

    aligned_df = documents.select(
        *_RESERVED_COLUMNS,
        *[_get_field(key).alias(name) for key, name in columns.items()],
    )
    # Variant shredding would store integers as decimals in any field that also has fractional values.
    with session_settings(spark, {"spark.sql.variant.writeShredding.enabled": "false"}):
        aligned_df.write.mode("overwrite").parquet(f"{output_dir}/documents")
    return AlignedDocuments(
        spark.read.schema(aligned_df.schema).parquet(f"{output_dir}/documents"), columns
    )


def _column_name(key: str) -> str:
    """Return a safe key as is. Sanitize others and add a hash, as column names ignore case and restrict punctuation."""
    if re.fullmatch(r"[a-z][a-z0-9_]*", key) and key not in _RESERVED_COLUMNS:
        return key
    return f"field_{re.sub(r'[^a-z0-9]+', '_', key.lower())}_{hashlib.sha256(key.encode()).hexdigest()[:8]}"
