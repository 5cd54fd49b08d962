"""Parse and audit order files, each containing one JSON array of documents.

A file is accepted only if its entire content is valid, so a truncated download yields no documents. Files are passed
in as the blocks read by `array_parts`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    every,
    lit,
    octet_length,
    posexplode_outer,
    sha2,
    struct,
    when,
)

from starcart.functions.json_values import as_array, as_money, as_struct, as_string
from starcart.operators.parsing import with_columns_once, with_parsed_json
from starcart.operators.skew import aggregate_for_skew_join
from starcart.sources.array_parts import split_array_blocks, cut_arrays
from starcart.sources.blocks import Transform, parse_in_parts
from starcart.sources.whole_files import report_unreadable

FILE_ARRIVAL_COLUMNS = ("file_id", "doc_no")


def _with_elements(parts: DataFrame) -> DataFrame:
    """Add `is_json` and `elements`. The latter is null unless the part is a single, strictly valid JSON array."""
    parsed_df = with_parsed_json(parts, "content", "_value")
    value = col("_value")
    return with_columns_once(
        parsed_df, {"is_json": value.isNotNull(), "elements": as_array(value)}
    ).drop("_value")


def parse_file_documents(
    blocks: DataFrame, transform: Transform = lambda documents: documents
) -> DataFrame:
    """Explode each array into rows of `file_id`, one-based `doc_no` and parsed `document`, then apply `transform`.

    An unreadable file yields one row with a null `doc_no`. If it is a single block, `unreadable_content` holds its text.
    """
    is_unreadable = col("elements").isNull()
    doc_no = (col("rows_before") + col("index") + 1).cast("int")

    def parse_parts(parts: DataFrame) -> DataFrame:
        return transform(
            _with_elements(parts)
            .filter(is_unreadable | (array_size("elements") > 0))
            .withColumn("unreadable_content", when(is_unreadable, col("content")))
            .select("*", posexplode_outer("elements").alias("index", "document"))
            .select("file_id", doc_no.alias("doc_no"), "document", "unreadable_content")
        )

    return parse_in_parts(blocks, cut_arrays, parse_parts)


def list_documents(blocks: DataFrame, strict: bool = False) -> DataFrame:
    """Return one row per document in the readable files, without applying validation or defaults.

    Unreadable files log a warning, or raise an error if `strict` is set.
    """
    fields = as_struct(
        col("document"),
        "order_id",
        "user_id",
        "currency",
        "created_at",
        "amount",
        "items",
    )
    raw_order = col("sent")

    def extract_fields(documents: DataFrame) -> DataFrame:
        return documents.withColumn("sent", fields).select(
            *FILE_ARRIVAL_COLUMNS,
            as_string(raw_order["order_id"]).alias("order_id"),
            as_string(raw_order["user_id"]).alias("user_id"),
            as_string(raw_order["currency"]).alias("currency"),
            as_string(raw_order["created_at"]).alias("created_text"),
            as_money(raw_order["amount"]).alias("amount"),
            array_size(as_array(raw_order["items"])).alias("item_count"),
        )

    parsed_df = parse_file_documents(blocks, extract_fields)
    report_unreadable(parsed_df.filter(col("doc_no").isNull()), "order", strict)
    return parsed_df.filter(col("doc_no").isNotNull())


def audit_files(files: DataFrame) -> DataFrame:
    """Report each file's status, document count, size and, for duplicates, the first file with identical content.

    Status, size and SHA-256 are computed in one pass. Duplicates are matched by digest to avoid shuffling content.
    """
    file_metadata = struct(
        "file_id",
        coalesce(sha2("content", 256), col("file_id").cast("string")).alias("digest"),
        coalesce(octet_length("content"), lit(0)).cast("bigint").alias("size_bytes"),
    )
    parts = parse_in_parts(
        split_array_blocks(files.withColumn("file_id", file_metadata)),
        cut_arrays,
        lambda parts: _with_elements(parts).select(
            "file_id", "is_json", array_size("elements").alias("documents")
        ),
    )
    document_count = F.sum("documents")
    status = (
        when(~every("is_json"), "malformed")
        .when(document_count.isNull(), "not_array")
        .when(document_count == 0, "empty")
        .otherwise("ok")
    )
    file_statuses = parts.groupBy("file_id").agg(
        status.alias("status"), document_count.alias("document_count")
    )
    originals = aggregate_for_skew_join(
        parts.select("file_id.*"), "digest", original=F.min("file_id")
    )
    copy_of = when(col("original") < col("file_id"), col("original")).alias("copy_of")
    joined_df = file_statuses.select("file_id.*", "status", "document_count").join(
        originals, "digest"
    )
    return joined_df.select(
        "file_id", "status", "document_count", "size_bytes", copy_of
    )
