"""Read the raw copies saved by earlier runs for reprocessing."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    regexp_extract,
    sha2,
    struct,
)

from starcart.formats import JSON_OPTIONS
from starcart.sources.blocks import BLOCK_FIELDS
from starcart.sources.order_feed import FEED_SCHEMA

_SNAPSHOT_PATH_PATTERN = r"/snapshot=([^/]+)/[^/]+$"


def read_raw_copies(spark: SparkSession, path: str) -> DataFrame:
    """Read either feed rows or order file blocks from one raw copy or an entire raw directory.

    Each copy of a file is treated as a separate file. Its `file_id` is a struct of the original ID as `number` (if
    numeric) and `name`, plus its `snapshot`, so that ties are broken by the lower file ID and then the earlier run.
    """
    reader = spark.read.schema(f"{FEED_SCHEMA}, file_id STRING, {BLOCK_FIELDS}")
    raw_df = reader.options(
        mode="FAILFAST", recursiveFileLookup=True, **JSON_OPTIONS
    ).json(path)
    has_feed, has_files = raw_df.agg(
        count_if(isnull("file_id")), count("file_id")
    ).first()
    if has_feed and has_files:
        raise ValueError(
            f"{path} has copies of both feeds and order files; load each kind on its own."
        )
    if has_feed:
        return raw_df.select("doc_seq", "fetched_at", "payload")
    file_id = struct(
        col("file_id").try_cast("bigint").alias("number"),
        col("file_id").alias("name"),
        regexp_extract("_metadata.file_path", _SNAPSHOT_PATH_PATTERN, 1).alias(
            "snapshot"
        ),
    )
    return raw_df.select(file_id.alias("file_id"), "block_no", "block_count", "content")


def compute_content_digests(blocks: DataFrame) -> DataFrame:
    """Compute `content_sha256` for each `file_id`. A large file is hashed block by block in a single task."""

    def hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in batches for row in zip(batch["file_id"], batch["content"])
        )
        for file_id, file_blocks in groupby(rows, key=lambda row: row[0]):
            hasher = hashlib.sha256()
            for _, content in file_blocks:
                hasher.update(content.as_buffer())
            yield pa.record_batch(
                {"file_id": pa.array([file_id]), "content_sha256": [hasher.hexdigest()]}
            )

    is_single_block = col("block_count") == 1
    text = coalesce("content", lit(""))
    small_file_digests = blocks.filter(is_single_block).select(
        "file_id", sha2(text, 256).alias("content_sha256")
    )
    large_file_blocks = (
        blocks.filter(~is_single_block)
        .repartition("file_id")
        .sortWithinPartitions("file_id", "block_no")
    )
    return small_file_digests.unionByName(
        large_file_blocks.mapInArrow(hash_files, small_file_digests.schema)
    )
