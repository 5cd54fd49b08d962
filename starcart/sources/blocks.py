"""Read text files of any size as rows of bounded size.

A file is represented as blocks: `file_id`, zero-based `block_no`, `block_count` and `content`. A small file is a single
block, and concatenating a large file's blocks in order reproduces its text exactly. For parsing, blocks are regrouped
into parts that end on record boundaries. Parts use the same parser as small files, so file size never affects results.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    isnotnull,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    substr,
    substring,
    when,
)

from starcart.sources.whole_files import file_id, max_whole_bytes, read_whole_files
from starcart.workspace import checkpoint

BLOCK_FIELDS = "block_no BIGINT, block_count BIGINT, content STRING"

Transform = Callable[[DataFrame], DataFrame]

_RUN_KEY = ["file_id", "start", "serial"]


def read_blocks(
    spark: SparkSession,
    paths: str | list[str],
    separator: str,
    include_empty: bool = True,
) -> DataFrame:
    """Read the files under `paths` as blocks. Large files are read in parallel and split after a `separator`."""
    max_bytes = max_whole_bytes(spark)
    small_files = _explode_blocks(
        read_whole_files(spark, paths, max_bytes, include_empty), array("content")
    )
    size = col("_metadata.file_size").alias("size")
    start = col("_metadata.file_block_start").alias("start")
    pieces = spark.read.text(paths, lineSep=separator, recursiveFileLookup=True).where(
        size > max_bytes
    )
    pieces = pieces.select(file_id(), size, start, col("value").cast("binary"))
    return (
        small_files
        if pieces.isEmpty()
        else small_files.unionByName(
            checkpoint(_reassemble_pieces(pieces, separator.encode()))
        )
    )


def split_into_blocks(
    files: DataFrame, separator: str, where: Column | None = None
) -> DataFrame:
    """Convert (`file_id`, `content`) rows to blocks. Only large files matching the optional `where` are split."""
    max_bytes = max_whole_bytes(files.sparkSession)
    should_split = (octet_length("content") > max_bytes) & (
        lit(True) if where is None else where
    )
    block_pattern = rf"(?s).{{1,{max_bytes // 16 + 1}}}+[^{separator}]*+[{separator}]?"
    block_contents = regexp_extract_all("content", lit(block_pattern), 0)
    return _explode_blocks(
        files, when(should_split, block_contents).otherwise(array("content"))
    )


def _explode_blocks(files: DataFrame, contents: Column) -> DataFrame:
    block_arrays = files.select("file_id", contents.alias("contents")).withColumn(
        "count", array_size("contents")
    )
    blocks = block_arrays.select(
        "file_id", "count", posexplode("contents").alias("index", "content")
    )
    return blocks.selectExpr(
        "file_id",
        "bigint(index) AS block_no",
        "bigint(count) AS block_count",
        "content",
    )


def _reassemble_pieces(pieces: DataFrame, separator: bytes) -> DataFrame:
    """Concatenate pieces into blocks in scan order, restoring the separators and BOM stripped by the line reader."""

    def concat_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch_no, batch in enumerate(batches):
            for split_key, group in batch.groupby(["file_id", "size", "start"]):
                yield pd.DataFrame(
                    [(*split_key, batch_no, separator.join(group["value"]) + separator)]
                )

    schema = "file_id STRING, size BIGINT, start BIGINT, serial BIGINT, text BINARY"
    raw_blocks = checkpoint(pieces.mapInPandas(concat_pieces, schema))
    file_window = Window.partitionBy("file_id")
    block_positions = raw_blocks.select(
        *_RUN_KEY, "size", length("text").alias("bytes")
    ).select(
        *_RUN_KEY,
        (row_number().over(file_window.orderBy("start", "serial")) - 1)
        .cast("bigint")
        .alias("block_no"),
        count("*").over(file_window).alias("block_count"),
        (col("size") - F.sum("bytes").over(file_window)).alias("missing"),
    )
    # Use the file size to infer whether the file started with a byte-order mark and ended with a separator.
    bom = when(
        (col("block_no") == 0) & (col("missing") > 0), codecs.BOM_UTF8
    ).otherwise(b"")
    extra_bytes = (
        is_last_block() & ~col("missing").isin(0, len(codecs.BOM_UTF8))
    ).cast("int")
    content = (
        concat(bom, substring("text", 1, length("text") - extra_bytes))
        .cast("string")
        .alias("content")
    )
    return raw_blocks.join(block_positions, _RUN_KEY).select(
        "file_id", "block_no", "block_count", content
    )


def parse_in_parts(blocks: DataFrame, split: Transform, parse: Transform) -> DataFrame:
    """Apply `parse` to all files and checkpoint the results. Large files are first `split` into parts.

    A part has `file_id`, `content` and `rows_before`, the file's record count in earlier parts if `split` tracks it.
    `parse` must preserve `file_id` and emit a row for a part with null content.
    """
    is_single_block = col("block_count") == 1
    # Pass large files through with null content, so that the same scan also detects whether any exist.
    first_pass = blocks.where(col("block_no") == 0).select(
        struct(col("file_id").alias("id"), is_single_block.alias("is_whole")).alias(
            "file_id"
        ),
        when(is_single_block, col("content")).alias("content"),
        lit(0).cast("bigint").alias("rows_before"),
    )
    parsed_df = checkpoint(parse(first_pass))
    small_file_results = parsed_df.where("file_id.is_whole").withColumn(
        "file_id", col("file_id.id")
    )
    if not parsed_df.where("NOT file_id.is_whole").count():
        return small_file_results
    return small_file_results.unionByName(
        checkpoint(parse(split(checkpoint(blocks.where(~is_single_block)))))
    )


def block_window() -> WindowSpec:
    return Window.partitionBy("file_id").orderBy("block_no")


def is_last_block() -> Column:
    return col("block_no") == col("block_count") - 1


def sum_preceding_blocks(value: Column | str) -> Column:
    """Sum `value` over the preceding blocks of the same file."""
    return coalesce(
        F.sum(value).over(block_window().rowsBetween(Window.unboundedPreceding, -1)),
        lit(0),
    )


def regroup(blocks: DataFrame, split_points: DataFrame) -> DataFrame:
    """Regroup the files in `split_points` into parts: `file_id`, `part_no`, `is_last` and the `text` between splits.

    `split_points` has one row per block, where `cut` is the byte offset of the split, or null if no record ends in it.
    """
    numbered_splits = split_points.select(
        "file_id",
        "block_no",
        "cut",
        sum_preceding_blocks(isnotnull("cut").cast("int")).alias("cuts_before"),
    )
    text = col("content").cast("binary")
    offset = col("cut")
    segments = when(offset.isNull(), array(text)).otherwise(
        array(substring(text, 1, offset), substr(text, offset + 1))
    )
    sorted_segments = sort_array(
        collect_list(struct("block_no", col("side").cast("string").alias("text")))
    )
    is_last = is_last_block() & (offset.isNull() | (col("index") == 1))
    return (
        blocks.join(numbered_splits, ["file_id", "block_no"])
        .select("*", posexplode(segments).alias("index", "side"))
        .groupBy("file_id", (col("cuts_before") + col("index")).alias("part_no"))
        .agg(
            array_join(sorted_segments["text"], "").alias("text"),
            F.max(is_last).alias("is_last"),
        )
    )
