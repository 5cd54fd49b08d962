"""Split large JSON array files into smaller arrays, so that no task has to read or hold an entire file.

A block may start inside a string and at any nesting depth, so element boundaries cannot be found from the block alone.
Each block's statistics are therefore computed for both cases: starting outside a string and starting inside one.
Running sums over those statistics then determine which case applies and the block's starting depth. They also detect
files that are not arrays, are truncated or have unbalanced quotes. Such files are rejected without being reassembled.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    every,
    get,
    isnotnull,
    lit,
    pandas_udf,
    regexp_replace,
    when,
)

from starcart.functions.json_values import as_array
from starcart.operators.parsing import with_parsed_json
from starcart.sources.blocks import (
    split_into_blocks,
    is_last_block,
    read_blocks,
    regroup,
    sum_preceding_blocks,
)
from starcart.workspace import checkpoint

_BLOCK_STATS_SCHEMA = "quotes BIGINT, nestings ARRAY<STRUCT<rise: BIGINT, lowest: BIGINT, cut: INT, is_clean: BOOLEAN>>"

_ARRAY_START_PATTERN = r"\A[ \t\r\n]*+\["
_VALID_UNQUOTED_BYTES = b'{}[],:" \t\r\n0123456789+-.Etruefalsn'

# Matches what may follow an element: a comma before the next element, or the end of the array.
_ELEMENT_BOUNDARY_PATTERN = r"\A[ \t\r\n]*+(?:,(?![ \t\r\n]*+\])|(?=\]))"


def read_array_blocks(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read the JSON files under `paths` as blocks split after a closing brace."""
    return read_blocks(spark, paths, "}")


def split_array_blocks(files: DataFrame) -> DataFrame:
    """Split large JSON arrays held as (`file_id`, `content`) rows into blocks, breaking after a closing brace."""
    return split_into_blocks(
        files, "}", where=col("content").rlike(_ARRAY_START_PATTERN)
    )


def cut_arrays(blocks: DataFrame) -> DataFrame:
    """Return parts whose `content` is an array of consecutive elements. An invalid file yields one null-content part."""
    split_points = checkpoint(_find_split_points(blocks))
    arrays = _wrap_as_arrays(
        checkpoint(regroup(blocks, split_points.where("may_be_array")))
    )
    offsets = checkpoint(_compute_valid_part_offsets(arrays))
    invalid_files = (
        split_points.where(col("block_no") == 0)
        .select("file_id")
        .join(offsets, "file_id", "left_anti")
    )
    valid_parts = arrays.join(offsets, ["file_id", "part_no"]).drop("part_no")
    return valid_parts.unionByName(invalid_files, allowMissingColumns=True)


def _compute_block_stats() -> Column:
    """Compute a block's quote count, and its nesting statistics for starting outside and inside a string.

    The nesting statistics are the net depth change, the minimum depth after a closing brace, the first offset where
    that minimum occurs, and whether all characters outside strings are allowed in JSON.
    """
    is_valid_byte = np.isin(np.arange(256), list(_VALID_UNQUOTED_BYTES))

    # Both functions are nested so they are serialized with the task, and executors do not need this package installed.
    def scan_block(text: bytes) -> tuple[int, list[dict]]:
        chars = np.frombuffer(
            text.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8
        )
        quote_counts = np.cumsum(chars == ord('"'), dtype=np.int32)
        is_closing_brace = chars == ord("}")
        depth_deltas = ((chars == ord("{")) | (chars == ord("["))).astype(np.int8) - (
            is_closing_brace | (chars == ord("]"))
        )
        nesting_stats = []
        for outside_string in (quote_counts % 2 == 0, quote_counts % 2 == 1):
            depth = np.cumsum(depth_deltas * outside_string, dtype=np.int32)
            brace_positions = np.flatnonzero(is_closing_brace & outside_string)
            min_pos = (
                brace_positions[depth[brace_positions].argmin()]
                if len(brace_positions)
                else None
            )
            split_candidate = (
                {"lowest": None, "cut": None}
                if min_pos is None
                else {"lowest": depth[min_pos], "cut": min_pos + 1}
            )
            nesting_stats.append(
                {
                    "rise": depth[-1],
                    **split_candidate,
                    "is_clean": is_valid_byte[chars[outside_string]].all(),
                }
            )
        return quote_counts[-1], nesting_stats

    def scan_batch(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(scan_block, texts), columns=["quotes", "nestings"])

    return pandas_udf(scan_batch, _BLOCK_STATS_SCHEMA)(col("content").cast("binary"))


def _find_split_points(blocks: DataFrame) -> DataFrame:
    """Find each block's split offset (`cut`) after a top-level element, if any, and whether its file `may_be_array`."""
    has_valid_start = (col("block_no") > 0) | col("content").rlike(_ARRAY_START_PATTERN)
    block_stats = blocks.withColumns(
        {"opens_well": has_valid_start, "measures": _compute_block_stats()}
    ).drop("content")
    quotes_before = col("quotes_before")
    start_depth = sum_preceding_blocks("nesting.rise")
    min_depth = start_depth + col("nesting.lowest")
    is_balanced = ((quotes_before + col("measures.quotes")) % 2 == 0) & (
        start_depth + col("nesting.rise") == 0
    )
    has_valid_end = ~is_last_block() | is_balanced
    is_valid_block = (
        col("opens_well")
        & col("nesting.is_clean")
        & coalesce(min_depth >= 1, lit(True))
        & has_valid_end
    )
    return (
        block_stats.withColumn("quotes_before", sum_preceding_blocks("measures.quotes"))
        .withColumn(
            "nesting", get("measures.nestings", (quotes_before % 2).cast("int"))
        )
        .select(
            "file_id",
            "block_no",
            when(min_depth == 1, col("nesting.cut")).alias("cut"),
            is_valid_block.alias("fits"),
        )
        .withColumn("may_be_array", every("fits").over(Window.partitionBy("file_id")))
    )


def _wrap_as_arrays(parts: DataFrame) -> DataFrame:
    """Replace the comma at each split point with brackets. A file is valid if and only if all resulting parts are."""
    text = col("text")
    prefixed_text = when(col("part_no") == 0, text).when(
        text.rlike(_ELEMENT_BOUNDARY_PATTERN),
        regexp_replace(text, _ELEMENT_BOUNDARY_PATTERN, "["),
    )
    content = concat(prefixed_text, when(col("is_last"), "").otherwise("]"))
    return parts.select("file_id", "part_no", content.alias("content"))


def _compute_valid_part_offsets(arrays: DataFrame) -> DataFrame:
    """For each part of a valid file, count the elements in the preceding parts."""
    file_window = Window.partitionBy("file_id")
    return (
        with_parsed_json(arrays, "content", "value")
        .select("file_id", "part_no", array_size(as_array(col("value"))).alias("rows"))
        .withColumn(
            "rows_before",
            F.sum("rows").over(file_window.orderBy("part_no")) - col("rows"),
        )
        .withColumn("is_valid", every(isnotnull("rows")).over(file_window))
        .where("is_valid")
        .select("file_id", "part_no", "rows_before")
    )
