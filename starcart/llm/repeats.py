"""Exact substring deduplication: remove every long repeated byte string, as a corpus-wide suffix array would.

Repeatedly sorting one row per byte would shuffle a hundred times the corpus size. Instead, suffixes are bucketed so
that all occurrences of a repeat share a bucket, and only the unresolved suffixes are sorted:

1. `anchors` splits the windows into segments. A segment with a unique core cannot contain a repeat.
2. Identical segments are deduplicated and counted, so a passage with a million copies is sorted once.
3. The distinct segments of each core go through `prefix_doubling`, with their shared core omitted.

The task is from Lee et al., "Deduplicating Training Data Makes Language Models Better" (ACL 2022).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    length,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starcart.llm.anchors import WindowShape, split_into_segments
from starcart.llm.arrays import lengths_to_offsets, get_bytes_and_offsets
from starcart.llm.columns import digest, text_bytes
from starcart.llm.prefix_doubling import find_repeated_positions
from starcart.operators.skew import aggregate_for_skew_join
from starcart.workspace import store

_LOCATION_FIELDS = ("start", "windows", "lead", "repeats")
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_ROWS_PER_BATCH = 1 << 14


def remove_repeated_substrings(
    docs: DataFrame, min_length: int = 200, segments_per_task: int = 8_000
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that occurs more than once in the corpus.

    Returns `doc_id`, `n_bytes`, `removed` (maximal spans as `start` and `end` byte offsets) and `kept`, which is binary
    because a span may end inside a character. All occurrences are removed, including overlapping ones, and matches
    never cross document boundaries. Each task sorts up to about `segments_per_task` segments; a core with more than
    one task's share is split across tasks.

    Null text is treated as empty. Each row is a separate document regardless of id, so duplicate rows match each other.
    Empty input returns no rows. Cores and texts are compared by 128-bit digest, and a core's flanks byte for byte.
    """
    shape = WindowShape(min_length)
    texts = docs.select(
        col("doc_id").cast("long"),
        digest(text_bytes()).alias("key"),
        text_bytes().alias("bytes"),
    )
    long_texts = texts.filter(length("bytes") >= min_length).select("key", "bytes")

    segments = store(_segment_texts(long_texts, shape), "segments")
    occurrences = store(
        _read_segments(
            long_texts.join(_find_shared_core_segments(segments), "key"), shape
        ),
        "occurrences",
    )
    spans = _find_repeated_spans(occurrences, shape, segments_per_task).unionByName(
        _find_duplicate_text_spans(segments)
    )
    spans_by_text = spans.groupBy("key").agg(
        sort_array(collect_set(struct("start", "end"))).alias("spans")
    )
    texts_with_spans = texts.join(
        store(spans_by_text, "repeated_spans"), "key", "left"
    ).drop("key")
    return texts_with_spans.mapInArrow(
        _remove_spans, f"doc_id long, n_bytes long, removed {_SPANS_TYPE}, kept binary"
    )


def _segment_texts(texts: DataFrame, shape: WindowShape) -> DataFrame:
    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = get_bytes_and_offsets(batch["bytes"])
            sizes = np.diff(offsets)
            for text_idx, *columns in split_into_segments(data, offsets, shape):
                yield pa.record_batch(
                    [batch["key"].take(text_idx), sizes[text_idx], *columns],
                    ["key", *column_names],
                )

    column_names = ["size", *_LOCATION_FIELDS, "core_hash"]
    return texts.mapInArrow(
        segment_batches,
        ", ".join(["key binary", *[f"{name} long" for name in column_names]]),
    )


def _find_duplicate_text_spans(segments: DataFrame) -> DataFrame:
    """Return a full-length span for each text that appears in more than one row."""
    text_counts = (
        segments.filter(col("start") == 0)
        .groupBy("key", "start", col("size").alias("end"))
        .count()
    )
    return text_counts.filter(col("count") > 1).drop("count")


def _find_shared_core_segments(segments: DataFrame) -> DataFrame:
    """Return each text's `places`: locations of segments whose core may recur, ignoring exact copies of the text."""
    location_hash = xxhash64("key", col("start") + col("lead"))
    is_shared = (F.min(location_hash) != F.max(location_hash)) | (F.max("repeats") > 1)
    cores = segments.groupBy("core_hash").agg(is_shared.alias("is_shared"))
    shared = segments.join(
        store(cores.filter("is_shared").select("core_hash"), "cores"),
        "core_hash",
        "left_semi",
    )
    return store(
        shared.groupBy("key").agg(
            collect_set(struct(*_LOCATION_FIELDS)).alias("places")
        ),
        "places",
    )


def _read_segments(texts: DataFrame, shape: WindowShape) -> DataFrame:
    """Return the `segment` and `core` digests for each location, plus `flanks`, the bytes around the core."""

    def iter_segment_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for key, row in {
            key: row for row, key in enumerate(batch["key"].to_pylist())
        }.items():
            text, locations = (
                batch["bytes"][row].as_py(),
                batch["places"][row].values.flatten(),
            )
            for start, windows, lead, repeats in zip(
                *[field.to_numpy().tolist() for field in locations]
            ):
                segment = text[start : start + windows + shape.length - 1]
                core = segment[lead : lead + shape.core]
                flanks = segment[:lead] + segment[lead + shape.core :]
                yield key, start, windows, lead, repeats, *map(
                    xxhash.xxh3_128_digest, (segment, core)
                ), flanks

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(map(iter_segment_rows, batches))
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                list(zip(*chunk)),
                ["key", *_LOCATION_FIELDS, "segment", "core", "flanks"],
            )

    location_schema = ", ".join(f"{name} long" for name in _LOCATION_FIELDS)
    return texts.mapInArrow(
        read_batches,
        f"key binary, {location_schema}, segment binary, core binary, flanks binary",
    )


def _find_repeated_spans(
    occurrences: DataFrame, shape: WindowShape, segments_per_task: int
) -> DataFrame:
    """Return spans (`key`, `start`, `end`) that together cover all repeated windows."""
    distinct_segments = store(
        occurrences.groupBy("segment", "core", "lead", "flanks")
        .agg((F.sum("repeats") > 1).alias("is_repeated"))
        .withColumn("string", monotonically_increasing_id()),
        "different_segments",
    )
    aggregations = {
        "group": F.min("string"),
        "size": count("*"),
        "is_settled": F.min("is_repeated"),
    }
    cores = aggregate_for_skew_join(distinct_segments, "core", **aggregations)
    unresolved = store(
        distinct_segments.join(
            cores.filter((col("size") > 1) & ~col("is_settled")), "core"
        ).select(
            "group",
            "string",
            "size",
            col("flanks").alias("bytes"),
            (-col("lead")).alias("origin"),
        ),
        "open_segments",
    )
    # Each segment explodes into about a hundred rows, so size tasks by segment count rather than input bytes.
    num_segments = unresolved.count()
    spark = unresolved.sparkSession
    num_tasks = max(
        num_segments // segments_per_task,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    is_large = col("size") > num_segments / num_tasks
    ranges = _get_repeated_window_ranges(
        find_repeated_positions(
            unresolved.filter(~is_large), shape.flank, num_tasks, split_groups=False
        )
    ).unionByName(
        _get_repeated_window_ranges(
            find_repeated_positions(
                unresolved.filter(is_large), shape.flank, num_tasks, split_groups=True
            )
        )
    )
    matches = distinct_segments.join(
        store(ranges, "repeated_runs"), "string", "left"
    ).filter("is_repeated OR first IS NOT NULL")

    anchor = col("start") + col("lead")
    last_window = col("start") + col("windows") * col("repeats") - 1
    return occurrences.join(
        matches.select("segment", "is_repeated", "first", "last"), "segment"
    ).select(
        "key",
        when(col("is_repeated"), col("start"))
        .otherwise(anchor + col("first"))
        .alias("start"),
        (
            when(col("is_repeated"), last_window).otherwise(anchor + col("last"))
            + shape.length
        ).alias("end"),
    )


def _get_repeated_window_ranges(positions: DataFrame) -> DataFrame:
    """Return each segment's `first` and `last` repeated window. They overlap, so they cover every window in between."""
    return positions.groupBy("group", "string").agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's sorted spans where they overlap or touch, and remove them from the text."""
    for batch in filter(len, batches):
        data, offsets = get_bytes_and_offsets(batch["bytes"])
        spans = batch["spans"].flatten()
        text_idx = batch["spans"].value_parent_indices().to_numpy()
        # Shift to batch-wide offsets with a one-byte gap between texts, so spans never merge across texts.
        shift = offsets[text_idx] + text_idx
        starts = spans.field("start").to_numpy() + shift
        running_max_end = np.maximum.accumulate(spans.field("end").to_numpy() + shift)
        first_span_idx = np.flatnonzero(starts > np.append(-1, running_max_end)[:-1])
        ends = (
            np.maximum.reduceat(running_max_end, first_span_idx) - shift[first_span_idx]
        )
        text_idx = text_idx[first_span_idx]
        starts = starts[first_span_idx] - shift[first_span_idx]
        span_offsets = lengths_to_offsets(np.bincount(text_idx, minlength=len(batch)))
        merged_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])

        kept_ranges = zip(
            [0, *(offsets[text_idx] + ends)], [*(offsets[text_idx] + starts), len(data)]
        )
        kept_bytes = np.concatenate([data[start:end] for start, end in kept_ranges])
        kept_offsets = (
            offsets - lengths_to_offsets(ends - starts)[span_offsets]
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": pa.ListArray.from_arrays(
                    span_offsets.astype(np.int32), merged_spans
                ),
                "kept": pa.Array.from_buffers(
                    pa.binary(),
                    len(batch),
                    [None, *map(pa.py_buffer, (kept_offsets, kept_bytes))],
                ),
            }
        )
