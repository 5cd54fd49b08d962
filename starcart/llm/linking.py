"""Similarity linking within groups of any size, without materializing all pairs.

Each group is compared in tiles of bounded size, and each tile emits at most one edge per member. When a group spans
several tiles, its leader is replicated to all of them. Members connected to the leader are transitively connected to
each other, so a large cluster of near-duplicates is resolved in linear time. Only members not connected to the leader
(`is_stray`) are compared with the rest of their group in a second pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from starcart.llm.arrays import (
    get_bytes_and_offsets,
    label_components,
    iter_batch_slices,
    find_run_starts,
)
from starcart.operators.skew import aggregate_for_skew_join
from starcart.workspace import store

_TILE_KEYS = ("group", "chunk", "lane")
_ITEM_BYTES_PER_BATCH = 1 << 21


class Matcher(NamedTuple):
    """`prepare` converts items to a sequence, and `match` returns a boolean similarity matrix for a slice of it."""

    prepare: Callable[[pa.Array], Sequence]
    match: Callable[[Sequence], np.ndarray]


def find_spanning_edges(
    members: DataFrame, items: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return edges (`node`, `anchor`) that give the same connected components as all similar pairs within each group.

    `members` has BIGINT columns `group` and `node`, plus `load`, the fraction of a tile's capacity that the node uses.
    `items` has `node` and a string or binary `item`.
    """
    leader = min_by("node", xxhash64("node"))
    groups = aggregate_for_skew_join(
        members, "group", size=count("*"), chunks=ceil(F.sum("load")), leader=leader
    )
    nodes = store(
        members.join(groups.filter(col("size") > 1), "group"), "group_members"
    )

    chunks = when(col("node") == col("leader"), _all_bucket_ids("chunks")).otherwise(
        array(_hash_bucket_id("chunks"))
    )
    first_pass = store(
        _compare(
            nodes.withColumns({"chunk": explode(chunks), "lane": lit(0)}),
            items,
            matcher,
        ),
        "tiles",
    )
    if first_pass.filter("is_stray").isEmpty():
        return first_pass.select("node", "anchor")

    unmatched = nodes.join(
        first_pass.filter("is_stray"), ["group", "node"], "left_semi"
    )
    lane_counts = store(
        unmatched.groupBy("group").agg(ceil(F.sum("load")).alias("lanes")), "lanes"
    )
    probes = unmatched.join(lane_counts, "group").withColumns(
        {"chunk": explode(_all_bucket_ids("chunks")), "lane": _hash_bucket_id("lanes")}
    )
    candidates = nodes.filter(col("chunks") > 1).join(lane_counts, "group")
    candidates = candidates.withColumns(
        {"chunk": _hash_bucket_id("chunks"), "lane": explode(_all_bucket_ids("lanes"))}
    )
    second_pass = store(
        _compare(probes.unionByName(candidates), items, matcher), "tiles"
    )
    return first_pass.unionByName(second_pass).select("node", "anchor")


def _all_bucket_ids(count_col: str) -> Column:
    return sequence(lit(0).cast("long"), col(count_col) - 1)


def _hash_bucket_id(count_col: str) -> Column:
    return pmod(xxhash64("node", lit(count_col)), col(count_col))


def _compare(members: DataFrame, items: DataFrame, matcher: Matcher) -> DataFrame:
    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_tiles(batches):
            offsets = np.append(_find_tile_starts(batch), len(batch))
            for tiles in iter_batch_slices(
                np.diff(get_bytes_and_offsets(batch["item"])[1][offsets]),
                _ITEM_BYTES_PER_BATCH,
            ):
                yield _link_tiles(
                    batch[offsets[tiles.start] : offsets[tiles.stop]], matcher
                )

    joined = members.select(
        *_TILE_KEYS, "node", "leader", (col("chunks") > 1).alias("is_split")
    ).join(items, "node")
    ordered = joined.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS, "node")
    return ordered.mapInArrow(
        compare_partition, "group long, node long, anchor long, is_stray boolean"
    )


def _find_tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    return find_run_starts(*[batch[name].to_numpy() for name in _TILE_KEYS])


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile is split across batches."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_tile_start = _find_tile_starts(combined)[-1]
        pending = [combined[last_tile_start:]]
        yield combined[:last_tile_start]
    yield from pending


def _link_tiles(batch: pa.RecordBatch, matcher: Matcher) -> pa.RecordBatch:
    """Link each member to the smallest node in its connected component within the tile."""
    items = matcher.prepare(batch["item"])
    starts = _find_tile_starts(batch).tolist()
    roots = np.empty(len(batch), np.int64)
    for start, stop in zip(starts, [*starts[1:], len(batch)]):
        matches = matcher.match(items[start:stop])
        roots[start:stop] = (
            start
            if matches[0].all()
            else start + label_components(stop - start, *matches.nonzero())
        )

    nodes = batch["node"].to_numpy()
    reaches_leader = np.isin(roots, roots[nodes == batch["leader"].to_numpy()])
    is_unmatched = batch["is_split"].to_numpy(zero_copy_only=False) & ~reaches_leader
    edges = pa.record_batch(
        {
            "group": batch["group"],
            "node": nodes,
            "anchor": nodes[roots],
            "is_stray": is_unmatched,
        }
    )
    return edges.filter(pa.array(is_unmatched | (nodes != nodes[roots])))
