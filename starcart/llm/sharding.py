"""Sharding with a fixed number of virtual slots.

Each record hashes permanently to one of a few thousand slots. A small, versioned map assigns slots to shards so that
shards are roughly equal in bytes. Rebalancing updates the map and moves only the reassigned slots, each as a whole.

The hash covers both id and text, so a heavily duplicated text is spread across slots. Either may be null, and rows with
the same id and text share a slot. Only one value per slot is collected to the driver. For an empty table, slots are
distributed evenly across shards.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, split, xxhash64

from starcart.filesystem import FileSystem
from starcart.llm.columns import text_bytes

DEFAULT_SLOTS = 4096


@dataclass(frozen=True)
class SlotMap:
    """A versioned assignment of slots to `shards` shards. Slot `s` belongs to shard `shard_of[s]`."""

    version: int
    shards: int
    shard_of: list[int]

    def moved_since(self, previous: SlotMap) -> list[int]:
        """Return the slots whose shard assignment has changed since `previous`."""
        return [
            slot
            for slot, shard in enumerate(self.shard_of)
            if shard != previous.shard_of[slot]
        ]


class SlotMapStore:
    """Stores every version of a slot map in a directory. Concurrent updates are not supported."""

    def __init__(self, spark: SparkSession, directory: str) -> None:
        self._files = FileSystem(spark)
        self._folder = directory

    def read(self, version: int | None = None) -> SlotMap | None:
        """Read the given version, or the latest by default. Return None if it does not exist."""
        filenames = self._files.names(
            self._folder, "v*.json" if version is None else self._name(version)
        )
        return (
            SlotMap(
                **json.loads(self._files.read_text(f"{self._folder}/{filenames[-1]}"))
            )
            if filenames
            else None
        )

    def update(
        self,
        docs: DataFrame,
        shards: int,
        slots: int = DEFAULT_SLOTS,
        tolerance: float = 0.02,
    ) -> SlotMap:
        """Balance `docs` across `shards` and save the map if it changed. `slots` applies only to the first version."""
        current = self.read()
        slot_sizes = compute_slot_sizes(
            docs, len(current.shard_of) if current else slots
        )
        balanced = rebalance(current, slot_sizes, shards, tolerance)
        if balanced != current:
            self._files.write_text(
                f"{self._folder}/{self._name(balanced.version)}",
                json.dumps(asdict(balanced)),
            )
        return balanced

    @staticmethod
    def _name(version: int) -> str:
        return f"v{version:08d}.json"


def record_size() -> Column:
    """Return the text length in bytes, plus one for the record delimiter."""
    return length(text_bytes()).cast("long") + 1


def virtual_slot(slots: int) -> Column:
    return pmod(xxhash64(col("doc_id").cast("long"), "text"), lit(slots)).cast("int")


def compute_slot_sizes(docs: DataFrame, slots: int) -> list[int]:
    """Return the size of each slot in bytes."""
    size_by_slot = dict(
        docs.groupBy(virtual_slot(slots)).agg(F.sum(record_size())).collect()
    )
    return [size_by_slot.get(slot, 0) for slot in range(slots)]


def rebalance(
    current: SlotMap | None,
    slot_sizes: Sequence[int],
    shards: int,
    tolerance: float = 0.02,
) -> SlotMap:
    """Return the next version of `current`, balanced for `slot_sizes`, or `current` itself if nothing changes.

    Unassigned slots are placed first. Slots then move from the largest shard to the smallest until the two differ by at
    most `tolerance` times the mean shard size, or no move would reduce the difference.
    """
    if not 0 < shards <= len(slot_sizes):
        raise ValueError(
            f"The number of shards must lie between 1 and the number of slots, {len(slot_sizes)}."
        )
    sizes = np.array(slot_sizes, np.int64)
    slot_to_shard = np.array(
        current.shard_of if current else [shards] * len(slot_sizes)
    )
    _place_unassigned_slots(slot_to_shard, sizes, shards)
    _balance_shard_sizes(slot_to_shard, sizes, shards, tolerance * sizes.sum() / shards)
    if current and (shards, slot_to_shard.tolist()) == (
        current.shards,
        current.shard_of,
    ):
        return current
    return SlotMap(
        current.version + 1 if current else 1, shards, slot_to_shard.tolist()
    )


def _place_unassigned_slots(
    slot_to_shard: np.ndarray, slot_sizes: np.ndarray, shards: int
) -> None:
    """Assign slots, largest first, to the smallest shard. Empty slots go round-robin to keep future growth even."""
    shard_sizes = np.bincount(slot_to_shard, slot_sizes, shards)
    shard_heap = sorted((shard_sizes[shard], shard) for shard in range(shards))
    for slot in sorted(
        np.flatnonzero(slot_to_shard >= shards), key=lambda slot: -slot_sizes[slot]
    ):
        shard_size, shard = shard_heap[0]
        slot_to_shard[slot] = shard if slot_sizes[slot] else slot % shards
        heapq.heapreplace(shard_heap, (shard_size + slot_sizes[slot], shard))


def _balance_shard_sizes(
    slot_to_shard: np.ndarray, slot_sizes: np.ndarray, shards: int, max_gap: float
) -> None:
    while True:
        shard_sizes = np.bincount(slot_to_shard, slot_sizes, shards)
        gap = shard_sizes.max() - shard_sizes.min()
        movable_slots = np.flatnonzero(
            (slot_to_shard == shard_sizes.argmax())
            & (slot_sizes > 0)
            & (slot_sizes < gap)
        )
        if gap <= max_gap or not len(movable_slots):
            return
        slot_to_shard[
            movable_slots[np.abs(slot_sizes[movable_slots] - gap / 2).argmin()]
        ] = shard_sizes.argmin()


def with_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add or replace the `virtual_slot` and `shard` columns without a shuffle."""
    slot_to_shard = split(lit(",".join(map(str, slot_map.shard_of))), ",").cast(
        "array<int>"
    )
    docs_with_slots = docs.withColumn(
        "virtual_slot", virtual_slot(len(slot_map.shard_of))
    )
    return docs_with_slots.withColumn("shard", slot_to_shard[col("virtual_slot")])


def write_shards(docs: DataFrame, slot_map: SlotMap, output_dir: str) -> None:
    """Write a new table partitioned as `shard=N/virtual_slot=S`, so moving a slot means moving one directory."""
    sharded_docs = with_shards(docs, slot_map).hint("rebalance", "virtual_slot")
    sharded_docs.write.partitionBy("shard", "virtual_slot").parquet(output_dir)
