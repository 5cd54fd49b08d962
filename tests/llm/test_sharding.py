"""Tests for virtual slot assignment, the slot-to-shard map and shard rebalancing."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest

from starcart.llm import queries
from starcart.llm.sharding import SlotMapStore, rebalance, with_shards, write_shards
from starcart.llm.tables import read_documents
from tests.llm.corpus import documents, random_text
from tests.support import row_multiset, collect_rows

LOADS = np.random.default_rng(1).integers(500, 1_500, 4_096).tolist()


def load_imbalance(slot_map, loads):
    shard_loads = np.bincount(slot_map.shard_of, loads, slot_map.shards)
    return np.ptp(shard_loads) / shard_loads.mean()


def test_rebalance_is_noop_for_balanced_map():
    initial = rebalance(None, LOADS, 16)
    assert (
        load_imbalance(initial, LOADS) < 0.001
        and rebalance(initial, LOADS, 16) is initial
    )


def test_adding_shard_moves_slots_only_to_new_shard():
    initial = rebalance(None, LOADS, 16)
    scaled_out = rebalance(initial, LOADS, 17)
    assert scaled_out.version == 2 and load_imbalance(scaled_out, LOADS) <= 0.02
    assert {scaled_out.shard_of[slot] for slot in scaled_out.moved_since(initial)} == {
        16
    }


def test_removing_shard_moves_only_its_slots():
    initial = rebalance(None, LOADS, 16)
    scaled_in = rebalance(initial, LOADS, 15)
    assert load_imbalance(scaled_in, LOADS) <= 0.02 and {
        initial.shard_of[slot] for slot in scaled_in.moved_since(initial)
    } == {15}


def test_rebalancing_skewed_shard_moves_few_slots():
    initial = rebalance(None, LOADS, 16)
    loads = [
        load * (2 if shard == 3 else 1) for load, shard in zip(LOADS, initial.shard_of)
    ]
    rebalanced = rebalance(initial, loads, 16)
    assert (
        load_imbalance(rebalanced, loads) <= 0.02
        and len(rebalanced.moved_since(initial)) < 4_096 / 32
    )


@pytest.mark.parametrize("shards", [0, 5_000])
def test_rejects_invalid_shard_counts(shards):
    with pytest.raises(ValueError):
        rebalance(None, LOADS, shards)


def test_store_retains_every_version(spark, tmp_path):
    store = SlotMapStore(spark, str(tmp_path))
    docs_df = documents(spark, [(i, random_text(i, 9)) for i in range(300)])
    assert store.read() is None
    initial = store.update(docs_df, 3, slots=64)
    unchanged = store.update(docs_df, 3)
    scaled_out = store.update(docs_df, 4)
    assert (
        initial == unchanged == store.read(1)
        and scaled_out == store.read()
        and (scaled_out.version, len(scaled_out.shard_of)) == (2, 64)
    )


def test_write_shards_preserves_rows_and_spreads_duplicate_texts_across_slots(
    spark, tmp_path
):
    rows = [(i, "the same") for i in range(200)] + [
        (None, None),
        (1, ""),
        (2, "é" * 500),
        (2, "é" * 500),
    ]
    docs_df = documents(spark, rows)
    slot_map = SlotMapStore(spark, str(tmp_path / "maps")).update(docs_df, 2, slots=16)
    write_shards(docs_df, slot_map, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert row_multiset(written_df.drop("shard", "virtual_slot")) == row_multiset(
        docs_df
    )
    assert (
        written_df.filter("text = 'the same'").select("virtual_slot").distinct().count()
        == 16
    )


def test_empty_table_produces_uniform_slot_map(spark, tmp_path):
    slot_map = SlotMapStore(spark, str(tmp_path)).update(documents(spark, []), 4)
    assert np.bincount(slot_map.shard_of).tolist() == [1_024] * 4
    assert with_shards(documents(spark, []), slot_map).isEmpty()


def test_query_produces_sixteen_balanced_shards_with_contiguous_slots(spark, corpus):
    result = queries.shard_documents(spark, corpus).toArrow()
    doc_rows = collect_rows(read_documents(spark, corpus), "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in doc_rows
    ]
    assert sorted(collect_rows(result, "doc_id", "size", "text_crc32")) == sorted(
        expected
    )
    slots_by_shard = defaultdict(list)
    for shard, slot in sorted(collect_rows(result, "shard", "slot")):
        slots_by_shard[shard].append(slot)
    assert list(slots_by_shard) == list(range(16)) and all(
        slots == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    shard_sizes = np.bincount(result["shard"], result["size"])
    assert np.ptp(shard_sizes) < 0.01 * shard_sizes.mean()
