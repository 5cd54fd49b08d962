"""Tests for embedding link counts and clusters against brute-force pairwise cosine similarity."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from starcart.llm import queries
from starcart.llm.semantic_duplicates import (
    CellSettings,
    drop_semantic_duplicates,
    cluster_semantic_duplicates,
)
from starcart.llm.tables import read_corpus_table
from tests.llm.corpus import embeddings, brute_force_components
from tests.support import row_multiset, collect_rows


def brute_force_cosine_clusters(rows):
    ids = [row[0] for row in rows]
    vectors = np.array([row[1] for row in rows], np.float32).astype(float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    component_ids = brute_force_components(
        ids, [(ids[i], ids[j]) for i, j in np.argwhere(adjacency)]
    )
    return Counter(
        (vec_id, degree - 1, component_ids[vec_id])
        for vec_id, degree in zip(ids, adjacency.sum(axis=1).tolist())
    )


@pytest.mark.parametrize(
    "settings", [CellSettings(), CellSettings(tile_rows=3, probes=30)]
)
def test_counts_each_link_once_across_cells_and_tiles(spark, small_batches, settings):
    rng = np.random.default_rng(1)
    scattered = rng.normal(size=(300, 6))
    dense_cluster = 5 + rng.normal(size=(100, 6))
    rows = list(
        enumerate(
            rng.permutation(
                [*scattered, *dense_cluster, *[scattered[0]] * 50, 3 * scattered[1]]
            )
        )
    )
    actual = row_multiset(
        cluster_semantic_duplicates(embeddings(spark, rows), settings)
    )
    expected = brute_force_cosine_clusters(rows)
    assert actual == expected


def test_finds_high_dimensional_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(2)
    bases = np.linalg.qr(rng.normal(size=(5_000, 64, 2)))[0]
    neighbors = 0.901 * bases[:, :, 0] + (1 - 0.901**2) ** 0.5 * bases[:, :, 1]
    clusters_df = cluster_semantic_duplicates(
        embeddings(spark, enumerate([*bases[:, :, 0], *neighbors]))
    )
    assert (
        clusters_df.filter("n_links = 1").count() >= 0.98 * 10_000
        and clusters_df.filter("n_links > 1").isEmpty()
    )


@pytest.mark.parametrize(
    "settings", [CellSettings(), CellSettings(probes=2, far_tile_bytes=600_000)]
)
def test_finds_all_pairs_outside_probed_cells(spark, settings):
    bases = np.linalg.qr(np.random.default_rng(2).normal(size=(5_000, 64, 2)))[0]
    neighbors = 0.901 * bases[:, :, 0] + (1 - 0.901**2) ** 0.5 * bases[:, :, 1]
    clusters_df = cluster_semantic_duplicates(
        embeddings(spark, enumerate([*bases[:, :, 0], *neighbors])), settings
    )
    assert (
        clusters_df.filter("n_links = 1 AND component_id = vec_id % 5000").count()
        == 10_000
    )


@pytest.mark.parametrize("probes", [1, 3])
def test_counts_each_link_once_across_both_passes(spark, small_batches, probes):
    rng = np.random.default_rng(4)
    scattered = rng.normal(size=(900, 6))
    dense_cluster = 5 + rng.normal(size=(600, 6))
    rows = list(
        enumerate(rng.permutation([*scattered, *dense_cluster, *scattered[:200]]))
    )
    settings = CellSettings(probes=probes, far_tile_bytes=16_000)
    assert row_multiset(
        cluster_semantic_duplicates(embeddings(spark, rows), settings)
    ) == brute_force_cosine_clusters(rows)


def test_counts_all_links_in_large_near_duplicate_cluster(spark):
    rng = np.random.default_rng(3)
    vectors = [
        *(1 + 0.05 * rng.normal(size=(30_000, 32))),
        *rng.normal(size=(10_000, 32)),
    ]
    clusters_df = cluster_semantic_duplicates(
        embeddings(spark, enumerate(vectors))
    ).filter("n_links > 0")
    assert row_multiset(clusters_df, "n_links", "component_id") == {(29_999, 0): 30_000}


def test_handles_invalid_vectors_and_duplicate_ids(spark):
    invalid_rows = [
        (1, None),
        (2, []),
        (3, [0, 0]),
        (4, [0, 0]),
        (5, [1, None]),
        (6, [np.nan, 1]),
        (7, [np.inf, 1]),
    ]
    similar_rows = [
        (8, [1, 0]),
        (8, [1, 0]),
        (None, [1, 0]),
        (9, [2]),
        (10, [1e30, 1e-30]),
    ]
    embeddings_df = embeddings(spark, invalid_rows + similar_rows)
    singletons = [(vec_id, 0, vec_id) for vec_id, _ in invalid_rows]
    assert sorted(collect_rows(cluster_semantic_duplicates(embeddings_df))) == [
        *singletons,
        (8, 2, 8),
        (9, 2, 8),
        (10, 2, 8),
    ]
    deduped_df = drop_semantic_duplicates(embeddings_df)
    assert deduped_df.columns == embeddings_df.columns and row_multiset(
        deduped_df, "vec_id"
    ) == Counter((row[0],) for row in invalid_rows + similar_rows[:3])


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0])]])
def test_handles_empty_and_single_row_tables(spark, rows):
    assert collect_rows(cluster_semantic_duplicates(embeddings(spark, rows))) == [
        (1, 0, 1)
    ] * len(rows)


def test_query_returns_cluster_for_every_vector(spark, corpus):
    rows = collect_rows(
        read_corpus_table(spark, corpus, "embeddings"), "vec_id", "embedding"
    )
    result = queries.group_similar_embeddings(spark, corpus)
    assert row_multiset(result.drop("kept")) == brute_force_cosine_clusters(rows)
    assert result.filter("kept <> (vec_id = component_id)").isEmpty()
