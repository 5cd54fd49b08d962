"""Test Hilbert curve nearest-neighbour search against brute-force k-NN."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from starcart.llm import queries
from starcart.llm.hilbert import hilbert_keys
from starcart.llm.neighbours import CurveIndex, SearchSettings
from starcart.llm.tables import read_corpus_table
from tests.llm.corpus import embeddings
from tests.support import collect_rows


def brute_force_knn(rows, query_ids, k):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], np.float32).astype(float)
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[ids == query_id], axis=1)
        nearest = [i for i in np.lexsort((ids, distances)) if ids[i] != query_id][:k]
        yield from (
            (query_id, rank, ids[i], pytest.approx(distances[i]))
            for rank, i in enumerate(nearest, start=1)
        )


def recall(result, ground_truth):
    expected_pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in ground_truth}
    return len(expected_pairs & set(collect_rows(result, "query_id", "vec_id"))) / len(
        expected_pairs
    )


@pytest.mark.parametrize(("axes", "bits"), [(1, 5), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_small_radius_gives_high_recall_on_low_rank_data(spark):
    rng = np.random.default_rng(1)
    rows = list(enumerate(rng.normal(size=(8_000, 4)) @ rng.normal(size=(4, 32)) + 50))
    df = embeddings(spark, rows)
    index = CurveIndex(df, SearchSettings(block_rows=64, tile_values=64 * 32))
    result = index.search(df.filter("vec_id % 50 = 0"), 10, radius=32)
    assert recall(result, brute_force_knn(rows, range(0, 8_000, 50), 10)) >= 0.95


def test_calibrated_radius_meets_recall_target_on_out_of_sample_queries(spark):
    rows = list(enumerate(np.random.default_rng(2).normal(size=(4_000, 64))))
    df = embeddings(spark, rows)
    index = CurveIndex(df, SearchSettings(block_rows=128, sample_queries=40))
    assert (
        recall(
            index.search(df.filter("vec_id % 10 = 0"), 10),
            brute_force_knn(rows, range(0, 4_000, 10), 10),
        )
        >= 0.9
    )


@pytest.mark.parametrize(
    ("dimension", "radius", "asked", "tiling"),
    [
        (64, 100, 10**9, (2_048, 1)),
        (64, 200_000, 30_000, (50_000, 1)),
        (64, 10**8, 10**6, (65_536, 16)),
        (4_096, 10**6, 4_096, (1_024, 4)),
        (64, 10, 0, (2_048, 1)),
    ],
)
def test_tile_size_grows_with_radius_up_to_limit(dimension, radius, asked, tiling):
    assert SearchSettings().tiling(dimension, radius, asked) == tiling


def test_radius_larger_than_table_is_exact_across_query_shards(spark):
    rows = list(enumerate(np.random.default_rng(3).normal(size=(150, 8))))
    df = embeddings(spark, rows)
    result = CurveIndex(df, SearchSettings(curves=2, tile_values=40 * 8)).search(
        df, 5, radius=10**12
    )
    assert sorted(collect_rows(result)) == list(brute_force_knn(rows, range(150), 5))


def test_handles_ties_duplicates_and_invalid_vectors(spark, small_batches):
    valid_rows = [(i, [1, 1]) for i in range(100, 160)] + [
        (1, [2, 1]),
        (2, [1, 2]),
        (3, [0, 1]),
        (4, [9, 0]),
    ]
    invalid_rows = [
        (5, None),
        (6, []),
        (7, [0, 0]),
        (8, [1, None]),
        (9, [np.nan, 1]),
        (10, [np.inf, 1]),
        (None, [1, 1]),
    ]
    df = embeddings(
        spark, [*valid_rows[:-1], (4, [9]), (1, [2, 1]), (2, [7, 7]), *invalid_rows]
    )
    result = CurveIndex(df).search(df, 3)
    assert sorted(collect_rows(result)) == list(
        brute_force_knn(valid_rows, sorted(row[0] for row in valid_rows), 3)
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_neighbours_when_fewer_than_k(spark, count):
    rows = [(i, [1, i]) for i in range(count)]
    df = embeddings(spark, rows)
    assert sorted(collect_rows(CurveIndex(df).search(df, 10))) == list(
        brute_force_knn(rows, range(count), 10)
    )


def test_query_returns_neighbours_for_every_hundredth_vector(spark, test_data):
    rows = collect_rows(
        read_corpus_table(spark, f"{test_data}/sf0.1", "embeddings"),
        "vec_id",
        "embedding",
    )
    result = queries.nearest_embeddings(spark, f"{test_data}/sf0.1").toArrow()
    ground_truth = list(
        brute_force_knn(rows, [vec_id for vec_id, _ in rows if vec_id % 100 == 0], 10)
    )
    assert len(result) == len(ground_truth) and recall(result, ground_truth) >= 0.9
