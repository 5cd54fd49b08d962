"""Test near-duplicate clusters against all-pairs comparison, and MinHash signatures against exact Jaccard similarity."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from starcart.llm import queries
from starcart.llm.bag_minhash import (
    ShingleBags,
    pairwise_signature_similarity,
    iter_shingle_bags,
    compute_signatures,
    pairwise_weighted_jaccard,
)
from starcart.llm.linking import Matcher, find_spanning_edges
from starcart.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from starcart.llm.tables import read_documents
from tests.llm.corpus import documents, brute_force_components, random_text
from tests.support import row_multiset, make_df, collect_rows


def shingles(text):
    words = (text or "").lower().encode().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def jaccard_similarity(left, right):
    return (left & right).total() / (left | right).total()


def brute_force_clusters(rows):
    bags = {doc_id: shingles(text) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    for doc_id, bag in bags.items():
        for shingle in bag:
            inverted_index[shingle].append(doc_id)
    candidate_pairs = {
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    }
    return brute_force_components(
        bags,
        [
            (src, dst)
            for src, dst in candidate_pairs
            if jaccard_similarity(bags[src], bags[dst]) >= 0.8
        ],
    )


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1, 1, 1, 0], [0, 1, 1, 1]),
        ([3], [7]),
        ([1_000, 1], [650, 90]),
        ([5, 6, 2], [6, 5, 2]),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(one, other):
    counts = np.tile([one, other], (200, 1))
    shingle_ids = np.repeat(
        np.arange(200 * len(one), dtype=np.uint64).reshape(200, -1), 2, axis=0
    )
    signatures = compute_signatures(
        ShingleBags(
            shingle_ids[counts > 0], counts[counts > 0], (counts > 0).sum(axis=1)
        ),
        125,
    )
    estimates = (signatures[0::2] == signatures[1::2]).mean(axis=1)
    exact = sum(map(min, one, other)) / sum(map(max, one, other))
    assert estimates.mean() == pytest.approx(exact, abs=0.01)
    assert estimates.var() == pytest.approx(exact * (1 - exact) / 125, rel=0.3)


def test_signatures_are_batch_independent_and_weighted_jaccard_is_exact():
    texts = [
        "",
        "One",
        random_text(1, 300),
        apply_random_edits(random_text(1, 300), 9, 1),
        "a b " * 50,
        "A\tb " * 30,
        random_text(2, 12_000),
    ]
    (bags,) = iter_shingle_bags(pa.array(texts), 5)
    unbatched = np.concatenate(
        [
            compute_signatures(bag, 125)
            for text in texts
            for bag in iter_shingle_bags(pa.array([text]), 5)
        ]
    )
    exact = np.array(
        [
            [jaccard_similarity(shingles(left), shingles(right)) for left in texts]
            for right in texts
        ]
    )
    assert np.array_equal(compute_signatures(bags, 125), unbatched) and np.array_equal(
        pairwise_weighted_jaccard(bags.as_sets()), exact
    )
    assert np.abs(pairwise_signature_similarity(unbatched) - exact).max() < 0.15


def test_spanning_edges_of_split_groups_preserve_connected_components(
    spark, small_batches
):
    values = [0] * 60 + [500] * 40 + random.Random(1).sample(range(1, 300), 120)
    items = make_df(
        spark,
        [(node, str(value)) for node, value in enumerate(values)],
        "node BIGINT, item STRING",
    )
    members = items.select(
        lit(1).cast("long").alias("group"), "node", lit(1 / 16).alias("load")
    )
    matcher = Matcher(
        lambda texts: np.array(texts.to_pylist(), int),
        lambda batch: abs(batch[:, None] - batch) <= 1,
    )
    edges = collect_rows(find_spanning_edges(members, items, matcher))
    nodes = range(len(values))
    matching_pairs = [
        (src, dst)
        for src, dst in combinations(nodes, 2)
        if abs(values[src] - values[dst]) <= 1
    ]
    assert brute_force_components(nodes, edges) == brute_force_components(
        nodes, matching_pairs
    )


def test_edge_count_is_linear_for_large_group_of_duplicates(spark):
    items = spark.range(20_000).selectExpr("id AS node", "'same' AS item")
    members = items.selectExpr("1L AS group", "node", "0.01D AS load")
    matcher = Matcher(
        lambda texts: np.zeros(len(texts)), lambda batch: batch[:, None] == batch
    )
    assert find_spanning_edges(members, items, matcher).count() == 19_999


@pytest.mark.parametrize("tile_rows", [8, 256])
def test_clusters_match_brute_force(spark, small_batches, tile_rows):
    base = random_text("base", 200)
    boilerplate = random_text("boilerplate", 100)
    edit_chain = [random_text("chain", 200)]
    for step in range(8):
        edit_chain.append(apply_random_edits(edit_chain[-1], 3, step))
    texts = [
        None,
        "",
        " ",
        "One",
        "one",
        "two words",
        *[base] * 30,
        *edit_chain,
        "a b " * 50,
        "a b " * 45,
        "a b " * 9,
    ]
    texts += [apply_random_edits(base, 1 + i % 7, i) for i in range(50)] + [
        f"{boilerplate} {random_text(i, 20)}" for i in range(40)
    ]
    texts += [
        random_text("long", 50_000),
        random_text("long", 48_000),
        random_text("long", 25_000) + random_text("tail", 25_000),
    ]
    rows = list(enumerate(random.Random(2).sample(texts, len(texts))))
    clusters = cluster_near_duplicates(
        documents(spark, rows), NearDuplicateSettings(tile_rows=tile_rows)
    )
    assert row_multiset(clusters) == Counter(brute_force_clusters(rows).items())


def test_handles_duplicate_and_null_ids(spark):
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (3, "b"),
        (4, "c"),
        (4, "c"),
        (None, "a"),
        (None, "a"),
    ]
    docs = documents(spark, rows)
    assert row_multiset(cluster_near_duplicates(docs)) == {
        (1, 1): 1,
        (2, 1): 2,
        (3, 1): 1,
        (4, 4): 2,
        (None, None): 2,
    }
    assert row_multiset(drop_near_duplicates(docs)) == row_multiset(
        documents(spark, [(1, "a"), (4, "c"), *rows[-2:]])
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_query_keeps_smallest_id_per_cluster(spark, corpus):
    clusters = brute_force_clusters(
        collect_rows(read_documents(spark, corpus), "doc_id", "text")
    )
    expected = [(doc_id, root, doc_id == root) for doc_id, root in clusters.items()]
    assert row_multiset(queries.group_near_duplicates(spark, corpus)) == Counter(
        expected
    )
