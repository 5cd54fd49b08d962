"""Test the general-purpose operators against simple reference implementations."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations, groupby, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, rand, row_number, spark_partition_id

from starcart.operators import components
from starcart.operators.bins import histogram
from starcart.operators.components import find_component_roots
from starcart.operators.cooccurrence import compute_item_centrality
from starcart.operators.itemsets import find_frequent_itemsets
from starcart.operators.ranking import with_row_number
from starcart.operators.skew import find_hot_keys, lookup_join, with_group_aggregates
from starcart.operators.timeline import as_of_join, build_validity_periods
from starcart.workspace import session_settings, store
from tests.brute_force import brute_force_pagerank
from tests.support import row_multiset, make_df, collect_rows, parse_utc


@pytest.fixture
def skewed(spark, hot_keys_everywhere):
    keys = (
        ["hot"] * 40
        + ["hot orphan"] * 20
        + [None] * 20
        + ["cold", "cold", "cold orphan"]
    )
    return make_df(
        spark, [(key, i % 7) for i, key in enumerate(keys)], "key STRING, value INT"
    )


@pytest.fixture
def large_skewed(spark):
    return spark.range(0, 600_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, -1, id) AS key"
    )


def make_hot_keys_df(spark, keys):
    return make_df(spark, [(key,) for key in keys], "key INT") if keys else None


def test_find_hot_keys_does_not_limit_key_count(spark, skewed):
    assert sorted(collect_rows(find_hot_keys(skewed, "key"))) == [
        ("hot",),
        ("hot orphan",),
    ]
    assert (
        find_hot_keys(spark.range(15_000).selectExpr("id % 1500 AS key"), "key").count()
        == 1_500
    )


def test_sampling_detects_hot_key_in_large_table(large_skewed):
    assert collect_rows(find_hot_keys(large_skewed, "key")) == [(-1,)]


@pytest.mark.parametrize("how", ["inner", "left", "right", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, skewed, how):
    lookup_df = make_df(
        spark,
        [("hot", 1), ("cold", 2), ("unused", 3), (None, 4)],
        "key STRING, found INT",
    )
    expected_df = skewed.join(lookup_df, "key", how)
    assert row_multiset(
        lookup_join(skewed, lookup_df, "key", how), *expected_df.columns
    ) == row_multiset(expected_df)


def test_group_aggregates_match_window_aggregates(skewed):
    expected_df = skewed.withColumn(
        "total", F.sum("value").over(Window.partitionBy("key"))
    )
    assert row_multiset(
        with_group_aggregates(
            skewed, "key", {"total": F.sum("value")}, find_hot_keys(skewed, "key")
        )
    ) == row_multiset(expected_df)


@pytest.mark.parametrize("broadcast_bytes", [-1, 10_000_000])
def test_hot_key_rows_stay_distributed_across_partitions(
    spark, large_skewed, broadcast_bytes
):
    scaled_down_conf = {
        "spark.sql.autoBroadcastJoinThreshold": broadcast_bytes,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    df = large_skewed.withColumn("value", rand(1))
    with session_settings(spark, scaled_down_conf):
        windowed_df = with_group_aggregates(
            df, "key", {"rows": F.count("*")}, find_hot_keys(df, "key")
        )
        for result_df in (
            windowed_df,
            lookup_join(df, df.groupBy("key").count(), "key"),
        ):
            row_partitions = result_df.select(
                "key", "value", spark_partition_id().alias("task")
            ).toArrow()
            assert (
                len(
                    {
                        partition_id
                        for key, partition_id in collect_rows(
                            row_partitions, "key", "task"
                        )
                        if key == -1
                    }
                )
                == 6
            )


@pytest.mark.parametrize("within", [[], ["key"]])
def test_distributed_row_number_matches_window_row_number(spark, skewed, within):
    order_by = [desc("value"), "key"]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual_df = with_row_number(skewed, order_by, "place", within)
    expected_df = skewed.withColumn(
        "place", row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    )
    assert row_multiset(actual_df) == row_multiset(expected_df)


def test_histogram_bins_are_left_closed_and_last_bin_includes_max(spark):
    values_df = make_df(
        spark, [(value,) for value in (-2, -1, 0, 0, 6, None)], "value INT"
    )
    bins = sorted(collect_rows(histogram(values_df, "value", 4, "rows")))
    assert bins == [(0, -2, 0, 2), (1, 0, 2, 2), (2, 2, 4, 0), (3, 4, 6, 1)]


def test_histogram_of_equal_values_is_one_unit_wide(spark):
    values_df = make_df(spark, [(3,), (3,)], "value INT")
    assert sorted(collect_rows(histogram(values_df, "value", 2, "rows"))) == [
        (0, 2.5, 3, 0),
        (1, 3, 3.5, 2),
    ]


def random_timestamps(rng, count):
    """Return sorted, distinct timestamps, dense enough that most hours have several while some have none."""
    steps = sorted(rng.sample(range(300), count))
    return [
        parse_utc("1969-12-31T12:00:00") + dt.timedelta(minutes=10 * step)
        for step in steps
    ]


@pytest.mark.parametrize("hot", [[], [1, 30, 200]])
def test_validity_periods_match_sequential_scan(spark, hot):
    rng = random.Random(1)
    observations_by_key = {
        count: [(ts, rng.choice("aaab")) for ts in random_timestamps(rng, count)]
        for count in (1, 2, 30, 200)
    }
    expected = []
    for key, observations in observations_by_key.items():
        starts = [
            next(run)
            for _, run in groupby(observations, key=lambda observation: observation[1])
        ]
        ends = [ts for ts, _ in starts[1:]] + [None]
        expected += [
            (key, version, state, ts, end)
            for version, ((ts, state), end) in enumerate(zip(starts, ends), start=1)
        ]
    rows = [
        (key, ts, state)
        for key, observations in observations_by_key.items()
        for ts, state in observations
    ]
    observations_df = make_df(
        spark, rows, "key INT, valid_from TIMESTAMP, state STRING"
    )
    assert row_multiset(
        build_validity_periods(observations_df, "key", make_hot_keys_df(spark, hot))
    ) == Counter(expected)


@pytest.mark.parametrize("hot", [[], [0, 1], [2]])
def test_as_of_join_matches_linear_search(spark, hot):
    rng = random.Random(2)
    changes = [
        (key, ts, rng.randrange(99))
        for key, count in enumerate((0, 3, 150))
        for ts in random_timestamps(rng, count)
    ]
    events = [(key, ts) for key in range(3) for ts in random_timestamps(rng, 100)] * 2

    def get_value_as_of(key, ts):
        prior_values = [
            value
            for change_key, valid_from, value in changes
            if change_key == key and valid_from <= ts
        ]
        return prior_values[-1] if prior_values else None

    changes_df = make_df(spark, changes, "key INT, at TIMESTAMP, value INT")
    actual_df = as_of_join(
        make_df(spark, events, "key INT, at TIMESTAMP"),
        changes_df,
        "key",
        "at",
        "value",
        make_hot_keys_df(spark, hot),
    )
    assert row_multiset(actual_df) == Counter(
        (key, ts, get_value_as_of(key, ts)) for key, ts in events
    )


def test_connected_components_of_chains_stars_and_cycles(spark, hot_keys_everywhere):
    shuffled_nodes = random.Random(3).sample(range(100, 160), 60)
    edges = [
        *pairwise(range(40)),
        *pairwise(shuffled_nodes),
        *[(299, leaf) for leaf in range(200, 230)],
    ]
    edges += [(300, 301), (301, 302), (302, 300), (301, 300), (400, 400)]
    expected = {
        node: node // 100 * 100 for edge in edges for node in edge if node % 100
    }
    assert row_multiset(
        find_component_roots(make_df(spark, edges, "one INT, other INT"))
    ) == Counter(expected.items())


def test_clique_reduces_to_one_edge_per_node_after_first_step(spark, monkeypatch):
    stored_dfs = []

    def store_spy(df, label):
        stored_dfs.append(store(df, label))
        return stored_dfs[-1]

    monkeypatch.setattr(components, "store", store_spy)
    roots_df = find_component_roots(
        make_df(spark, combinations(range(40), 2), "one INT, other INT")
    )
    assert sorted(collect_rows(roots_df)) == [(node, 0) for node in range(1, 40)]
    assert [df.count() for df in stored_dfs] == [780, 39, 39]


def members(spark, baskets):
    rows = [
        (basket_id, item, len(basket))
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    return make_df(spark, rows, "basket INT, item STRING, size BIGINT")


def random_baskets(seed, sizes, items):
    rng = random.Random(seed)
    names = [f"i{i}" for i in range(items)]
    weights = [1 / (i + 2) for i in range(items)]
    return [set(rng.choices(names, weights, k=size)) for size in sizes]


@pytest.mark.parametrize("long_basket", [0, 5, 100])
def test_frequent_itemsets_match_brute_force_subset_counts(spark, long_basket):
    baskets = random_baskets(4, [1, 2, 3, 4, 5] * 20 + [12] * 8, items=30)
    subset_counts = Counter(
        subset
        for basket in baskets
        for size in range(2, len(basket) + 1)
        for subset in combinations(sorted(basket), size)
    )
    actual = collect_rows(
        find_frequent_itemsets(members(spark, baskets), 3, long_basket)
    )
    expected = sorted(row for row in subset_counts.items() if row[1] >= 3)
    assert sorted((tuple(items), count) for items, count in actual) == expected


def test_oversized_baskets_count_toward_support_without_expansion(spark):
    all_items = {f"i{i}" for i in range(20_000)}
    baskets = [
        all_items,
        all_items,
        {"i1", "i2", "i3"},
        {"i1", "i2"},
        *[{item} for item in all_items],
    ]
    actual = {
        tuple(items): count
        for items, count in collect_rows(
            find_frequent_itemsets(members(spark, baskets), 3)
        )
    }
    assert actual == {
        ("i1", "i2"): 4,
        ("i1", "i3"): 3,
        ("i2", "i3"): 3,
        ("i1", "i2", "i3"): 3,
    }


def make_oversized_basket_with_overlaps():
    """Build a 22,201-item basket plus long baskets covering each item five times. No two items share three baskets."""
    grid = range(149)
    long_baskets = [
        {f"{x}/{(slope * x + y) % 149}" for x in grid}
        for slope in range(5)
        for y in grid
    ]
    return [set().union(*long_baskets), *long_baskets]


def test_oversized_basket_is_not_expanded_when_items_are_frequent_in_long_baskets(
    spark,
):
    actual_df = find_frequent_itemsets(
        members(spark, make_oversized_basket_with_overlaps() + [{"0/0", "1/0"}] * 3), 5
    )
    assert collect_rows(actual_df) == [(["0/0", "1/0"], 5)]


def test_expanding_long_baskets_preserves_all_frequent_itemsets(spark):
    baskets = [
        {f"{min(i, j)}-{max(i, j)}" for j in range(150) if j != i} for i in range(150)
    ]
    actual = collect_rows(
        find_frequent_itemsets(
            members(spark, [*baskets, {"0-1", "0-99"}, {"98-99", "99-149"}]), 2
        )
    )
    assert sorted(actual) == [(["0-1", "0-99"], 2), (["98-99", "99-149"], 2)]


def test_item_degree_deduplicates_identical_oversized_baskets(spark):
    baskets = [{f"i{i}" for i in range(100_000)}] * 3
    assert row_multiset(
        compute_item_centrality(members(spark, baskets), 0.85, 1), "partners"
    ) == {(99_999,): 100_000}


@pytest.mark.parametrize("max_broadcast_items", [0, 1_000])
def test_centrality_matches_brute_force_pagerank(
    spark, hot_keys_everywhere, max_broadcast_items
):
    baskets = random_baskets(5, [1, 2, 3, 6] * 25 + [300, 200, 90], items=250) + [
        {"alone"},
        {"alone"},
        {"also alone"},
    ]
    actual = collect_rows(
        compute_item_centrality(members(spark, baskets), 0.85, 4, max_broadcast_items)
    )
    assert {
        item: (degree, score) for item, degree, score in actual
    } == brute_force_pagerank(baskets, 0.85, 4)


def test_item_degree_with_overlapping_oversized_baskets(spark):
    baskets = [
        {f"i{i}" for i in item_ids} for item_ids in (range(6_000), range(4_000, 9_000))
    ]
    degree_counts = Counter(
        degree
        for (degree,) in collect_rows(
            compute_item_centrality(members(spark, baskets), 0.85, 1), "partners"
        )
    )
    assert degree_counts == {5_999: 4_000, 8_999: 2_000, 4_999: 3_000}
