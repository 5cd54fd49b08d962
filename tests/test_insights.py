"""Test mining results against brute-force references and model predictions against held-out data."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import islice

import pytest
from pyspark.sql.functions import col, when

from starcart.definitions import load_sql_definition
from starcart.insights import queries
from starcart.insights.categories import predict_categories
from starcart.insights.prices import estimate_prices
from starcart.insights.recommendations import (
    get_first_purchases,
    recommend,
    get_purchase_transitions,
)
from starcart.quality.heavy_keys import find_heavy_hitters
from starcart.quality.queries import approx_heavy_keys
from starcart.sources.tables import SCHEMAS, read_facts, read_table
from starcart.workspace import TASK_ROWS_SETTING, session_settings
from tests.brute_force import brute_force_pagerank
from tests.support import (
    row_multiset,
    make_fact_df,
    make_df,
    make_fact_row,
    get_physical_plan,
    collect_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def large_shop(test_data):
    return f"{test_data}/sf0.1"


def group_by_key(pairs):
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def get_latest_order_lines(shop, *columns):
    return collect_rows(
        run_sql(shop, load_sql_definition("star/latest_version_lines")), *columns
    )


def test_frequent_baskets_match_order_set_intersections(spark, shop):
    orders_by_sku = group_by_key(get_latest_order_lines(shop, "sku", "order_id"))
    all_orders = set().union(*orders_by_sku.values())

    def extend_itemset(skus, order_ids):
        for sku in sorted(orders_by_sku):
            if (not skus or sku > skus[-1]) and len(
                shared_orders := order_ids & orders_by_sku[sku]
            ) >= 5:
                yield [*skus, sku], len(skus) + 1, len(shared_orders), len(
                    shared_orders
                ) / len(all_orders)
                yield from extend_itemset([*skus, sku], shared_orders)

    expected = [row for row in extend_itemset([], all_orders) if row[1] > 1]
    assert sorted(collect_rows(queries.frequent_baskets(spark, shop))) == expected


def test_product_centrality_matches_brute_force_pagerank(spark, shop):
    baskets = list(
        group_by_key(get_latest_order_lines(shop, "order_id", "sku")).values()
    )
    actual = {
        sku: (degree, score)
        for sku, degree, score in collect_rows(queries.product_centrality(spark, shop))
    }
    assert actual == (brute_force_pagerank(baskets, 0.85, 15) if baskets else {})


def test_heavy_hitters_are_exact_within_sketch_capacity(spark, shop):
    expected = [
        row
        for row in collect_rows(
            run_sql(shop, load_sql_definition("quality/key_counts"))
        )
        if row[2] * 200 >= row[3]
    ]
    assert row_multiset(approx_heavy_keys(spark, shop)) == Counter(expected)


def test_heavy_hitters_stay_within_error_bounds_with_many_rare_keys(spark):
    bucket = col("id") % 1_000
    key = (
        when(bucket < 333, "third")
        .when(bucket < 338, "at the limit")
        .when(bucket < 341, "too light")
    )
    df = spark.range(1_000_000).select(
        key.otherwise(col("id").cast("string")).alias("key")
    )
    actual = dict(
        collect_rows(find_heavy_hitters(df, ["key"]), "key_value", "estimated_lines")
    )
    assert actual == {
        "third": pytest.approx(333_000, abs=1_000),
        "at the limit": pytest.approx(5_000, abs=1_000),
    }


def test_category_accuracy_meets_threshold_on_held_out_products(spark, large_shop):
    test_df = queries.predict_product_category(spark, large_shop).filter(
        "role = 'test'"
    )
    is_correct = [
        known == predicted
        for known, predicted in collect_rows(
            test_df, "known_category", "predicted_category"
        )
    ]
    assert sum(is_correct) / len(is_correct) >= 0.85


def test_every_named_product_gets_a_category_from_the_training_set(spark, shop):
    result = queries.predict_product_category(spark, shop).toArrow()
    assert row_multiset(result.drop_columns("predicted_category")) == row_multiset(
        run_sql(shop, load_sql_definition("insights/product_roles"))
    )
    train_categories = {
        known
        for role, known in collect_rows(result, "role", "known_category")
        if role == "train"
    }
    for predictions in group_by_key(
        collect_rows(result, "name", "predicted_category")
    ).values():
        assert len(predictions) == 1 and predictions <= train_categories


def test_held_out_categories_do_not_leak_into_predictions(spark, usual_shop):
    catalog_df = read_table(spark, usual_shop, "product_catalog")
    altered_df = catalog_df.withColumn(
        "category", when(col("sku").rlike("[012]$"), "Other").otherwise(col("category"))
    )
    results = [
        predict_categories(df, col("sku").rlike("[012]$"))
        for df in (altered_df, catalog_df)
    ]
    assert row_multiset(results[0], "sku", "predicted_category") == row_multiset(
        results[1], "sku", "predicted_category"
    )


def test_vocabulary_is_not_truncated_with_many_categories(spark):
    name_expr = "translate(string(id), '0123456789', 'abcdefghij')"
    catalog_df = spark.range(5_000).selectExpr(
        "string(id) AS sku", f"{name_expr} AS name", "string(id) AS category"
    )
    assert (
        predict_categories(catalog_df)
        .filter("role = 'train' AND predicted_category = known_category")
        .count()
        == 5_000
    )


@pytest.mark.parametrize(("known", "predicted"), [("UNKNOWN", None), ("Toys", "Toys")])
def test_category_prediction_with_little_or_no_training_data(spark, known, predicted):
    catalog_df = make_df(
        spark,
        [("a9", "42", known, None), ("a0", "mug", "Kitchen", None)],
        SCHEMAS["product_catalog"],
    )
    assert (
        collect_rows(
            predict_categories(catalog_df, col("sku") == "a0"), "predicted_category"
        )
        == [(predicted,)] * 2
    )


def test_price_estimates_are_within_tolerance_for_most_held_out_lines(
    spark, large_shop
):
    result = queries.impute_missing_prices(spark, large_shop)
    estimates = {
        row[:3]: row[3]
        for row in collect_rows(
            result, "sku", "currency", "month_label", "estimated_price"
        )
    }
    held_out = run_sql(
        large_shop,
        "SELECT sku, currency, strftime(order_date, '%Y-%m'), price::DOUBLE FROM mart_fact_order "
        "WHERE price > 0 AND order_id LIKE '%0'",
    )
    within_tolerance = [
        abs(estimates[row[:3]] - row[3]) <= 0.1 * row[3]
        for row in collect_rows(held_out)
    ]
    assert sum(within_tolerance) / len(within_tolerance) >= 0.7


def test_every_sku_currency_month_gets_a_positive_price(spark, shop):
    result = queries.impute_missing_prices(spark, shop).toArrow()
    assert row_multiset(result.drop_columns("estimated_price")) == row_multiset(
        run_sql(shop, load_sql_definition("insights/price_cells"))
    )
    assert all(
        0 < price < math.inf for (price,) in collect_rows(result, "estimated_price")
    )


def test_held_out_prices_do_not_leak_into_estimates(spark, usual_shop):
    lines_df = read_facts(spark, usual_shop)
    is_held_out = col("order_id").endswith("0")
    altered_df = lines_df.withColumn(
        "price", col("price") * when(is_held_out, 7).otherwise(1)
    )
    assert row_multiset(estimate_prices(altered_df, is_held_out)) == row_multiset(
        estimate_prices(lines_df, is_held_out)
    )
    assert estimate_prices(lines_df).filter("test_lines > 0").isEmpty()


def test_no_price_is_estimated_without_training_lines(spark):
    lines_df = make_fact_df(
        spark,
        make_fact_row("o10"),
        make_fact_row("o11", price=Decimal(0)),
        make_fact_row("o12", price=None),
    )
    estimates_df = estimate_prices(lines_df, held_out=col("order_id") == "o10")
    assert collect_rows(
        estimates_df, "unpriced_lines", "test_lines", "estimated_price"
    ) == [(2, 1, None)]


def purchases(shop, date_condition):
    return group_by_key(
        collect_rows(
            run_sql(
                shop,
                f"SELECT user_id, sku FROM mart_fact_order WHERE order_date {date_condition}",
            )
        )
    )


def test_recommendations_beat_popularity_baseline_on_hit_rate_and_coverage(
    spark, large_shop
):
    past_skus = purchases(large_shop, "< '2025-02-01'")
    future_skus = purchases(large_shop, ">= '2025-02-01'")
    buyer_counts = Counter(sku for skus in past_skus.values() for sku in skus)
    ranking = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))
    best_sellers = {
        user: set(islice((sku for sku in ranking if sku not in skus), 10))
        for user, skus in past_skus.items()
    }
    recommendations = group_by_key(
        collect_rows(queries.recommend_products(spark, large_shop), "user_id", "sku")
    )

    def count_hits(skus_by_user):
        return sum(
            bool(skus & future_skus[user]) for user, skus in skus_by_user.items()
        )

    assert count_hits(recommendations) > count_hits(best_sellers)
    assert len(set().union(*recommendations.values())) >= 10 * len(
        set().union(*best_sellers.values())
    )


def test_recommendations_fill_top_k_and_exclude_purchased_products(spark, shop):
    past_skus = purchases(shop, "< '2025-02-01'")
    catalog = set().union(*past_skus.values())
    recommendations = defaultdict(list)
    for user, position, sku in sorted(
        collect_rows(queries.recommend_products(spark, shop))
    ):
        recommendations[user].append(sku)
        assert (
            position == len(set(recommendations[user]))
            and sku in catalog - past_skus[user]
        )
    assert all(
        len(recommendations[user]) == min(10, len(catalog - skus))
        for user, skus in past_skus.items()
    )


def test_future_purchases_do_not_leak_into_recommendations(spark, usual_shop):
    train_df = (
        read_facts(spark, usual_shop).filter("order_date < '2025-02-01'").repartition(3)
    )
    assert row_multiset(recommend(train_df)) == row_multiset(
        queries.recommend_products(spark, usual_shop)
    )


def test_co_purchased_product_outranks_best_seller(spark):
    lines = [
        make_fact_row(sku=sku, user_id=f"camper{i}")
        for i in range(20)
        for sku in ("tent", "pegs")
    ]
    lines += [make_fact_row(sku="mug", user_id=f"drinker{i}") for i in range(25)] + [
        make_fact_row(sku="tent", user_id="new")
    ]
    recommendations_df = recommend(make_fact_df(spark, *lines)).filter(
        "user_id = 'new'"
    )
    assert sorted(collect_rows(recommendations_df, "position", "sku")) == [
        (1, "pegs"),
        (2, "mug"),
    ]


def test_transitions_link_consecutive_purchases_in_long_histories(spark):
    lines_df = spark.range(30_001).selectExpr(
        "'guest' AS user_id", "id AS sku", "timestamp_seconds(id) AS created_at"
    )
    assert sorted(
        collect_rows(get_purchase_transitions(get_first_purchases(lines_df)))
    ) == [(sku, sku + 1) for sku in range(30_000)]


def test_scoring_partitions_scale_with_candidate_count(spark, capsys):
    lines_df = spark.range(2_000).selectExpr(
        "id % 500 AS user_id", "id AS sku", "timestamp_seconds(id) AS created_at"
    )
    with session_settings(spark, {TASK_ROWS_SETTING: 100}):
        recommendations_df = recommend(lines_df)
    (num_partitions,) = re.findall(
        r"hashpartitioning\(user_id#\w+, sku#\w+, (\d+)\), REPART",
        get_physical_plan(recommendations_df, capsys),
    )
    assert int(num_partitions) >= 90 and row_multiset(
        recommendations_df
    ) == row_multiset(recommend(lines_df))


def test_recommends_long_tail_when_user_bought_nearly_all_products(spark):
    user_id_expr = "if(id < 10020, 'guest', 'ann') AS user_id"
    lines_df = spark.range(10_025).selectExpr(
        user_id_expr, "id AS sku", "timestamp_seconds(id) AS created_at"
    )
    recommendations_df = recommend(lines_df).filter("user_id = 'guest'")
    assert sorted(collect_rows(recommendations_df, "position", "sku")) == list(
        enumerate(range(10_020, 10_025), start=1)
    )
