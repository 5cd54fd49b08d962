"""Check physical plans for performance regressions that timings on small tables would not reveal."""

from __future__ import annotations

import re

import pytest

from starcart.quality.queries import dq_orphan_keys
from starcart.reports import queries as reports
from starcart.reports.charts import build_chart_points
from starcart.sources import queries as sources
from starcart.sources.tables import read_mart, read_table
from starcart.star import queries as star
from starcart.star.documents import validate_feed, current_versions
from starcart.star.facts import fact_rows
from starcart.star.history import USER_HISTORY
from starcart.workspace import session_settings
from tests.support import day, get_physical_plan


@pytest.fixture
def plan(spark, capsys):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 2_000}):
        yield lambda df: get_physical_plan(df, capsys)


def test_fact_build_uses_one_parse_and_one_shuffle(spark, usual_shop, plan):
    facts_df = fact_rows(
        current_versions(validate_feed(read_table(spark, usual_shop, "order_feed")))
    )
    plan_text = plan(facts_df.filter("order_id > 'A' AND qty > 1"))
    _, before_shuffle = plan_text.split("Exchange")
    assert "partial_min_by" in before_shuffle
    # The single Python UDF and the second parse only process long payloads that failed the first parse.
    assert (
        len(re.findall(r"parseJson\(concat\(\[, payload", plan_text)) == 1
        and plan_text.count("parseJson") == 2
    )
    assert plan_text.count("Python") == 1 and re.search(
        r"ArrowEvalPython.*isnull\(_as_sent", plan_text
    )


def test_header_deduplication_prunes_items_before_aggregation(spark, usual_shop, plan):
    (partial_aggregate,) = re.findall(
        r"partial_min_by.*", plan(star.dedup_latest_order_docs(spark, usual_shop))
    )
    assert "item_count" in partial_aggregate and "items" not in partial_aggregate


def test_items_are_not_extracted_from_skipped_documents(spark, usual_shop, plan):
    plan_text = plan(
        validate_feed(
            read_table(spark, usual_shop, "order_feed"), since=day("2025-04-01")
        )
    )
    guarded_casts = re.findall(
        r"THEN null ELSE try_cast\(document#\d+ as struct<[^>]*items:variant", plan_text
    )
    assert len(guarded_casts) == plan_text.count("items:variant") == 1


def test_reports_and_checks_avoid_redundant_fact_scans(spark, usual_shop, plan):
    assert (
        plan(reports.report_users_by_country(spark, usual_shop)).count(
            "mart_fact_order"
        )
        == 1
    )
    assert plan(dq_orphan_keys(spark, usual_shop)).count("mart_fact_order") == 2
    assert "mart_fact_order" not in plan(
        build_chart_points(read_mart(spark, usual_shop))
    )


@pytest.mark.parametrize("query", [sources.read_order_files, sources.audit_order_files])
def test_file_query_results_do_not_rescan_source_files(spark, usual_shop, plan, query):
    assert "FileScan" not in plan(query(spark, usual_shop))


def test_top_n_prunes_columns_and_avoids_global_sort(spark, usual_shop, plan):
    plan_text = plan(reports.top_skus_by_quantity(spark, usual_shop))
    assert (
        "ReadSchema: struct<sku:string,qty:int>" in plan_text
        and "TakeOrderedAndProject(limit=10" in plan_text
    )


def test_discount_report_pushes_down_filters_and_has_no_joins(spark, usual_shop, plan):
    plan_text = plan(reports.discounts_against_list_price(spark, usual_shop))
    assert re.search(
        r"PushedFilters: .*EqualTo\(currency,USD\).*GreaterThan\(qty,0\)", plan_text
    )
    assert "Join" not in plan_text


def test_skew_handling_adds_no_shuffles_without_hot_keys(spark, usual_shop, plan):
    assert plan(star.enforce_fact_primary_key(spark, usual_shop)).count("Exchange") == 1
    assert (
        plan(USER_HISTORY.build(read_table(spark, usual_shop, "user_extracts"))).count(
            "Exchange"
        )
        == 2
    )
