"""Test source mixing targets against exact arithmetic and check the properties of pivotal rounding."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest

from starcart.llm import queries
from starcart.llm.mixing import MixSettings, apply_mix, plan_mix, assign_cyclic_weights
from starcart.llm.tables import read_documents
from tests.llm.corpus import documents
from tests.support import row_multiset, make_df, get_physical_plan, collect_rows

SCHEMA = "doc_id BIGINT, text STRING, source STRING"
WEIGHTS_SCHEMA = "source STRING, weight INT"


def size(text):
    return len((text or "").encode().split())


def exact_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += size(text)
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((3, 1, 2))
        )
    )
    remaining_budget, capped_targets = Fraction(3, 2) * sizes.total(), {}
    while True:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            sources_over_cap := [
                source for source in shares if shares[source] > 2 * sizes[source]
            ]
        ):
            return capped_targets | shares
        for source in sources_over_cap:
            capped_targets[source], remaining_budget = (
                2 * sizes[source],
                remaining_budget - 2 * sizes[source],
            )
            del weights[source]


def assert_near_targets(rows, plan_rows):
    """Check per-source totals against exact targets. `plan_rows` has (source, target, words, copies) per sampling unit."""
    targets = exact_targets(rows)
    sampled_words = Counter()
    max_unit_words = defaultdict(int)
    for source, target, word_count, copies in plan_rows:
        assert target == pytest.approx(float(targets[source])) and 0 <= copies <= 2
        sampled_words[source] += word_count * copies
        max_unit_words[source] = max(max_unit_words[source], word_count)
    assert all(
        abs(sampled_words[source] - target) <= max_unit_words[source]
        for source, target in targets.items()
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = (
        ["hot"] * 600
        + ["Z", "a", "é", "\N{FULLWIDTH TILDE}", "😀", None] * 40
        + ["tiny"]
    )
    regular_rows = [
        (i, "w\xa0w\t" * rng.randint(0, 40), source) for i, source in enumerate(sources)
    ]
    return regular_rows + [
        (None, "a b", "a"),
        (5, None, "a"),
        (6, "", "wordless"),
        *[(7, "a b c", "hot")] * 3,
    ]


@pytest.mark.parametrize("fan_in", [3, 64])
def test_each_source_is_within_one_document_of_target(
    spark, small_batches, rows, fan_in
):
    docs = documents(spark, rows, SCHEMA)
    plan = plan_mix(
        docs, assign_cyclic_weights(docs, (3, 1, 2)), MixSettings(fan_in=fan_in)
    )
    assert sum(count for (count,) in collect_rows(plan, "rows")) == len(rows)
    assert_near_targets(
        rows, collect_rows(plan.selectExpr("source", "target", "size * rows", "copies"))
    )


def test_mix_replicates_whole_rows_independent_of_partitioning(spark, rows):
    docs = documents(spark, rows, SCHEMA)
    weights = assign_cyclic_weights(docs, (3, 1, 2))
    plan = plan_mix(docs, weights)
    mixed = apply_mix(docs, plan_mix(docs.repartition(7), weights))
    assert row_multiset(mixed).keys() <= row_multiset(docs).keys()
    expected = Counter()
    for doc_id, source, count, copies in collect_rows(
        plan, "doc_id", "source", "rows", "copies"
    ):
        expected[doc_id, source] += count * copies
    assert row_multiset(mixed, "doc_id", "source") == expected


def test_sampling_rate_is_independent_of_document_length(spark):
    docs = documents(
        spark, [(i, "w " * (1, 10, 100)[i % 3], "only") for i in range(9_000)], SCHEMA
    )
    plan = plan_mix(
        docs,
        make_df(spark, [("only", 1)], WEIGHTS_SCHEMA),
        MixSettings(total_share=0.3, fan_in=4),
    )
    rates = dict(plan.groupBy("size").avg("copies").collect())
    assert rates == dict.fromkeys((1, 10, 100), pytest.approx(0.3, abs=0.03))


def test_excludes_sources_without_weight_and_caps_upsampling(spark):
    docs = documents(
        spark,
        [(1, "a b", "wanted"), (2, "a b c d e f", "unlisted"), (3, "a", "zero")],
        SCHEMA,
    )
    plan = plan_mix(docs, make_df(spark, [("wanted", 1), ("zero", 0)], WEIGHTS_SCHEMA))
    assert sorted(collect_rows(plan, "doc_id", "target", "copies")) == [
        (1, 4, 2),
        (2, 0, 0),
        (3, 0, 0),
    ]


def test_empty_input_returns_empty_mix(spark):
    docs = documents(spark, [], SCHEMA)
    assert apply_mix(
        docs, plan_mix(docs, assign_cyclic_weights(docs, (3, 1, 2)))
    ).isEmpty()


def test_query_returns_every_document_without_python_udfs(spark, corpus, capsys):
    rows = collect_rows(read_documents(spark, corpus), "doc_id", "text", "source")
    result = queries.mix_sources(spark, corpus)
    assert row_multiset(result, "doc_id", "size") == Counter(
        (doc_id, size(text)) for doc_id, text, _ in rows
    )
    assert result.filter("taken <> size * copies").isEmpty()
    assert_near_targets(
        rows, collect_rows(result, "source", "target", "size", "copies")
    )
    assert "Python" not in get_physical_plan(result, capsys)
