"""Tests for order document parsing, validation and deduplication. The invalid documents are synthetic."""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql.functions import col, lit

from starcart.functions.money import parse_money
from starcart.functions.text import format_money, format_percent
from starcart.functions.times import parse_timestamp
from starcart.star.documents import validate_feed, current_versions
from starcart.star.facts import fact_rows, explode_order_lines
from tests.support import (
    day,
    make_feed_df,
    make_df,
    make_order,
    collect_rows,
    parse_utc,
)

EMPTY_VALUES = (..., None, False, 0, 0.0, -0.0, "", [], {})


def checked(spark, documents, *columns):
    return collect_rows(
        validate_feed(make_feed_df(spark, *documents)).orderBy("doc_seq"), *columns
    )


def make_item(**fields):
    return {
        key: value
        for key, value in ({"sku": "mug", "qty": 1, "price": 2} | fields).items()
        if value is not ...
    }


def test_reject_reason_is_first_failed_check(spark):
    valid_json = json.dumps(make_order())
    cases = [
        (make_order(), None),
        (f"\n {valid_json}\t", None),
        (make_order(order_id="0", amount=0), None),
        (make_order(items=[make_item(qty=None)]), None),
        (make_order(items=[{}]), None),
        *[
            (payload, "malformed_json")
            for payload in (
                None,
                "",
                "[]",
                "null",
                valid_json[:-1],
                valid_json + "x",
                valid_json + valid_json,
            )
        ],
        (valid_json + "]", "malformed_json"),
        (valid_json.replace("21", "NaN"), "malformed_json"),
        *[(make_order(order_id=value), "missing_id") for value in EMPTY_VALUES],
        *[
            (make_order(user_id=value, created_at=None, items=[]), "missing_id")
            for value in EMPTY_VALUES
        ],
        *[
            (make_order(created_at=value, items=[]), "missing_created_at")
            for value in EMPTY_VALUES
        ],
        *[
            (make_order(created_at=value, items=[]), "bad_created_at")
            for value in ("01/03/2025", "2025-02-30", 1740960001)
        ],
        *[(make_order(items=value, amount="9"), "no_items") for value in EMPTY_VALUES],
        *[
            (make_order(items=value), "bad_type")
            for value in ("[]", make_item(), [None], [make_item(), 3])
        ],
        *[
            (make_order(items=[make_item(qty=value)]), "bad_type")
            for value in ("2", 1.5, 2**31, True)
        ],
        *[
            (make_order(items=[make_item(price=value)]), "bad_type")
            for value in ("n/a", "2", 1e10)
        ],
        (make_order(items=[make_item(sku=5)]), "bad_type"),
        *[
            (make_order(**{key: value}), "bad_type")
            for key in ("order_id", "user_id")
            for value in (7, True, [0])
        ],
        (make_order(order_id=7, items=[]), "no_items"),
        (valid_json.replace('"o1"', "0e5"), "missing_id"),
        (valid_json.replace('"o1"', "0.000"), "missing_id"),
        (make_order(order_id="false", user_id="[]", items=[make_item(qty=2.0)]), None),
        (valid_json.replace('"qty": 2', '"qty": 2e1'), None),
        (make_order(amount="21"), "bad_type"),
        (make_order(amount=1e21), "bad_type"),
        (make_order(currency=840), "bad_type"),
        (
            make_order(amount=None, items=[make_item(), make_item(qty=None, sku=None)]),
            "unrepairable_amount",
        ),
    ]
    assert checked(spark, [document for document, _ in cases], "reject_reason") == [
        (reason,) for _, reason in cases
    ]


def test_validates_very_large_and_deeply_nested_json(spark):
    def make_payload(extra_json):
        return json.dumps(
            make_order(metadata={"promo": "SPRING", "extra": "HERE"})
        ).replace('"HERE"', extra_json)

    valid = [
        f'"{"n" * 21_000_000}"',
        "[" * 50_000 + "]" * 50_000,
        f'{{"{"k" * 60_000}": 1}}',
        "1" * 5_000,
    ]
    malformed = [
        f'"{"n" * 21_000_000}\\x"',
        "[" * 5_000 + "NaN" + "]" * 5_000,
        "[" * 5_000 + "}" * 5_000,
        "0" * 5_000,
    ]
    actual = checked(
        spark, map(make_payload, valid + malformed), "reject_reason", "promo_code"
    )
    assert actual == [(None, "SPRING")] * 4 + [("malformed_json", None)] * 4


def test_missing_amount_defaults_to_sum_of_items_if_positive(spark):
    documents = [
        make_order(
            amount=None,
            items=[
                make_item(qty=3, price=1.005),
                make_item(sku=None, price=5),
                make_item(price=None),
                make_item(qty=...),
            ],
        ),
        make_order(amount=..., items=[make_item(qty=-1)]),
        make_order(amount=..., items=[make_item(qty=2_000_000_000, price=99)]),
        make_order(amount=0),
        make_order(amount=-19.995),
        make_order(amount=None, items=[make_item(price=0.004)]),
        make_order(
            amount=None,
            items=[make_item(price=0.00499999999999999), make_item(qty=2, price=1)],
        ),
    ]
    expected_amounts = [
        Decimal("8.02"),
        None,
        None,
        Decimal(0),
        Decimal(-20),
        Decimal(0),
        Decimal(2),
    ]
    assert checked(spark, documents, "amount") == [
        (amount,) for amount in expected_amounts
    ]


def test_currency_defaults_to_usd_only_when_absent(spark):
    documents = [
        make_order(),
        make_order(currency=None),
        make_order(currency=""),
        make_order(Currency="EUR"),
    ]
    assert checked(spark, documents, "currency") == [("USD",), (None,), ("",), ("USD",)]


def test_promo_code_requires_string_in_metadata_object(spark):
    metadata = [{"promo": "SPRING "}, {"promo": ""}, {"promo": 15}, {"promo": None}, {}]
    metadata += [["promo"], '{"promo":"X"}', ...]
    codes = checked(
        spark, [make_order(metadata=value) for value in metadata], "promo_code"
    )
    assert codes == [("SPRING ",), ("",)] + [(None,)] * 6


def test_keeps_latest_valid_version_and_breaks_ties_by_first_arrival(spark):
    documents = [
        make_order("amended", "2025-03-01T10:00:00Z"),
        make_order("amended", "2025-03-02T10:00:00Z"),
        make_order("tied", "2025-03-01T12:00:00+02:00"),
        make_order("tied", "2025-03-01T10:00:00Z"),
        make_order("broken later", "2025-03-01T10:00:00Z"),
        make_order("broken later", "2025-03-02T10:00:00Z", items=[]),
        make_order("Tied", "2025-03-01T10:00:00Z"),
    ]
    doc_seq_by_order = dict(
        collect_rows(
            current_versions(validate_feed(make_feed_df(spark, *documents))),
            "order_id",
            "doc_seq",
        )
    )
    assert doc_seq_by_order == {"amended": 2, "tied": 3, "broken later": 5, "Tied": 7}


def test_order_lines_preserve_item_position_and_apply_defaults(spark):
    items = [
        make_item(sku=""),
        make_item(qty=...),
        make_item(qty=None),
        make_item(price=None),
    ]
    items += [make_item(qty=2_000_000_000, price=99), make_item(qty=-2)]
    lines_df = explode_order_lines(
        current_versions(validate_feed(make_feed_df(spark, make_order(items=items))))
    ).orderBy("item_no")
    assert collect_rows(
        lines_df, "item_no", "qty", "price", "price_missing", "line_total"
    ) == [
        (2, 0, 2, False, 0),
        (3, None, 2, False, None),
        (4, 1, 0, True, 0),
        (5, 2_000_000_000, 99, False, None),
        (6, -2, 2, False, -4),
    ]


def test_order_date_uses_utc(spark):
    facts_df = fact_rows(
        current_versions(
            validate_feed(
                make_feed_df(spark, make_order(created_at="2024-12-31T20:00:00-05:00"))
            )
        )
    )
    assert collect_rows(
        facts_df, "order_date", "order_year", "order_month", "order_day"
    ) == [(day("2025-01-01"), 2025, 1, 1)]


def test_parse_timestamp_accepts_only_valid_iso_timestamps(spark):
    valid = {
        "2025-03-09": parse_utc("2025-03-09"),
        "2025-03-09 02:30:00": parse_utc("2025-03-09T02:30:00"),
        "2025-03-09T02:30:00.123456789+05:30": parse_utc("2025-03-08T21:00:00.123456"),
        "2024-02-29T23:59:59-18:00": parse_utc("2024-03-01T17:59:59"),
        "1582-10-10": parse_utc("1582-10-10"),
    }
    invalid = [
        *(
            "2025-02-29",
            "2025-3-9",
            " 2025-03-09",
            "2025-03-09\n",
            "2025-03-09Z",
            "2025-03-09T10:00",
            "٢٠٢٥-٠٣-٠٩",
        ),
        *(
            "2025-03-09T24:00:00",
            "2025-03-09T10:00:60",
            "2025-03-09t10:00:00",
            "2025-03-09T10:00:00.1234567890",
        ),
        *(
            "2025-03-09T10:00:00+18:01",
            "2025-03-09T10:00:00+0100",
            "0000-01-01",
            "9999-12-31T23:00:00-05:00",
        ),
    ]
    input_df = make_df(spark, [(text,) for text in [*valid, *invalid]], "text STRING")
    parsed = dict(
        collect_rows(input_df.withColumn("instant", parse_timestamp(col("text"))))
    )
    assert parsed == valid | dict.fromkeys(invalid)


def test_parse_money_accepts_only_plain_numbers_in_range(spark):
    valid = {
        " 9.955 ": "9.96",
        "-1.005": "-1.01",
        "+.5": "0.5",
        "7.": "7",
        "1.2e2": "120",
        "1e-999999999": "0",
    }
    invalid = [
        "",
        ".",
        "12,45",
        "$9.95",
        "on request",
        "1e10",
        "1e999999999",
        "NaN",
        "1d",
        "\t3",
        "1 000",
    ]
    input_df = make_df(spark, [(text,) for text in [*valid, *invalid]], "text STRING")
    parsed = dict(collect_rows(input_df.withColumn("price", parse_money(col("text")))))
    assert parsed == {
        text: Decimal(price) for text, price in valid.items()
    } | dict.fromkeys(invalid)


def test_formats_money_and_percent(spark):
    labels = [format_money(lit(Decimal(text))) for text in ("1234.50", "-0.75")] + [
        format_percent(lit(0.125))
    ]
    assert tuple(spark.range(1).select(*labels).first()) == (
        "$1,234.50",
        "$-0.75",
        "12.5%",
    )
