"""Validating, repairing and deduplicating order documents.

No document can stop a run: each one is either normalized or given the first reason for which it is unusable.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import lru_cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_contains,
    array_size,
    coalesce,
    col,
    exists,
    isnull,
    lit,
    struct,
    transform,
    unix_micros,
    when,
    zip_with,
)

from starcart.functions.json_values import (
    as_money,
    as_struct,
    as_struct_array,
    as_string,
    as_whole_number,
    beyond_cents,
    is_blank,
    is_present,
)
from starcart.functions.times import (
    month_label,
    order_calendar_columns,
    parse_timestamp,
    utc_date,
)
from starcart.model import DEFAULT_CURRENCY, MONEY
from starcart.operators.dedup import deduplicate_by_rank
from starcart.operators.parsing import with_columns_once
from starcart.sources.order_feed import FEED_ARRIVAL_COLUMNS, parse_feed_documents

ORDER_COLUMNS = (
    "order_id",
    "user_id",
    "created_at",
    "amount",
    "amount_missing",
    "currency",
    "promo_code",
    "items",
)

BEFORE_SINCE = "before_since"

_HEADER_KEYS = ("order_id", "user_id", "created_at")
_BODY_KEYS = ("amount", "currency", "items", "metadata")
_ITEM_KEYS = ("sku", "qty", "price")

# Wide enough for the sum of any array of quantities times prices: one type for the cents, one for what lies beyond.
_CENTS_SUM_TYPE = "DECIMAL(33,2)"
_REMAINDER_SUM_TYPE = "DECIMAL(37,26)"


def validate_documents(documents: DataFrame, since: dt.date | None = None) -> DataFrame:
    """Check the VARIANT column `document`. Adds the `ORDER_COLUMNS` and `reject_reason`, null for a usable order.

    The first of these reasons that applies is given. Blank means absent, null, false, zero or empty.

    - malformed_json: the document is no JSON object.
    - missing_id: order_id or user_id is blank.
    - missing_created_at: created_at is blank.
    - bad_created_at: it is no ISO 8601 text of a real instant.
    - no_items: items is blank.
    - bad_type: an id, amount, currency, items, an item or one of its fields has a type or size its column cannot hold.
    - unrepairable_amount: there is no amount, and an explicitly null quantity keeps it from being computed.

    Repairs: an absent currency is the default one and an absent quantity is 0, while explicit nulls stay null. A
    missing amount is the sum over all items at their unrounded prices, those without a sku included, or null if that
    is not above 0.

    A document with both ids and a time before the UTC day `since` is read no further, and marked `BEFORE_SINCE`.
    """
    steps, verdict = _build_validation_columns(since)
    read = reduce(lambda rows, step: rows.withColumns(step), steps, documents)
    return with_columns_once(read, verdict).drop(
        *[name for step in steps for name in step if name not in verdict]
    )


@lru_cache(maxsize=8)
def _build_validation_columns(
    since: dt.date | None,
) -> tuple[list[dict[str, Column]], dict[str, Column]]:
    """The columns that read a document, step by step, and those of the result. Built once, for all batches."""
    head, sent = col("_head"), col("_sent")
    is_early = (
        utc_date("created_at") < lit(since.isoformat()).cast("date")
        if since
        else lit(False)
    )
    skipped = is_early & ~col("_lacks_id")
    steps = [
        {"_head": as_struct(col("document"), *_HEADER_KEYS)},
        {f"_{key}": as_string(head[key]) for key in _HEADER_KEYS},
        {
            "created_at": parse_timestamp(col("_created_at")),
            "_lacks_id": _is_blank_text(head["order_id"], "_order_id")
            | _is_blank_text(head["user_id"], "_user_id"),
        },
        {
            "_sent": when(skipped, None).otherwise(
                as_struct(col("document"), *_BODY_KEYS)
            )
        },
        {
            "_sent_items": as_struct_array(sent["items"], *_ITEM_KEYS),
            "_metadata": as_struct(sent["metadata"], "promo"),
        },
        {
            "order_id": when(sent.isNotNull(), col("_order_id")),
            "user_id": when(sent.isNotNull(), col("_user_id")),
            "amount": as_money(sent["amount"]),
            "amount_missing": ~is_present(sent["amount"]),
            "currency": when(sent["currency"].isNull(), DEFAULT_CURRENCY).otherwise(
                as_string(sent["currency"])
            ),
            "promo_code": as_string(col("_metadata.promo")),
            "items": transform("_sent_items", _parse_item),
        },
    ]
    verdict = {name: col(name) for name in ORDER_COLUMNS} | {
        "amount": when(col("amount_missing"), _amount_from_items()).otherwise(
            col("amount")
        ),
        "reject_reason": when(skipped, BEFORE_SINCE).otherwise(
            _reject_reason(head, sent)
        ),
    }
    return steps, verdict


def _is_blank_text(sent: Column, text: str) -> Column:
    """`is_blank`, with a shortcut for the usual case of a string, which the column `text` holds."""
    return coalesce(col(text) == "", is_blank(sent))


def _is_invalid_value(sent: Column, read: Column) -> Column:
    """A value was sent but could not be read as its column's type."""
    return is_present(sent) & read.isNull()


def _parse_item(item: Column) -> Column:
    return struct(
        as_string(item["sku"]).alias("sku"),
        when(item["qty"].isNull(), 0)
        .otherwise(as_whole_number(item["qty"]))
        .alias("qty"),
        as_money(item["price"]).alias("price"),
    )


def _is_invalid_item(sent: Column, read: Column) -> Column:
    return reduce(
        or_,
        [_is_invalid_value(sent[key], read[key]) for key in _ITEM_KEYS],
        sent.isNull(),
    )


def _amount_from_items() -> Column:
    def total(prices: Column, sql_type: str) -> Column:
        lines = zip_with("items.qty", prices, lambda qty, price: qty * price)
        return aggregate(
            array_compact(lines),
            lit(0).cast(sql_type),
            lambda a, b: (a + b).try_cast(sql_type),
        )

    cents = total(col("items.price"), _CENTS_SUM_TYPE).try_cast("DECIMAL(13,2)")
    exact = cents + total(
        transform("_sent_items.price", beyond_cents), _REMAINDER_SUM_TYPE
    )
    return when(exact > lit(0).cast(_REMAINDER_SUM_TYPE), exact.try_cast(MONEY))


def _reject_reason(head: Column, sent: Column) -> Column:
    items = col("items")
    bad_type = (
        isnull("order_id")
        | isnull("user_id")
        | _is_invalid_value(sent["amount"], col("amount"))
        | _is_invalid_value(sent["currency"], col("currency"))
        | _is_invalid_value(sent["items"], items)
        | array_contains(zip_with("_sent_items", items, _is_invalid_item), True)
    )
    return (
        when(head.isNull(), "malformed_json")
        .when(col("_lacks_id"), "missing_id")
        .when(
            col("created_at").isNull() & is_blank(head["created_at"]),
            "missing_created_at",
        )
        .when(col("created_at").isNull(), "bad_created_at")
        .when(coalesce(array_size(items) == 0, is_blank(sent["items"])), "no_items")
        .when(bad_type, "bad_type")
        .when(
            col("amount_missing") & exists(items["qty"], isnull), "unrepairable_amount"
        )
    )


def validate_feed(feed: DataFrame, since: dt.date | None = None) -> DataFrame:
    """`check_documents` for feed rows, as a batch or as a stream."""
    return validate_documents(parse_feed_documents(feed), since)


def is_valid_order() -> Column:
    """Whether a checked document is an order to be loaded."""
    return col("reject_reason").isNull()


def is_rejected() -> Column:
    """Whether a checked document is at fault, as opposed to usable or merely skipped."""
    return ~is_valid_order() & (col("reject_reason") != BEFORE_SINCE)


def version_sort_key(arrival: Sequence[str] = FEED_ARRIVAL_COLUMNS) -> Column:
    """Sort key among the versions of an order: the latest created_at first, then the earliest arrival."""
    return struct((-unix_micros("created_at")).alias("age"), *arrival)


def current_versions(
    checked: DataFrame,
    arrival: Sequence[str] = FEED_ARRIVAL_COLUMNS,
    columns: Sequence[Column | str] = ORDER_COLUMNS,
) -> DataFrame:
    """The winning version of each order. Only usable documents compete, so a broken amendment hides nothing.

    Only `arrival` and `columns`, which must include order_id and created_at, are sorted, shuffled and returned.
    """
    usable = checked.filter(is_valid_order()).select(*arrival, *columns)
    return deduplicate_by_rank(usable, ["order_id"], version_sort_key(arrival))


def extract_order_times(feed: DataFrame) -> DataFrame:
    """How each document's created_at text is read: its instant and UTC calendar values, all null if unreadable."""
    text = as_string(as_struct(col("document"), "created_at")["created_at"])
    return (
        with_columns_once(parse_feed_documents(feed), {"created_text": text})
        .filter(col("created_text").isNotNull())
        .select(
            "doc_seq",
            "created_text",
            parse_timestamp(col("created_text")).alias("created_at"),
        )
        .withColumns(order_calendar_columns("created_at"))
        .withColumn("month_label", month_label("order_date"))
    )
