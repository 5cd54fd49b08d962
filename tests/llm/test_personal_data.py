"""Test PII detection against reference regexes. All addresses, card numbers and accounts are synthetic."""

from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcart.llm import queries
from starcart.llm.personal_data import find_spans, mask_pii, with_pii_spans
from starcart.llm.tables import read_documents
from tests.llm.corpus import documents
from tests.support import row_multiset, collect_rows


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_luhn_valid(digits):
    doubled = [2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]]
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 16 <= len(extract_digits(match)) <= 19
        and is_luhn_valid(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


FRAGMENTS = [
    "a",
    "_",
    "@",
    "b.c",
    "@b.c",
    ".",
    "1",
    "0",
    "256",
    "1.2",
    ".3.4",
    " ",
    "-",
    "+",
    "(",
    "😀",
    "٣",
    "\n",
]
FRAGMENTS += ["4111111111111111", "4111 1111", "+1 (555) 555-0100"]


@settings(max_examples=2_000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_base_spans_match_reference_detectors(text):
    assert [
        span[:3] for span in find_spans(text, 0.5) if span.base
    ] == find_reference_spans(text)


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("pay to GB82 WEST 1234 5698 7654 32 now", ["GB82 WEST 1234 5698 7654 32"]),
        ("pay to GB82 WEST 1234 5698 7654 33 now", []),
        ("pay BE68 5390 0754 7034 EUR 20", ["BE68 5390 0754 7034"]),
        ("GB82WEST12345698765432 2025 BIC", ["GB82WEST12345698765432"]),
        (
            "RE25 BE68 5390 0754 7034 BE71 0961 2345 6769",
            ["BE68 5390 0754 7034", "BE71 0961 2345 6769"],
        ),
        ("pay BE68 5390 0754 7035 EUR 20", []),
        ("amex 378282246310005", ["378282246310005"]),
        ("amex 378282246310006", []),
        ("tracking 378282246310005", []),
        ("ssn 078-05-1120", ["078-05-1120"]),
        ("just 078-05-1120", []),
        ("call (555) 555-0100 at 2001:db8::1", ["2001:db8::1", "(555) 555-0100"]),
        (
            "+1 (555) 555-0100 4111111111111111",
            ["4111111111111111", "+1 (555) 555-0100"],
        ),
    ],
)
def test_additional_spans_depend_on_validators_and_context(text, found):
    assert [text[span.start : span.end] for span in find_spans(text, 0.5)] == found


def test_context_adjusts_base_span_score_without_dropping_span():
    scores = [
        span.score
        for word in ("version", "at", "server")
        for span in find_spans(f"{word} 1.2.3.4", 0.5)
    ]
    assert scores == [0.3, 0.6, 0.9]


def test_handles_null_empty_and_very_long_texts(spark, small_batches):
    long_text = (
        "a" * 500_000
        + " "
        + "7" * 500_000
        + ".1.1.1 "
        + "0" * 9_000
        + "1.1.1.1 😀 x@y.test"
    )
    rows = [(1, None), (2, ""), (3, long_text), (None, "x@y.test"), (None, "x@y.test")]
    actual = collect_rows(with_pii_spans(documents(spark, rows)), "doc_id", "spans")
    kinds = sorted(
        ([span["kind"] for span in spans], doc_id or 0) for doc_id, spans in actual
    )
    assert kinds == [
        ([], 1),
        ([], 2),
        (["email"], 0),
        (["email"], 0),
        (["email", "ip"], 3),
    ]
    assert dict(actual)[3][0]["end"] == len(long_text)
    assert with_pii_spans(documents(spark, [])).isEmpty()


def test_masking_only_changes_pii_spans(spark):
    rows = [
        (1, "é x@y.test, 1.2.3.4@z.test or 4111-1111-1111-1111."),
        (2, None),
        (3, ""),
        (4, "room 7"),
    ]
    expected = [(1, "é [EMAIL], [EMAIL] or [CARD]."), *rows[1:]]
    assert row_multiset(mask_pii(documents(spark, rows))) == row_multiset(
        documents(spark, expected)
    )


def test_query_counts_and_hashes_base_spans(spark, corpus):
    results_by_id = {
        row[0]: row[1:]
        for row in collect_rows(queries.find_personal_data(spark, corpus))
    }
    for doc_id, text in collect_rows(read_documents(spark, corpus), "doc_id", "text"):
        expected_spans = [
            ":".join(map(str, span)) for span in find_reference_spans(text)
        ]
        *counts, digest, spans = results_by_id.pop(doc_id)
        assert counts == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in REFERENCE_DETECTORS
        ]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert set(expected_spans) <= set(spans.split(","))
    assert not results_by_id
