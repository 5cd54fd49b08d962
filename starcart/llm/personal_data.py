"""Detect and mask personally identifiable information (PII).

Regular expressions find candidate spans, validators such as Luhn and mod-97 check them, and context words raise or
lower their score. Detection is a single pass over whole texts, needs no shuffle, and is linear in the text length.

Null and empty texts have no spans. Rows are processed independently, so duplicates and null ids need no special case.
"""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from starcart.llm.columns import apply_text_udf

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, score: double, base: boolean>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
            "base": pa.bool_(),
        }
    )
)

CONTEXT_CHARACTERS = 40
CONTEXT_WEIGHT = 0.3

# Context words for each PII kind: (words that raise the score, words that lower it).
CONTEXT_WORDS = {
    "email": ({"email", "mail", "contact", "reply"}, {"git", "ssh"}),
    "ip": (
        {"ip", "ipv6", "host", "server", "address", "client"},
        {"version", "release", "section", "build"},
    ),
    "card": (
        {"card", "credit", "debit", "visa", "mastercard", "amex"},
        {"isbn", "ean", "tracking", "serial"},
    ),
    "phone": (
        {"phone", "tel", "telephone", "call", "mobile", "fax"},
        {"isbn", "serial", "part", "invoice"},
    ),
    "iban": ({"iban", "account", "bank", "transfer"}, {"hash", "serial"}),
    "ssn": ({"ssn", "social", "security", "taxpayer"}, {"part", "serial", "invoice"}),
}


class Span(NamedTuple):
    """A PII match covering the code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int
    score: float
    base: bool


class Recognizer(NamedTuple):
    """A PII detection rule. Matches of `pattern` that pass `confirm` get `score` as their initial score.

    Matches from a `base` recognizer are kept regardless of score. An `open_ended` pattern can capture adjacent words,
    so it is tried at every start offset and retried with trailing words removed.
    """

    kind: str
    pattern: regex.Pattern
    confirm: Callable[[str], bool]
    score: float
    base: bool = False
    open_ended: bool = False

    def confirmed_length(self, match: str) -> int:
        """Return the length of the prefix of `match` that passes validation, or 0 if there is none."""
        while not self.confirm(match):
            if not (
                self.open_ended
                and self.pattern.fullmatch(match := match.rpartition(" ")[0])
            ):
                return 0
        return len(match)


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def passes_mod_97(account: str) -> bool:
    compact = account.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _make_card_validator(min_digits: int) -> Callable[[str], bool]:
    return lambda match: min_digits <= len(
        digits := _extract_digits(match)
    ) <= 19 and passes_luhn(digits)


def _is_phone(match: str) -> bool:
    return 8 <= len(_extract_digits(match)) <= 15


def _is_ipv4(match: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in match.split(".")
    )


def _is_ipv6(match: str) -> bool:
    try:
        ipaddress.IPv6Address(match)
    except ValueError:
        return False
    return len(_extract_digits(match)) >= 4


def _is_ssn(match: str) -> bool:
    area, group, serial = map(int, match.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


# The leading email and IPv4 assertions do not affect results. They avoid rescanning a long run from every offset.
_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IPV4_PATTERN = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_DIGIT_RUN_PATTERN = r"[0-9](?:[ -]?[0-9])++"
_INTERNATIONAL_PHONE_PATTERN = r"\+[0-9][ ().0-9-]+[0-9]"
_IPV6_PATTERN = r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"
_FORMATTED_CARD_PATTERN = r"\b(?:[0-9]{16,19}|[3-6][0-9]{12,14}|[0-9]{4}(?:[ -][0-9]{4}){3}|3[0-9]{3}[ -][0-9]{6}[ -][0-9]{5})\b"
_US_PHONE_PATTERN = (
    r"(?<![\w+-])(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}\b"
)
_IBAN_PATTERN = r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
_SSN_PATTERN = r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"

RECOGNIZERS = (
    Recognizer("email", regex.compile(_EMAIL_PATTERN), bool, 0.9, base=True),
    Recognizer("ip", regex.compile(_IPV4_PATTERN), _is_ipv4, 0.6, base=True),
    Recognizer(
        "card",
        regex.compile(_DIGIT_RUN_PATTERN),
        _make_card_validator(16),
        0.7,
        base=True,
    ),
    Recognizer(
        "phone", regex.compile(_INTERNATIONAL_PHONE_PATTERN), _is_phone, 0.7, base=True
    ),
    Recognizer("ip", regex.compile(_IPV6_PATTERN), _is_ipv6, 0.6),
    Recognizer(
        "card", regex.compile(_FORMATTED_CARD_PATTERN), _make_card_validator(13), 0.55
    ),
    Recognizer("phone", regex.compile(_US_PHONE_PATTERN), _is_phone, 0.55),
    Recognizer(
        "iban", regex.compile(_IBAN_PATTERN), passes_mod_97, 0.7, open_ended=True
    ),
    Recognizer("ssn", regex.compile(_SSN_PATTERN), _is_ssn, 0.35),
)

# Every recognizer requires one of these characters, so texts without any are skipped.
_PREFILTER_PATTERN = "[0-9@]"
_WORD_PATTERN = regex.compile(r"\w+")


def with_pii_spans(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add or replace column `spans`, a list of `Span`, ordered by kind as in `CONTEXT_WORDS` and then by start.

    Base spans are the leftmost non-overlapping matches of each base recognizer, excluding those that fail validation.
    Other spans must reach `min_score` and not lie within a base span of the same kind. Different kinds may overlap.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        spans_per_text = [
            find_spans(text, min_score) if text else []
            for text in _prefilter_texts(texts)
        ]
        return pa.array(spans_per_text, _ARROW_SPANS_TYPE)

    return docs.withColumn("spans", apply_text_udf(detect_batch, SPANS_TYPE))


def mask_pii(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Replace PII in `text` with placeholders such as `[EMAIL]`. Overlapping spans are merged and nulls preserved."""

    def mask_batch(texts: pa.Array) -> pa.Array:
        masked = [
            text and _mask_spans(text, find_spans(text, min_score))
            for text in _prefilter_texts(texts)
        ]
        return pa.array(masked, pa.string())

    return docs.withColumn(
        "text", coalesce(apply_text_udf(mask_batch, "string"), "text")
    )


def find_spans(text: str, min_score: float) -> list[Span]:
    """Return the PII spans in a single text."""
    candidates = [
        span
        for recognizer in RECOGNIZERS
        for span in _iter_validated_spans(text, recognizer)
    ]
    kinds = list(CONTEXT_WORDS)
    candidates.sort(
        key=lambda span: (kinds.index(span.kind), span.start, not span.base)
    )
    accepted_spans = []
    max_end_by_kind = dict.fromkeys(kinds, 0)
    for span in candidates:
        if span.base or (
            span.score >= min_score and span.end > max_end_by_kind[span.kind]
        ):
            accepted_spans.append(span)
            max_end_by_kind[span.kind] = max(max_end_by_kind[span.kind], span.end)
    return accepted_spans


def _prefilter_texts(texts: pa.Array) -> Iterator[str | None]:
    """Yield each text, or None if the prefilter rules out a match."""
    may_contain_pii = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return (
        text.as_py() if is_candidate else None
        for text, is_candidate in zip(texts, may_contain_pii)
    )


def _iter_validated_spans(text: str, recognizer: Recognizer) -> Iterator[Span]:
    positive_words, negative_words = CONTEXT_WORDS[recognizer.kind]
    for match in recognizer.pattern.finditer(text, overlapped=recognizer.open_ended):
        if length := recognizer.confirmed_length(match[0]):
            start, end = match.start(), match.start() + length
            context = f"{text[max(start - CONTEXT_CHARACTERS, 0) : start]} {text[end : end + CONTEXT_CHARACTERS]}"
            words = set(_WORD_PATTERN.findall(context.lower()))
            score = recognizer.score + CONTEXT_WEIGHT * (
                bool(words & positive_words) - bool(words & negative_words)
            )
            yield Span(
                recognizer.kind, start, end, round(min(score, 1.0), 2), recognizer.base
            )


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= position:
            parts += text[position : span.start], f"[{span.kind.upper()}]"
        position = max(position, span.end)
    return "".join(parts) + text[position:]
