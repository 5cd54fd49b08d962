"""Tests for repeated substring removal against a brute-force count of every byte window."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from starcart.llm import queries
from starcart.llm.anchors import WindowShape, split_into_segments
from starcart.llm.repeats import remove_repeated_substrings
from starcart.llm.tables import read_documents
from tests.llm.corpus import documents, random_text
from tests.support import collect_rows


def brute_force_repeats(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[pos : pos + length])
        for text in texts
        for pos in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        mask = bytearray(len(text))
        for pos in range(len(text) - length + 1):
            if window_counts[hash(text[pos : pos + length])] > 1:
                mask[pos : pos + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_repeated in zip(text, mask) if not is_repeated
        )


def collect_repeats(result):
    return Counter(
        (
            doc_id,
            size,
            tuple((span["start"], span["end"]) for span in spans),
            kept_bytes,
        )
        for doc_id, size, spans, kept_bytes in collect_rows(result)
    )


def make_overlapping_documents(length):
    rng = random.Random(length)
    passage = random_text("passage", 150)
    exact = random_text("exact", 99, "abcdefgh")
    texts = [
        None,
        "",
        "short",
        "short",
        "é" * length,
        "a" * length,
        "b" * (length + 1),
        "c" * 5_000,
        "abc " * 700,
    ]
    texts += [
        f"1{exact[:length]}1",
        f"2{exact[:length]}2",
        f"3{exact[-length + 1 :]}3",
        f"4{exact[-length + 1 :]}4",
    ]
    texts += [random_text("copy", 80)] * 3 + [
        random_text("twice", 60) + "|" + random_text("twice", 60),
        "0123456789" * 9 + "x" * 90,
    ]
    # Split a passage across adjacent documents: windows must not cross document boundaries.
    texts += [passage[: length - 1], passage[length - 1 : 2 * length - 2]]
    for seed in range(60):
        start = rng.choice([0, 0, rng.randrange(500)])
        excerpt = passage[start : start + rng.randrange(400)]
        texts.append(
            random_text(seed, rng.randrange(30)) + excerpt + random_text(-seed, 9)
        )
    texts += [
        "".join(rng.choices(["ab" * 20, "a" * 50, "ba"], k=30)) for _ in range(20)
    ]
    return [
        *enumerate(texts),
        (None, random_text("no id", 70)),
        (3, random_text("same id", 70)),
        (3, random_text("no id", 50)),
    ]


@pytest.mark.parametrize(
    ("length", "task_segments"), [(200, 8_000), (200, 3), (24, 50), (101, 10)]
)
def test_removed_bytes_match_brute_force(spark, small_batches, length, task_segments):
    rows = make_overlapping_documents(length)
    result = remove_repeated_substrings(documents(spark, rows), length, task_segments)
    assert collect_repeats(result) == Counter(brute_force_repeats(rows, length))


def test_finds_repeats_throughout_very_long_texts(spark):
    long_text = random_text("long", 60_000)
    rows = [
        (1, long_text),
        (2, long_text[65_000:66_000] + "#" + long_text[-300:]),
        (3, "ab" * 100_000),
        (4, long_text[:140_000] + "!"),
    ]
    assert collect_repeats(
        remove_repeated_substrings(documents(spark, rows))
    ) == Counter(brute_force_repeats(rows, 200))


def test_periodic_text_produces_few_segments():
    data = np.frombuffer(b"a" * 1_000_000, np.uint8)
    batches = list(
        split_into_segments(data, np.array([0, len(data)]), WindowShape(200))
    )
    assert sum(len(batch.start) for batch in batches) < 20
    assert sum(batch.windows @ batch.repeats for batch in batches) == len(data) - 199


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_table_and_null_or_empty_text(spark, rows):
    assert collect_repeats(
        remove_repeated_substrings(documents(spark, rows))
    ) == Counter(brute_force_repeats(rows, 200))


def test_query_returns_removal_stats_and_hash_of_remaining_bytes(spark, corpus):
    rows = collect_rows(read_documents(spark, corpus), "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_repeats(rows, 200)
    ]
    assert sorted(
        collect_rows(queries.remove_repeated_passages(spark, corpus))
    ) == sorted(expected)
