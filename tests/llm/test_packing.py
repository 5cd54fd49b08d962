"""Test token chunking and sequence packing against the tokenizer's output for full documents."""

from __future__ import annotations

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starcart.llm import queries
from starcart.llm.packing import tokenize_and_split, assign_sequence_ids, write_buckets
from starcart.llm.tables import read_documents
from starcart.llm.tokens import TextEncoder, WordEncoder, resolve_tokenizer_path
from tests.llm.corpus import documents, random_text
from tests.support import row_multiset, collect_rows

BYTE_TOKENIZER = "byte_bpe_50k.json"
EDGE_CASE_CHARS = [
    *"aZéÉßÿİΣς.,!'s19 \t\n\r\x0b\x1c\x85\xa0\N{EM SPACE}\N{COMBINING ACUTE ACCENT}\N{COMBINING CARON}J×😀中\0"
]
EDGE_CASE_CHARS += ["'ll", "<|endoftext|>", "<|ENDOFTEXT|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER_FILENAME))


@pytest.fixture(scope="module")
def word_encoder():
    return WordEncoder(
        Path(resolve_tokenizer_path(queries.TOKENIZER_FILENAME)).read_text(
            encoding="utf-8"
        )
    )


def expected_pieces(tokenizer, rows, max_length):
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        start = 0
        while start < len(ids):
            length = min(max_length, 2 ** ((len(ids) - start).bit_length() - 1))
            yield doc_id, start, length, len(ids), np.array(
                ids[start : start + length], "<u4"
            ).tobytes()
            start += length


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_CHARS), max_size=12).map("".join)
        | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_word_encoder_matches_full_text_tokenization(tokenizer, word_encoder, texts):
    actual = [
        ids
        for batch in word_encoder.encode(pa.array(texts))
        for ids in batch.to_pylist()
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    ("name", "encoder"),
    [(queries.TOKENIZER_FILENAME, WordEncoder), (BYTE_TOKENIZER, TextEncoder)],
)
def test_every_token_is_in_exactly_one_power_of_two_chunk(
    spark, small_batches, name, encoder
):
    rows = [(i, random_text(i, i)) for i in range(40)] + [
        (None, "a"),
        (7, None),
        (7, None),
        (8, " \n"),
    ]
    rows += [(50, random_text(50, 60_000)), (51, "x" * 20_000)]
    chunks = tokenize_and_split(
        documents(spark, rows), resolve_tokenizer_path(name), 1, 64, encoder
    )
    assert row_multiset(chunks) == Counter(
        expected_pieces(Tokenizer.from_file(resolve_tokenizer_path(name)), rows, 64)
    )


def test_buckets_are_partitioned_by_length_and_duplicates_get_unique_sequence_ids(
    spark, small_batches, tmp_path
):
    chunks = tokenize_and_split(
        documents(spark, [(1, random_text(1, 30))] * 3),
        resolve_tokenizer_path(queries.TOKENIZER_FILENAME),
        1,
        16,
    )
    sequence_ids, lengths = zip(
        *sorted(collect_rows(assign_sequence_ids(chunks), "sequence_id", "length"))
    )
    assert sequence_ids == tuple(range(chunks.count())) and list(lengths) == sorted(
        lengths, reverse=True
    )
    write_buckets(chunks, str(tmp_path / "buckets"))
    assert {path.name for path in tmp_path.glob("buckets/length=*")} == {
        f"length={length}" for length in lengths
    }


def test_empty_input_returns_no_sequences(spark):
    assert queries.build_sequence_manifest(documents(spark, [])).isEmpty()


def test_rejects_invalid_settings(spark):
    with pytest.raises(ValueError, match="power of two"):
        tokenize_and_split(
            documents(spark, []),
            resolve_tokenizer_path(queries.TOKENIZER_FILENAME),
            1,
            2_000,
        )
    with pytest.raises(ValueError, match="ends of words"):
        WordEncoder(
            Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8")
        )


def test_query_returns_checksum_for_every_chunk(spark, corpus, tokenizer):
    rows = collect_rows(read_documents(spark, corpus), "doc_id", "text")
    expected = [
        (*metadata, zlib.crc32(ids), 0)
        for *metadata, ids in expected_pieces(tokenizer, rows, 2_048)
    ]
    result = queries.pack_documents(spark, corpus)
    assert row_multiset(
        result, "doc_id", "start", "length", "doc_tokens", "ids_crc32", "offset"
    ) == Counter(expected)
