"""Tokenization and dictionary encoding of text batches, so that expensive work runs once per distinct word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starcart.llm.arrays import (
    lengths_to_offsets,
    get_bytes_and_offsets,
    iter_text_batches,
)

_TEXT_BYTES_PER_BATCH = 1 << 18


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: `codes` index into `vocabulary` in text order, and text `t` has `counts[t]` words."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split non-null texts on ASCII whitespace, returning the flattened words and the word count per text."""
    data, text_offsets = get_bytes_and_offsets(texts)
    in_word = (data != ord(" ")) & (data - np.uint8(ord("\t")) > ord("\r") - ord("\t"))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    word_offsets = lengths_to_offsets(ends - starts + 1).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(word_offsets), pa.py_buffer(data.compress(in_word))
    )
    return words, np.diff(np.searchsorted(starts, text_offsets))


def dictionary_encode_words(texts: pa.Array) -> EncodedWords:
    """Tokenize texts with `split_words` and dictionary-encode the result."""
    tokenized = [
        split_words(batch) for batch in iter_text_batches(texts, _TEXT_BYTES_PER_BATCH)
    ] or [split_words(texts)]
    words, counts = zip(*tokenized)
    encoded = pa.chunked_array(words).dictionary_encode()
    vocabulary = encoded.chunks[-1].dictionary if len(encoded) else words[0]
    codes = pa.chunked_array([chunk.indices for chunk in encoded.chunks], pa.int32())
    return EncodedWords(vocabulary, codes.to_numpy(), np.concatenate(counts))
