"""Turning batches of texts into token ids."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starcart.llm.arrays import lengths_to_offsets, iter_batch_slices, iter_text_batches
from starcart.llm.words import dictionary_encode_words

# A word of Latin letters, perhaps with one closing mark. Lower case and a cut before the mark change none of its ids.
_SIMPLE_WORD_PATTERN = r"^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,;:!?]?$"
_TRAILING_PUNCTUATION_PATTERN = r"([.,;:!?])$"
_LOWERCASE_WORD_PATTERN = r"^[a-zß-öø-ÿ]+$"

_VOCABULARY_SPAN_BYTES = 1 << 25
_WORDS_PER_BATCH = 1 << 17
_ENCODED_BYTES_PER_BATCH = 1 << 11


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in `folder`, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes whole texts with any tokenizer, given as the content of its file. No special tokens are added."""

    def __init__(self, definition: str) -> None:
        # A task has one core, and the library would start a thread for each core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> Iterator[pa.LargeListArray]:
        """The ids of each text, for consecutive slices of `texts`."""
        return map(self._encode_each, iter_text_batches(texts, 8 * _WORDS_PER_BATCH))

    def _encode_each(self, texts: pa.Array) -> pa.LargeListArray:
        ids, lengths = [np.zeros(0, np.uint32)], []
        for portion in iter_text_batches(texts, _ENCODED_BYTES_PER_BATCH):
            encodings = self._tokenizer.encode_batch_fast(
                portion.to_pylist(), add_special_tokens=False
            )
            encoded = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
            lengths += map(len, encoded)
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths), np.concatenate(ids)
        )


class WordEncoder(TextEncoder):
    """Gives the same ids several times faster, by encoding each different word of a batch once.

    It is for tokenizers that fold case, drop white space, part letters from marks, and mark the last token of a word.
    """

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        if not suffix:
            raise ValueError(
                "Only a tokenizer that marks the ends of words can encode word by word."
            )
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [number for token, number in vocabulary.items() if token.endswith(suffix)]
        ] = True

    def encode(self, texts: pa.Array) -> Iterator[pa.LargeListArray]:
        for portion in iter_text_batches(texts, _VOCABULARY_SPAN_BYTES):
            words = dictionary_encode_words(portion)
            ids = self._encode_words(words.vocabulary)
            bounds = lengths_to_offsets(words.counts)
            for rows in iter_batch_slices(words.counts, _WORDS_PER_BATCH):
                yield _gather_token_ids(
                    ids,
                    words.codes[bounds[rows.start] : bounds[rows.stop]],
                    words.counts[rows],
                )

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        simplified = pc.replace_substring_regex(
            pc.utf8_lower(words), _TRAILING_PUNCTUATION_PATTERN, r" \1"
        )
        parts = dictionary_encode_words(
            pc.if_else(
                pc.match_substring_regex(words, _SIMPLE_WORD_PATTERN), simplified, words
            )
        )
        is_bare = pc.match_substring_regex(
            parts.vocabulary, _LOWERCASE_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        bare = parts.vocabulary.filter(is_bare)
        others = parts.vocabulary.filter(~is_bare)
        ids = pa.concat_arrays([self._encode_bare(bare), self._encode_each(others)])
        places = (
            np.where(is_bare, np.cumsum(is_bare), len(bare) + np.cumsum(~is_bare)) - 1
        )
        return _gather_token_ids(ids, places[parts.codes], parts.counts)

    def _encode_bare(self, words: pa.Array) -> pa.LargeListArray:
        """Encode many words as one line, and find their ends among the tokens."""
        grouped = pa.LargeListArray.from_arrays(
            [*range(0, len(words), 100), len(words)], words
        )
        ids = self._encode_each(
            pc.binary_join(grouped, pa.scalar(" ", words.type))
        ).values
        return pa.LargeListArray.from_arrays(
            np.append(0, np.flatnonzero(self._ends_word[ids.to_numpy()]) + 1), ids
        )


def _gather_token_ids(
    ids: pa.LargeListArray, codes: np.ndarray, counts: np.ndarray
) -> pa.LargeListArray:
    """For each run of `counts` codes, the lists of `ids` that they name, joined."""
    named = ids.take(codes)
    return pa.LargeListArray.from_arrays(
        named.offsets.take(lengths_to_offsets(counts)), named.values
    )
