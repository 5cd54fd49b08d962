"""Build training sequences using power-of-two decomposition.

A document of n tokens is split into chunks of the maximum length, and the remainder into one chunk per set bit.
Each chunk is one sequence, and chunks are bucketed by length, so sequences never cross document boundaries or need
padding. The method is from Pouransari et al., "Dataset Decomposition" (NeurIPS 2024).
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, monotonically_increasing_id, xxhash64

from starcart.llm.arrays import lengths_to_offsets, lengths_to_run_ids
from starcart.llm.columns import sanitized_text
from starcart.llm.tokens import TextEncoder
from starcart.operators.ranking import with_row_number
from starcart.workspace import store

PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, token_ids binary"
)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    max_length: int = 2048,
    encoder: type[TextEncoder] = TextEncoder,
) -> DataFrame:
    """Tokenize each document, append `eos_token_id`, and split it into chunks, longest first, without a shuffle.

    Each chunk has `doc_id`, `start` (token offset in the document), `length`, `doc_tokens` and `token_ids` (packed
    little-endian uint32). The tokenizer file is read on the driver and serialized with the tasks.

    A null or empty text produces one chunk containing only `eos_token_id`. Rows are processed independently, even with
    null or duplicate ids, so every copy of an upsampled document produces its own chunks. Empty input returns no rows.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(
            f"The maximum length must be a power of two, not {max_length}."
        )
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for batch in filter(len, batches):
            tokenizer = tokenizer or encoder(tokenizer_json)
            row_offset = 0
            for token_ids in tokenizer.encode(batch["text"]):
                token_counts = token_ids.value_lengths().to_numpy()
                ids_with_eos = np.insert(
                    token_ids.values.to_numpy(), np.cumsum(token_counts), eos_token_id
                )
                yield _build_pieces_batch(
                    batch["doc_id"][row_offset : row_offset + len(token_counts)],
                    ids_with_eos,
                    token_counts + 1,
                    max_length,
                )
                row_offset += len(token_counts)

    return docs.select(
        col("doc_id").cast("long"), sanitized_text().alias("text")
    ).mapInArrow(tokenize_batches, PIECES_SCHEMA)


def _build_pieces_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray, max_length: int
) -> pa.RecordBatch:
    chunk_sizes = max_length >> np.arange(max_length.bit_length())
    chunks_per_size = token_counts[:, None] // chunk_sizes
    chunks_per_size[:, 1:] &= 1
    lengths = np.repeat(
        np.tile(chunk_sizes, len(token_counts)), chunks_per_size.ravel()
    )
    doc_idx = lengths_to_run_ids(chunks_per_size.sum(axis=1))
    offsets = lengths_to_offsets(lengths)
    buffers = [None, pa.py_buffer(4 * offsets), pa.py_buffer(token_ids.astype("<u4"))]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": offsets[:-1] - lengths_to_offsets(token_counts)[doc_idx],
            "length": lengths,
            "doc_tokens": token_counts[doc_idx],
            "token_ids": pa.Array.from_buffers(
                pa.large_binary(), len(lengths), buffers
            ).cast(pa.binary()),
        }
    )


def assign_sequence_ids(chunks: DataFrame, seed: int = 0) -> DataFrame:
    """Add or replace a contiguous 0-based `sequence_id`, ordered by descending length and randomized within buckets.

    Each bucket is numbered in parallel across tasks. Duplicate chunks have equal sort keys and get consecutive ids.
    """
    order_by = [desc("length"), xxhash64("doc_id", "start", "doc_tokens", lit(seed))]
    numbered = with_row_number(
        store(chunks.drop("sequence_id"), "pieces"), order_by, "sequence_id"
    )
    return numbered.withColumn("sequence_id", col("sequence_id") - 1)


def build_training_sequences(chunks: DataFrame, seed: int = 0) -> DataFrame:
    """Add the `sequence_id` from `assign_sequence_ids` to the chunks from `tokenize_and_split`, keeping token ids.

    Token ids make up nearly all of the data, so they are excluded from the sort and its checkpoint and shuffled once.
    """
    stored = store(
        chunks.withColumn("_piece", monotonically_increasing_id()), "token_ids"
    )
    sequence_ids = assign_sequence_ids(stored.drop("token_ids"), seed).select(
        "_piece", "sequence_id"
    )
    return stored.join(sequence_ids.hint("shuffle_hash"), "_piece").drop("_piece")


def write_buckets(chunks: DataFrame, output_path: str) -> None:
    """Write a new Parquet table partitioned by `length`, so a trainer can read batches of equal-length sequences."""
    chunks.write.partitionBy("length").parquet(output_path)
