"""Shared helpers for embedding operators: cleaning, deduplication, sampling and matrix conversion."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    exists,
    forall,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from starcart.llm.columns import uniform
from starcart.workspace import store


@dataclass(frozen=True)
class Vectors:
    """A deduplicated table of embeddings, so that each distinct vector is processed only once.

    `points` has one row per distinct valid `embedding`, with its minimum id as `node` and its id count as `weight`.
    `members` maps each `vec_id` to its `node`, or to null if it has no valid vector. `count` is the number of points.

    A vector is invalid if it is null, empty or all zeros, or has a null or non-finite component. Shorter vectors are
    treated as zero-padded to `dimension`. If an id has several valid vectors, the first in sort order is used. Rows
    with a null id are dropped.
    """

    points: DataFrame
    members: DataFrame
    count: int
    dimension: int

    @classmethod
    def of(cls, embeddings: DataFrame) -> Vectors:
        is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
        is_valid = is_finite & exists("embedding", lambda value: value != 0)
        vectors_by_id = store(
            embeddings.dropna(subset="vec_id")
            .groupBy(col("vec_id").cast("long").alias("vec_id"))
            .agg(F.min(when(is_valid, col("embedding"))).alias("embedding")),
            "vectors",
        )
        by_embedding = vectors_by_id.dropna().groupBy("embedding")
        points = store(
            by_embedding.agg(
                F.min("vec_id").alias("node"), F.count("*").alias("weight")
            ),
            "points",
        )
        join_key = struct(xxhash64("embedding"), xxhash64(lit(1), "embedding")).alias(
            "key"
        )
        members = (
            vectors_by_id.select("vec_id", join_key)
            .join(points.select(join_key, "node"), "key", "left")
            .drop("key")
        )
        count, dimension = points.agg(F.count("*"), F.max(size("embedding"))).first()
        return cls(points, store(members, "members"), count, dimension or 1)

    def sample(self, max_rows: int, seed: int) -> np.ndarray:
        """Return a sample of at most `max_rows` points as a matrix."""
        return matrix(
            sample_points(self.points, self.count, max_rows, seed)["embedding"],
            self.dimension,
        )


def sample_points(
    points: DataFrame, num_points: int, max_rows: int, seed: int
) -> pa.Table:
    """Collect at most `max_rows` of the `num_points` points, sampled deterministically by a hash of `node`."""
    sample_key = uniform("node", lit(seed))
    return (
        points.filter(sample_key * num_points < 1.1 * max_rows + 50)
        .orderBy(sample_key)
        .limit(max_rows)
        .toArrow()
    )


def matrix(
    lists: pa.Array | pa.ChunkedArray,
    width: int,
    dtype: type = np.float64,
    padding: int = 0,
) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per list, padded to `width`."""
    rows = np.full((len(lists), width), padding, dtype)
    rows[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = (
        pc.list_flatten(lists).to_numpy()
    )
    return rows


def normalize_rows(rows: np.ndarray) -> np.ndarray:
    """L2-normalize each row, rescaling first to avoid overflow. Rows must be non-zero."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def apply_embedding_udf(
    func: Callable[[np.ndarray], pa.Array], dimension: int, return_type: str
) -> Column:
    """Apply `func` to the `embedding` column as an Arrow UDF, passing each batch as a matrix."""

    def apply(embeddings: pa.Array) -> pa.Array:
        return func(matrix(embeddings, dimension))

    # Mark the UDF as nondeterministic so Spark does not re-evaluate it in a filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()("embedding")
