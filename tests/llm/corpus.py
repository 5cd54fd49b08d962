"""Helpers for building small test corpora. All texts, people and numbers are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Column names that the operators use internally.
CLASHING_COLUMNS = "row key node root group item label size bytes start place order unit copies rows weight turn cells".split()


def random_text(
    seed: object, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzéß"
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(f"my {name}") for name in [*CLASHING_COLUMNS, "with.dot"]}
    )


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id BIGINT, text STRING",
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that expose column name collisions in operators."""
    return with_clashing_columns(make_df(spark, rows, schema)).repartition(3)


def embeddings(
    spark: SparkSession, rows: Iterable[tuple[int | None, Sequence | None]]
) -> DataFrame:
    ids, vectors = list(zip(*rows)) or ((), ())
    vector_lists = [
        vector.tolist() if isinstance(vector, np.ndarray) else vector
        for vector in vectors
    ]
    table = pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(vector_lists, pa.list_(pa.float32())),
        }
    )
    return with_clashing_columns(spark.createDataFrame(table)).repartition(3)


def brute_force_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, by brute force."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
