"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    sha2,
    shiftrightunsigned,
    struct,
    substring,
    unhex,
    xxhash64,
)


def sanitized_text() -> Column:
    """Return the `text` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit(""))


def text_bytes() -> Column:
    """Return the `text` column as binary, treating null as empty."""
    return coalesce("text", lit("")).cast("binary")


def digest(value: Column) -> Column:
    """Return the first 16 bytes of the SHA-256 hash of a string or binary value, for use as a join or grouping key."""
    return substring(unhex(sha2(value, 256)), 1, 16)


def uniform(*cols: Column | str) -> Column:
    """Hash `cols` to a pseudorandom number in [0, 1) that is deterministic across retries and reruns."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(1 << 53)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text_col: str | None = None
) -> Column:
    """Apply `func` as an Arrow UDF to `text_col`, which defaults to `sanitized_text()`."""

    def process_batch(texts: pa.Array) -> pa.Array:
        result = func(texts)
        # Python workers are reused across tasks, so release Arrow's unused memory for later stages.
        pa.default_memory_pool().release_unused()
        return result

    # Marking the UDF nondeterministic stops Spark from evaluating it again in a filter on its result.
    return arrow_udf(process_batch, return_type).asNondeterministic()(
        text_col or sanitized_text()
    )


def wrap_rows_in_struct(df: DataFrame, **keys: Column) -> DataFrame:
    """Nest all columns in a `row` struct alongside `keys`, to avoid column name collisions in joins."""
    return df.select(
        struct("*").alias("row"), *[value.alias(name) for name, value in keys.items()]
    )
