"""Helpers for building test inputs and comparing results. All users, products and orders are synthetic."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import raise_error

from starcart.model import FACT_ORDER
from starcart.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "DECIMAL(12,2)": pa.decimal128(12, 2),
}


def parse_utc(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.UTC)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def make_arrow_table(rows: Iterable[Sequence | Mapping], schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts and a DDL schema such as 'a STRING, b INT'."""
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[sql_type])
            for name, sql_type in map(str.split, schema.split(", "))
        ]
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_tables(data_dir: Path, tables: Mapping[str, list]) -> str:
    """Write the landing tables as Parquet and return their directory. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_order(
    order_id: object = "o1",
    created_at: object = "2025-03-01T10:00:00Z",
    **fields: object,
) -> dict:
    """Build an order document with valid defaults. Pass `...` as a field's value to omit it."""
    items = [{"sku": "kettle", "qty": 2, "price": 10.5}]
    document = {
        "order_id": order_id,
        "user_id": "ann",
        "amount": 21,
        "created_at": created_at,
        "items": items,
    } | fields
    return {key: value for key, value in document.items() if value is not ...}


def make_feed_df(spark: SparkSession, *documents: dict | str | None) -> DataFrame:
    """Build an order feed with `doc_seq` starting at 1. Dicts are serialized to JSON; strings are used as raw payloads."""
    payloads = [
        json.dumps(document) if isinstance(document, dict) else document
        for document in documents
    ]
    rows = [
        (doc_seq, parse_utc("2025-03-05"), payload)
        for doc_seq, payload in enumerate(payloads, start=1)
    ]
    return make_df(spark, rows, SCHEMAS["order_feed"])


def make_fact_row(
    order_id: str = "o1",
    sku: str = "kettle",
    at: str = "2025-03-01T10:00:00",
    **fields: object,
) -> dict:
    """Build a `fact_order` row, with `fields` overriding the defaults."""
    created_at = parse_utc(at)
    date_parts = {
        "order_year": created_at.year,
        "order_month": created_at.month,
        "order_day": created_at.day,
    }
    amounts = dict.fromkeys(("price", "line_total", "amount"), Decimal("10.00"))
    keys = {
        "order_id": order_id,
        "user_id": "ann",
        "sku": sku,
        "created_at": created_at,
        "order_date": created_at.date(),
    }
    return (
        keys
        | date_parts
        | amounts
        | {"qty": 1, "currency": "USD", "promo_code": None}
        | fields
    )


def make_fact_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, rows, FACT_ORDER.schema)


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving order and returning timestamps as timezone-aware datetimes."""
    table = (
        result.select(*columns or "*").toArrow()
        if isinstance(result, DataFrame)
        else result
    )
    return list(
        zip(*[_column_values(table[name]) for name in columns or table.column_names])
    )


def _column_values(column: pa.ChunkedArray) -> list:
    return (
        column.cast(pa.timestamp("us", "UTC"))
        if pa.types.is_timestamp(column.type)
        else column
    ).to_pylist()


def row_multiset(result: DataFrame | pa.Table, *columns: str) -> Counter:
    """Count the occurrences of each row, for order-independent comparison."""
    return Counter(collect_rows(result, *columns))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the landing tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_results_equal(
    result: DataFrame, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match, comparing floats with a relative tolerance."""
    actual = result.toArrow()
    assert _column_types(actual) == _column_types(expected)
    actual_rows = collect_rows(actual)
    expected_rows = collect_rows(expected)
    if not ordered:
        actual_rows = sorted(actual_rows, key=_non_float_sort_key)
        expected_rows = sorted(expected_rows, key=_non_float_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == tuple(
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )
    assert len(actual_rows) == len(expected_rows)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "instant" if getattr(field.type, "tz", None) else str(field.type))
        for field in table.schema
    ]


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def get_physical_plan(df: DataFrame, capsys: pytest.CaptureFixture) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def read_data_files(data_dir: str | Path) -> dict[str, bytes]:
    """Return the contents of every part file under `data_dir`, keyed by relative path."""
    return {
        str(path.relative_to(data_dir)): path.read_bytes()
        for path in Path(data_dir).rglob("part-*")
    }


def with_failing_column(df: DataFrame, column: str) -> DataFrame:
    """Set `column` to a string expression that fails any task that evaluates it."""
    return df.repartition(2).withColumn(
        column, raise_error("source went away").cast("string")
    )
