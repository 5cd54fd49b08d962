"""Star schema definitions: tables, keys, column limits and placeholders."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

MONEY = "DECIMAL(12,2)"
MONEY_TOTAL = "DECIMAL(22,2)"

# Defaults the loader writes when a source value is missing.
UNKNOWN_EMAIL = "unknown@example.com"
UNKNOWN_COUNTRY = "UNKNOWN"
UNKNOWN_PRODUCT = "Unknown Product"
UNKNOWN_CATEGORY = "UNKNOWN"
DEFAULT_CURRENCY = "USD"


@dataclass(frozen=True)
class TableSpec:
    """Definition of a stored table. Keys are not enforced; the data quality checks report violations."""

    name: str
    types: Mapping[str, str]
    primary_key: tuple[str, ...]
    distribution_key: str
    sort_key: tuple[str, ...]
    partition_column: str | None = None
    byte_limits: Mapping[str, int] = field(default_factory=dict)
    placeholders: Mapping[str, str | int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {sql_type}" for name, sql_type in self.types.items())

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this table's schema."""
        null_columns = [
            lit(None).cast(sql_type).alias(name)
            for name, sql_type in self.types.items()
        ]
        return spark.range(0).select(*null_columns).limit(0)


DIM_USER = TableSpec(
    name="dim_user",
    types={
        "user_id": "STRING",
        "email": "STRING",
        "created_at": "TIMESTAMP",
        "country": "STRING",
        "first_order_date": "TIMESTAMP",
    },
    primary_key=("user_id",),
    distribution_key="user_id",
    sort_key=("user_id", "created_at"),
    byte_limits={"user_id": 64, "email": 255, "country": 8},
    placeholders={"email": UNKNOWN_EMAIL, "country": UNKNOWN_COUNTRY},
)

DIM_PRODUCT = TableSpec(
    name="dim_product",
    types={"sku": "STRING", "name": "STRING", "category": "STRING", "price": MONEY},
    primary_key=("sku",),
    distribution_key="sku",
    sort_key=("sku",),
    byte_limits={"sku": 64, "name": 255, "category": 100},
    placeholders={"name": UNKNOWN_PRODUCT, "category": UNKNOWN_CATEGORY, "price": 0},
)

FACT_ORDER = TableSpec(
    name="fact_order",
    types={
        "order_id": "STRING",
        "user_id": "STRING",
        "sku": "STRING",
        "qty": "INT",
        "price": MONEY,
        "line_total": MONEY,
        "amount": MONEY,
        "currency": "STRING",
        "order_date": "DATE",
        "order_year": "INT",
        "order_month": "INT",
        "order_day": "INT",
        "created_at": "TIMESTAMP",
        "promo_code": "STRING",
    },
    primary_key=("order_id", "sku"),
    distribution_key="user_id",
    sort_key=("order_date", "order_id"),
    partition_column="order_date",
    byte_limits={
        "order_id": 64,
        "user_id": 64,
        "sku": 64,
        "currency": 8,
        "promo_code": 100,
    },
    placeholders={"qty": 0, "price": 0},
)

STAR_TABLES = (DIM_USER, DIM_PRODUCT, FACT_ORDER)


class StarSchema(NamedTuple):
    """The three tables of the star schema."""

    dim_user: DataFrame
    dim_product: DataFrame
    fact_order: DataFrame

    def with_specs(self) -> Iterator[tuple[TableSpec, DataFrame]]:
        return zip(STAR_TABLES, self)
