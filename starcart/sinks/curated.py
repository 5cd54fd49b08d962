"""Curated layer: the three star schema tables stored as Parquet."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from starcart.model import DIM_PRODUCT, DIM_USER, FACT_ORDER, StarSchema, TableSpec
from starcart.sinks.tables import DatePartitionedTable, KeyedTable
from starcart.star.dimensions import merge_products, merge_users
from starcart.workspace import run_concurrently

log = logging.getLogger(__name__)

_MERGE_FUNCTIONS = {DIM_USER.name: merge_users, DIM_PRODUCT.name: merge_products}


class CuratedFolder:
    """dim_user, dim_product, and fact_order with one folder per order date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.dim_user = KeyedTable(spark, path, DIM_USER)
        self.dim_product = KeyedTable(spark, path, DIM_PRODUCT)
        self.fact_order = DatePartitionedTable(spark, path, FACT_ORDER)
        self.tables = {
            table.spec.name: table
            for table in (self.dim_user, self.dim_product, self.fact_order)
        }

    def read(self) -> StarSchema:
        """Read all three tables. Raises FileNotFoundError if any of them does not exist."""
        if missing := [
            name for name, table in self.tables.items() if not table.exists()
        ]:
            raise FileNotFoundError(f"{self.path} lacks {', '.join(missing)}.")
        return StarSchema(**{name: table.read() for name, table in self.tables.items()})

    def write(self, star: StarSchema) -> None:
        """Write a star schema as is, for example to bootstrap from a mart built elsewhere."""
        run_concurrently(
            self.spark,
            lambda: self.dim_user.overwrite(star.dim_user),
            lambda: self.dim_product.overwrite(star.dim_product),
            lambda: self.fact_order.overwrite(star.fact_order),
        )

    def store(
        self,
        spec: TableSpec,
        batch_df: DataFrame,
        *,
        is_empty: bool,
        upsert: bool = False,
    ) -> None:
        """Write a batch. Facts overwrite their date partitions; dimensions are overwritten, or merged with `upsert`.

        Empty batches are skipped so that they never erase existing data.
        """
        if is_empty:
            log.warning("The batch has no rows for %s; nothing is written.", spec.name)
        elif upsert and spec.name in _MERGE_FUNCTIONS:
            self.upsert(spec, batch_df)
        else:
            self.tables[spec.name].overwrite(batch_df)

    def upsert(self, spec: TableSpec, batch_df: DataFrame) -> DataFrame:
        """Upsert a batch into a dimension and return the merged rows with the `action` taken on each."""
        return self.tables[spec.name].update(
            lambda existing_df: _MERGE_FUNCTIONS[spec.name](existing_df, batch_df)
        )
