"""Ledger of stored order versions, keyed so that a merge reads only the entries relevant to its batch.

Each entry adds or retracts one order version. It is indexed three ways: by order, to compare incoming versions; by user,
to recompute the first order date; and by SKU, to check whether any order still references it. The ledger also tracks
what the fact table cannot: the arrival sequence numbers used as tie-breakers, and versions with no order lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, lit

from starcart.model import TableSpec
from starcart.sinks.curated import CuratedFolder
from starcart.sinks.tables import KeyedTable

_VERSION_TYPES = {
    "created_at": "TIMESTAMP",
    "order_date": "DATE",
    "doc_seq": "BIGINT",
    "user_id": "STRING",
    "skus": "ARRAY<STRING>",
}
VERSION_COLUMNS = ("order_id", *_VERSION_TYPES)

_LEDGER_SPEC = TableSpec(
    name="version_ledger",
    types={"key": "STRING", "kind": "STRING", **_VERSION_TYPES, "change": "BIGINT"},
    primary_key=(),
    distribution_key="key",
    sort_key=("kind", "key"),
)

# Estimated on-disk size of an entry. An inaccurate estimate only costs one extra repartition of the ledger.
_ENTRY_BYTES = 20


class VersionLedger:
    """Version ledger for a curated folder. Rebuilt from the facts if they were modified outside a merge."""

    def __init__(self, curated: CuratedFolder) -> None:
        self.table = KeyedTable(curated.spark, f"{curated.path}/_merge", _LEDGER_SPEC)
        fact_table = curated.fact_order
        if not self.table.exists() or self.table.revision != fact_table.revision:
            grouped_facts = fact_table.read().groupBy(
                "order_id", "created_at", "order_date", "user_id"
            )
            # A null doc_seq sorts first, so existing versions are treated as the earliest arrivals.
            versions_df = grouped_facts.agg(
                collect_set("sku").alias("skus"),
                lit(None).cast("bigint").alias("doc_seq"),
            )
            self.table.fill(
                build_ledger_entries(versions_df.withColumn("change", lit(1))),
                fact_table.stored_bytes(),
                fact_table.revision,
            )

    def standing(
        self, kind: str, keys_df: DataFrame, pending_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the active (unretracted) entries of `kind` for the keys in the single-column `keys_df`.

        The result exposes the key under that column's name. Entries in `pending_df` are treated as already recorded.
        """
        (key_column,), keys_df = keys_df.columns, keys_df.toDF("key")
        df = self.table.read_keys(keys_df)
        df = (
            df
            if pending_df is None
            else df.unionByName(pending_df.join(keys_df, "key", "left_semi"))
        )
        return _sum_net_changes(df.filter(col("kind") == kind)).withColumn(
            key_column, col("key")
        )

    def record(self, entries_df: DataFrame) -> None:
        self.table.append(
            entries_df, _sum_net_changes, entries_df.count() * _ENTRY_BYTES
        )


def build_ledger_entries(versions_df: DataFrame) -> DataFrame:
    """Build order, user and SKU ledger entries from rows with `VERSION_COLUMNS` and a `change` of 1 or -1."""
    delta = col("change").cast("bigint")
    order_df = versions_df.withColumnRenamed("order_id", "key").withColumns(
        {"kind": lit("order"), "change": delta}
    )
    user_df = versions_df.select(
        col("user_id").alias("key"), lit("user").alias("kind"), "created_at", delta
    )
    exploded_df = versions_df.select(
        explode("skus").alias("key"), lit("sku").alias("kind"), "change"
    )
    sku_df = exploded_df.groupBy("key", "kind").agg(F.sum("change").alias("change"))
    entries_df = order_df.unionByName(user_df, allowMissingColumns=True).unionByName(
        sku_df, allowMissingColumns=True
    )
    return entries_df.select(*_LEDGER_SPEC.columns)


def _sum_net_changes(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy(*_LEDGER_SPEC.columns[:-1])
        .agg(F.sum("change").alias("change"))
        .filter(col("change") != 0)
    )
