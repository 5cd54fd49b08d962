"""Order-level upserts into the star schema, as an alternative to overwriting whole date partitions.

A late-arriving order is added to its date partition. An amended order fully replaces its previous version, removing the
old lines and any user, first order date or SKU derived only from that version. Stale and duplicate versions are
ignored, so the three tables do not depend on how the documents were batched.

The ledger is written last, so a merge that fails before then selects the same versions on retry.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, broadcast, col, lit

from starcart.functions.times import utc_date
from starcart.operators.skew import lookup_join
from starcart.sinks.curated import CuratedFolder
from starcart.sinks.ledger import VERSION_COLUMNS, VersionLedger, build_ledger_entries
from starcart.star.dimensions import (
    merge_products,
    merge_users,
    build_product_rows,
    build_user_rows,
)
from starcart.star.documents import version_sort_key
from starcart.star.facts import fact_rows, items_with_sku
from starcart.workspace import checkpoint, run_concurrently

_MAX_BROADCAST_ROWS = 1_000_000


def merge_purchases(
    curated: CuratedFolder,
    purchases: DataFrame,
    sources: tuple[DataFrame, DataFrame] | None = None,
    arrival_cols: Sequence[str] = (),
) -> list[dt.date]:
    """Upsert the `purchases` that are new or supersede all their stored versions, and return the rewritten dates.

    `purchases` has one row per order and should be materialized. Ties on created_at are broken by doc_seq, if given in
    `arrival_cols`, then in favor of the stored version. Without the user and product `sources`, only facts are merged.
    """
    plan = _MergePlan(curated, purchases, arrival_cols)
    affected_dates = sorted(
        day
        for (day,) in plan.planned.select("order_date").dropna().distinct().collect()
    )
    if affected_dates:
        dim_tasks = (
            [
                lambda: plan.into_users(sources[0]),
                lambda: plan.into_products(sources[1]),
            ]
            if sources
            else []
        )
        run_concurrently(
            curated.spark, lambda: plan.into_facts(affected_dates), *dim_tasks
        )
        plan.ledger.record(plan.planned)
    return affected_dates


class _MergePlan:
    """The versions to upsert (`winners`) and the ledger entries (`planned`) for them and the ones they supersede."""

    def __init__(
        self, curated: CuratedFolder, purchases: DataFrame, arrival_cols: Sequence[str]
    ) -> None:
        self.curated = curated
        self.ledger = VersionLedger(curated)
        sort_key = version_sort_key(arrival_cols)
        existing_df = checkpoint(
            self.ledger.standing("order", purchases.select("order_id"))
        )
        latest_rank_df = existing_df.groupBy("order_id").agg(
            F.min(sort_key).alias("known_rank")
        )
        should_upsert = col("known_rank").isNull() | (sort_key < col("known_rank"))
        candidates_df = purchases.join(
            _broadcast_if_small(latest_rank_df, existing_df.count()), "order_id", "left"
        )
        self.winners = checkpoint(candidates_df.filter(should_upsert))

        derived_cols = {
            "order_date": utc_date("created_at"),
            "doc_seq": col("doc_seq") if arrival_cols else lit(None).cast("bigint"),
            "skus": array_distinct(items_with_sku()["sku"]),
        }
        added_df = self.winners.withColumns(derived_cols).select(
            *VERSION_COLUMNS, lit(1).alias("change")
        )
        retracted_df = existing_df.join(self.winners, "order_id", "left_semi").select(
            *VERSION_COLUMNS, -col("change")
        )
        self.planned = checkpoint(build_ledger_entries(added_df.union(retracted_df)))

    def into_facts(self, dates: list[dt.date]) -> None:
        def upsert_facts(existing_df: DataFrame) -> DataFrame:
            # Few upserted orders have existing lines. Match on order ID alone to avoid shuffling the full fact rows.
            stale_ids_df = checkpoint(
                existing_df.select("order_id")
                .distinct()
                .join(self.winners, "order_id", "left_semi")
            )
            unchanged_df = lookup_join(
                existing_df,
                _broadcast_if_small(stale_ids_df, stale_ids_df.count()),
                "order_id",
                "left_anti",
            )
            return unchanged_df.unionByName(fact_rows(self.winners))

        self.curated.fact_order.update(dates, upsert_facts)

    def into_users(self, users_df: DataFrame) -> None:
        changes_df = self._touched("user", "user_id")
        retracted_df = (
            changes_df.filter(col("change") < 0)
            .groupBy("user_id")
            .agg(F.min("created_at").alias("since"))
        )

        def upsert_users(existing_df: DataFrame) -> DataFrame:
            merged_df = checkpoint(
                merge_users(existing_df, build_user_rows(self.winners, users_df))
            )
            # Only users whose first order was superseded need a ledger lookup.
            stale_users_df = merged_df.join(retracted_df, "user_id").filter(
                col("first_order_date") >= col("since")
            )
            stale_users_df = checkpoint(stale_users_df.select("user_id"))
            active_entries_df = self.ledger.standing(
                "user", stale_users_df, self.planned
            )
            first_orders_df = active_entries_df.groupBy("user_id").agg(
                F.min("created_at").alias("first_order_date")
            )
            recomputed_df = merged_df.drop("first_order_date").join(
                first_orders_df, "user_id"
            )
            return merged_df.join(stale_users_df, "user_id", "left_anti").unionByName(
                recomputed_df
            )

        self.curated.dim_user.update_keys(changes_df, upsert_users)

    def into_products(self, products_df: DataFrame) -> None:
        changes_df = self._touched("sku", "sku")
        retracted_df = changes_df.filter(col("change") < 0).select("sku")
        orphaned_df = retracted_df.join(
            self.ledger.standing("sku", retracted_df, self.planned), "sku", "left_anti"
        )

        def upsert_products(existing_df: DataFrame) -> DataFrame:
            return merge_products(
                existing_df, build_product_rows(self.winners, products_df)
            ).join(orphaned_df, "sku", "left_anti")

        self.curated.dim_product.update_keys(changes_df, upsert_products)

    def _touched(self, kind: str, key_column: str) -> DataFrame:
        return self.planned.filter(col("kind") == kind).select(
            col("key").alias(key_column), "created_at", "change"
        )


def _broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Broadcast `df` if it is small. Without the hint, Spark only detects this once it is shuffling the large side."""
    return broadcast(df) if row_count <= _MAX_BROADCAST_ROWS else df
