"""SCD Type 2 dimensions: every version of a user or product, with its validity period.

History is built from timestamped source extracts. Extracts may be partial, so a missing key does not close a version.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from starcart.functions.text import has_text
from starcart.model import DIM_PRODUCT, DIM_USER, FACT_ORDER, TableSpec
from starcart.operators.skew import HotKeys, find_hot_keys
from starcart.operators.timeline import as_of_join, build_validity_periods
from starcart.sources.tables import SCHEMAS
from starcart.star.dimensions import PRODUCT_PRECEDENCE, clean_products, clean_users
from starcart.workspace import checkpoint

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Scd2Dimension:
    """An SCD Type 2 dimension definition. Ties on key and timestamp resolve to the greatest `tracked` values."""

    dimension: TableSpec
    extract_schema: str
    tracked: tuple[str, ...]
    clean: Callable[[DataFrame], DataFrame]

    @property
    def key(self) -> str:
        return self.dimension.primary_key[0]

    @property
    def spec(self) -> TableSpec:
        attribute_types = {
            name: sql_type
            for name, sql_type in self.dimension.types.items()
            if name in self.tracked
        }
        validity_types = {
            "valid_from": "TIMESTAMP",
            "valid_to": "TIMESTAMP",
            "is_current": "BOOLEAN",
        }
        return TableSpec(
            name=f"{self.dimension.name}_history",
            types={
                self.key: "STRING",
                "version_no": "INT",
                **attribute_types,
                **validity_types,
            },
            primary_key=(self.key, "version_no"),
            distribution_key=self.key,
            sort_key=(self.key, "version_no"),
        )

    def observations(self, extracts: DataFrame) -> DataFrame:
        """Return one row per key and `valid_from`, with the cleaned tracked values in the `state` struct."""
        cleaned = self.clean(extracts.filter(has_text(col(self.key))))
        return self.settle_ties(
            cleaned.select(
                self.key,
                col("extracted_at").alias("valid_from"),
                struct(*self.tracked).alias("state"),
            )
        )

    def starts(self, versions: DataFrame) -> DataFrame:
        """Return the observation that opened each stored version."""
        return versions.select(
            self.key, "valid_from", struct(*self.tracked).alias("state")
        )

    def settle_ties(self, observations: DataFrame) -> DataFrame:
        """Deduplicate observations by key and `valid_from`, keeping the greatest `state`."""
        return observations.groupBy(self.key, "valid_from").agg(
            F.max("state").alias("state")
        )

    def versions(self, observations: DataFrame, hot_keys: HotKeys) -> DataFrame:
        """Build the history table from observations. Reverting to earlier values opens a new version."""
        periods = build_validity_periods(observations, self.key, hot_keys)
        return periods.select(
            "*", "state.*", col("valid_to").isNull().alias("is_current")
        ).select(*self.spec.columns)

    def build(self, extracts: DataFrame) -> DataFrame:
        """Build the history table from extracts."""
        return self.versions(
            self.observations(extracts), find_hot_keys(extracts, self.key)
        )

    def merge(self, existing: DataFrame, extracts: DataFrame) -> DataFrame:
        """Merge newer extracts into the `existing` history, closing superseded versions and opening new ones.

        Closed versions pass through without a shuffle. Extracts that predate a key's current version are treated as
        already merged, which makes the merge idempotent. Their count is logged as a warning, because late-arriving
        extracts require the streaming job, which retains the observations that this table omits.
        """
        key = self.key
        hot_keys = find_hot_keys(extracts, self.key)
        current = existing.filter("is_current")
        current_lookup = current.select(
            key,
            col("valid_from").alias("head_from"),
            col("version_no").alias("head_no"),
        )
        observations = checkpoint(
            self.observations(extracts).join(current_lookup, key, "left")
        )
        if late_count := observations.filter(
            col("valid_from") < col("head_from")
        ).count():
            log.warning(
                "%d extract(s) predate the current version in %s and are not merged.",
                late_count,
                self.spec.name,
            )
        new_observations = observations.filter(
            col("head_from").isNull() | (col("valid_from") > col("head_from"))
        )
        current_starts = self.starts(current)
        versions = self.versions(
            current_starts.unionByName(
                new_observations.select(*current_starts.columns)
            ),
            hot_keys,
        )
        with_current = versions.join(current_lookup, key, "left")
        renumbered = with_current.withColumn(
            "version_no", col("version_no") + coalesce("head_no", lit(1)) - 1
        )
        return existing.filter(~col("is_current")).unionByName(
            renumbered.select(*self.spec.columns)
        )

    def link(
        self,
        facts: DataFrame,
        versions: DataFrame,
        version_column: str,
        hot_keys: HotKeys,
    ) -> DataFrame:
        """Add `version_column` with the version number in effect as of each line's created_at, or null if none."""
        version_starts = versions.select(
            self.key,
            col("valid_from").alias("created_at"),
            col("version_no").alias(version_column),
        )
        return as_of_join(
            facts, version_starts, self.key, "created_at", version_column, hot_keys
        )


USER_HISTORY = Scd2Dimension(
    DIM_USER, SCHEMAS["user_extracts"], ("email", "country"), clean_users
)
PRODUCT_HISTORY = Scd2Dimension(
    DIM_PRODUCT, SCHEMAS["product_extracts"], PRODUCT_PRECEDENCE, clean_products
)

LINKED_FACTS = replace(
    FACT_ORDER,
    types={**FACT_ORDER.types, "user_version_no": "INT", "product_version_no": "INT"},
)


def link_facts(
    facts: DataFrame, user_history: DataFrame, product_history: DataFrame
) -> DataFrame:
    """As-of join facts to both history tables, producing `LINKED_FACTS` rows. Unmatched lines are retained."""
    hot_users = find_hot_keys(
        facts.select("user_id").union(user_history.select("user_id")), "user_id"
    )
    hot_skus = find_hot_keys(
        facts.select("sku").union(product_history.select("sku")), "sku"
    )
    with_users = USER_HISTORY.link(facts, user_history, "user_version_no", hot_users)
    return PRODUCT_HISTORY.link(
        with_users, product_history, "product_version_no", hot_skus
    )
