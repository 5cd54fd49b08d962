"""One batch of purchases, parsed once and shared by everything that is written from it."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    explode,
    isnull,
    lit,
    sequence,
    struct,
    when,
)

from starcart.functions.times import utc_date
from starcart.operators.dedup import deduplicate_by_rank
from starcart.plans.inputs import UNREADABLE_FILE, OrderSource
from starcart.sources.whole_files import report_unreadable
from starcart.star.documents import (
    BEFORE_SINCE,
    ORDER_COLUMNS,
    is_rejected,
    is_valid_order,
    version_sort_key,
)
from starcart.star.facts import items_with_sku
from starcart.workspace import cached, checkpoint, partition_count, run_concurrently

log = logging.getLogger(__name__)

# A reject keeps its order and time, to be matched with what is stored. All else is in its text.
_EXCLUDED_REJECT_COLUMNS = set(ORDER_COLUMNS) - {"order_id", "created_at"}


@dataclass(frozen=True)
class BatchCounts:
    """Where a batch's documents went: `documents` = `before_since` + rejected + `superseded` + `purchases`.

    The purchases give `lines` fact rows, which fall on the sorted `dates`.
    """

    documents: int
    before_since: int
    rejected: dict[str, int]
    superseded: int
    purchases: int
    lines: int
    unpriced_lines: int
    dates: list[dt.date]

    @property
    def reject_rate(self) -> float:
        """The rejected share of all documents."""
        return sum(self.rejected.values()) / self.documents if self.documents else 0.0


@dataclass(frozen=True)
class Batch:
    """The current version of each order, the documents that were turned away, and their numbers."""

    purchases: DataFrame
    rejects: DataFrame
    counts: BatchCounts


@contextmanager
def open_batch(
    delivery: OrderSource, since: dt.date | None = None, strict: bool = False
) -> Iterator[Batch]:
    """Validate and deduplicate a delivery, skipping what was created before `since`. Cached until the block ends."""
    with cached(
        _deduplicate_documents(delivery.checked(since), delivery.arrival)
    ) as settled:
        outcomes = dict(
            settled.groupBy("reject_reason").agg(F.sum("documents")).collect()
        )
        purchases = settled.filter(is_valid_order()).select(
            *delivery.arrival, *ORDER_COLUMNS
        )
        each_reject = settled.filter(is_rejected()).select(
            "reject", explode(sequence(lit(1), "documents"))
        )
        rejects, counts = run_concurrently(
            settled.sparkSession,
            lambda: checkpoint(each_reject.select("reject.*")),
            lambda: _build_batch_counts(outcomes, purchases),
        )
        log.info("Batch from %s: %s", since or "the beginning", counts)
        if counts.unpriced_lines:
            log.warning(
                "%d line(s) have no price and are stored with 0.", counts.unpriced_lines
            )
        if UNREADABLE_FILE in counts.rejected:
            report_unreadable(
                rejects.filter(col("reject_reason") == UNREADABLE_FILE), "order", strict
            )
        yield Batch(purchases, rejects, counts)


def _deduplicate_documents(checked: DataFrame, arrival: tuple[str, ...]) -> DataFrame:
    """A row for each order's current version, for each different `reject`, and for all that was skipped.

    Each says how many `documents` it stands for. So one pass serves all three, and the documents are never held.
    """
    recorded = struct(
        *[name for name in checked.columns if name not in _EXCLUDED_REJECT_COLUMNS]
    )
    keyed = checked.select(
        *arrival,
        *ORDER_COLUMNS,
        "reject_reason",
        when(is_rejected(), recorded).alias("reject"),
    )
    settled = deduplicate_by_rank(
        keyed,
        ["order_id", "reject_reason", "reject"],
        version_sort_key(arrival),
        count_as="documents",
    )
    return settled.coalesce(partition_count(checked))


def _build_batch_counts(
    outcomes: dict[str | None, int], purchases: DataFrame
) -> BatchCounts:
    days = (
        purchases.select(
            utc_date("created_at").alias("day"),
            items_with_sku()["price"].alias("prices"),
        )
        .groupBy("day")
        .agg(
            count("*").alias("purchases"),
            F.sum(array_size("prices")).alias("lines"),
            F.sum(array_size(F.filter("prices", isnull))).alias("unpriced_lines"),
        )
        .collect()
    )
    kept = sum(day.purchases for day in days)
    return BatchCounts(
        documents=sum(outcomes.values()),
        before_since=outcomes.get(BEFORE_SINCE, 0),
        rejected={
            reason: outcomes[reason]
            for reason in sorted(outcomes.keys() - {None, BEFORE_SINCE})
        },
        superseded=outcomes.get(None, 0) - kept,
        purchases=kept,
        lines=sum(day.lines for day in days),
        unpriced_lines=sum(day.unpriced_lines for day in days),
        dates=sorted(day.day for day in days if day.lines),
    )
