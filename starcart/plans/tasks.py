"""The batch load, split into individually schedulable tasks.

Tasks share only the staging directory, so each can run in its own Spark application and be retried independently.
`TASK_STAGES` defines the order: tasks within a stage are independent and depend on all earlier stages. Runs reuse the
staging directory and must not overlap; a task fails to start if its upstream completion markers belong to another run.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcart.filesystem import FileSystem
from starcart.functions.times import parse_day
from starcart.model import DIM_PRODUCT, DIM_USER, FACT_ORDER, TableSpec
from starcart.plans.batch import open_batch
from starcart.plans.inputs import OrderSource, read_delivery, read_products, read_users
from starcart.plans.settings import LoadSettings
from starcart.sinks.order_merge import merge_purchases
from starcart.sinks.output import OutputFolder
from starcart.sinks.snapshots import snapshot_name
from starcart.sinks.state import RunState
from starcart.sinks.takeover import adopt_existing_output
from starcart.star.dimensions import build_product_rows, build_user_rows
from starcart.star.facts import fact_rows
from starcart.workspace import run_concurrently

log = logging.getLogger(__name__)

TASK_STAGES = (
    ("extract_documents", "extract_users", "extract_products"),
    ("save_raw_copy",),
    ("resolve_start_date",),
    ("transform",),
    ("load_dim_user", "load_dim_product", "load_fact_order"),
    ("save_state",),
)
TASK_NAMES = tuple(task for stage in TASK_STAGES for task in stage)


class TaskOrderError(RuntimeError):
    """Raised when a task starts before its upstream tasks have finished."""


class StagedRun:
    """A scheduled run, identified by `run_time`. All of its tasks and retries must use the same value."""

    def __init__(
        self, spark: SparkSession, settings: LoadSettings, run_time: dt.datetime
    ) -> None:
        self.spark = spark
        self.settings = settings
        self.run_time = run_time
        self.name = snapshot_name(run_time)
        self.output = OutputFolder(spark, settings.output_dir)
        self.staging = f"{settings.output_dir}/staging"
        self._files = FileSystem(spark)

    def run_task(self, task: str) -> dict:
        """Run a task and return its result, which is also saved as a completion marker for downstream tasks."""
        if task not in TASK_NAMES:
            raise ValueError(
                f"Unknown task {task!r}; the tasks are {', '.join(TASK_NAMES)}."
            )
        current_stage = next(stage for stage in TASK_STAGES if task in stage)
        upstream_tasks = TASK_NAMES[: TASK_NAMES.index(current_stage[0])]
        if pending := [name for name in upstream_tasks if self.receipt(name) is None]:
            raise TaskOrderError(f"{task} needs {', '.join(pending)} to finish first.")

        # Clear the marker first, so a failed rerun cannot leave partially overwritten output marked as complete.
        self._save_receipt(task, None)
        result = getattr(self, f"_{task}")()
        self._save_receipt(task, result)
        log.info("Task %s of %s: %s", task, self.name, result)
        return result

    def run_all(self) -> None:
        """Run all tasks in this Spark application. Tasks within a stage run concurrently."""
        for stage in TASK_STAGES:
            run_concurrently(
                self.spark, *[partial(self.run_task, task) for task in stage]
            )

    def receipt(self, task: str) -> dict | None:
        """Return the result in a task's completion marker, or None if the task has not finished in this run."""
        return json.loads(
            self._files.read_text(f"{self.staging}/{task}.json") or "{}"
        ).get(self.name)

    def staged(self, name: str) -> DataFrame:
        """Read a table staged by an upstream task."""
        return self.spark.read.parquet(f"{self.staging}/{name}")

    def _extract_documents(self) -> dict:
        return {
            "rows": self._stage(
                "documents", read_delivery(self.spark, self.settings).received
            )
        }

    def _extract_users(self) -> dict:
        return {"rows": self._stage("users", read_users(self.spark, self.settings))}

    def _extract_products(self) -> dict:
        return {
            "rows": self._stage("products", read_products(self.spark, self.settings))
        }

    def _save_raw_copy(self) -> dict:
        if self.settings.upserts:
            adopt_existing_output(self.output)
        self.output.raw.add(self.name, self.staged("documents"))
        return {"snapshot": self.name}

    def _resolve_start_date(self) -> dict:
        since = self.settings.start_date(self.output.state)
        return {"since": since.isoformat() if since else None}

    def _transform(self) -> dict:
        since = self.receipt("resolve_start_date")["since"]
        source = OrderSource(self.staged("documents"))
        with open_batch(
            source, parse_day(since) if since else None, self.settings.strict
        ) as batch:
            tables = {
                DIM_USER.name: build_user_rows(batch.purchases, self.staged("users")),
                DIM_PRODUCT.name: build_product_rows(
                    batch.purchases, self.staged("products")
                ),
                FACT_ORDER.name: fact_rows(batch.purchases),
            }
            if self.settings.merge:
                # A version with no line items still supersedes older ones, so a merge needs the order-level records.
                tables["current_versions"] = batch.purchases
            *row_counts, _ = run_concurrently(
                self.spark,
                *[partial(self._stage, name, df) for name, df in tables.items()],
                lambda: self.output.rejects.replace(self.name, batch.rejects),
            )
        return {**dict(zip(tables, row_counts)), "rejected": batch.counts.rejected}

    def _load_dim_user(self) -> dict:
        return self._load(DIM_USER)

    def _load_dim_product(self) -> dict:
        return self._load(DIM_PRODUCT)

    def _load_fact_order(self) -> dict:
        if self.settings.merge:
            dim_sources = self.staged("users"), self.staged("products")
            rewritten_dates = merge_purchases(
                self.output.curated, self.staged("current_versions"), dim_sources
            )
            result = {"dates_rewritten": len(rewritten_dates)}
        else:
            result = self._load(FACT_ORDER)
        (latest_date,) = (
            self.staged(FACT_ORDER.name).agg(F.max("order_date").cast("string")).first()
        )
        return {**result, "latest_date": latest_date}

    def _save_state(self) -> dict:
        # Use the load task's result, because a rerun of transform may have staged dates that are not loaded yet.
        latest_date = self.receipt("load_fact_order")["latest_date"]
        if latest_date:
            self.output.state.advance(
                RunState(
                    parse_day(latest_date), self.run_time.isoformat(timespec="seconds")
                )
            )
        return {"latest_date": latest_date}

    def _load(self, spec: TableSpec) -> dict:
        if self.settings.merge:
            # Dimension rows depend on which order versions are kept, so they are merged together with the facts.
            return {"rows": 0}
        row_count = self.receipt("transform")[spec.name]
        self.output.curated.store(
            spec,
            self.staged(spec.name),
            is_empty=not row_count,
            upsert=self.settings.upserts,
        )
        return {"rows": row_count}

    def _stage(self, name: str, df: DataFrame) -> int:
        df.write.mode("overwrite").parquet(f"{self.staging}/{name}")
        return self.staged(name).count()

    def _save_receipt(self, task: str, result: dict | None) -> None:
        self._files.write_text(
            f"{self.staging}/{task}.json", json.dumps({self.name: result})
        )
