"""Run monitoring: per-phase durations and output metrics, batch counts, alerts and failure details."""

from __future__ import annotations

import datetime as dt
import json
import logging
import statistics
import time
import traceback
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    isnull,
    lit,
    map_values,
    posexplode,
    row_number,
    when,
)

from starcart.filesystem import FileSystem
from starcart.plans.batch import BatchCounts
from starcart.quality.feed import MAX_REJECT_RATE, is_above_reject_limit
from starcart.sinks.output import OutputFolder

log = logging.getLogger(__name__)

# Without a budget, a phase is slow if it exceeds this multiple of its median over recent runs, plus a grace period.
SLOWDOWN_FACTOR = 2.0
GRACE_SECONDS = 5.0
RECENT_RUNS = 10

_RECORD_SCHEMA = """
    name STRING, state_date DATE, failed_phase STRING, error STRING, traceback STRING, alerts ARRAY<STRING>,
    counts STRUCT<
        documents: BIGINT, before_since: BIGINT, rejected: MAP<STRING, BIGINT>,
        superseded: BIGINT, purchases: BIGINT, lines: BIGINT
    >,
    phases ARRAY<STRUCT<
        phase: STRING, seconds: DOUBLE, expected_seconds: DOUBLE,
        row_count: BIGINT, file_count: BIGINT, total_bytes: BIGINT
    >>
"""


class WriteResult(NamedTuple):
    """The folders a phase wrote to and their total row count, if known."""

    folders: list[str]
    row_count: int | None


@dataclass
class PhaseRecord:
    """Metrics for one phase of a run. Row, file and byte counts describe its output, if any."""

    phase: str
    expected_seconds: float | None
    seconds: float = 0.0
    row_count: int | None = None
    file_count: int = 0
    total_bytes: int = 0

    @property
    def is_slow(self) -> bool:
        return (
            self.expected_seconds is not None and self.seconds > self.expected_seconds
        )


@dataclass(frozen=True)
class RunRecord:
    """A run that completed successfully."""

    name: str
    since: dt.date | None
    counts: BatchCounts
    phases: list[PhaseRecord]
    alerts: list[str]


@dataclass(frozen=True)
class FailedRun:
    """A run that raised an error."""

    name: str
    failed_phase: str | None
    error: str
    traceback: str
    phases: list[PhaseRecord]


class RunMonitor:
    """Times the phases of one run and saves its record.

    `budgets` maps phases to their allowed seconds; other phases are compared with the output folder's recent runs.
    `on_phase` is called with each phase's name as it starts, for heartbeats or progress, and may raise to cancel the run.
    """

    def __init__(
        self,
        output: OutputFolder,
        budgets: Mapping[str, float] | None = None,
        on_phase: Callable[[str], None] | None = None,
    ) -> None:
        self.started = dt.datetime.now(dt.UTC)
        self.name = output.free_run_name(self.started)
        self._output = output
        self._files = FileSystem(output.spark)
        self._expected = {**self._expectations_from_history(), **(budgets or {})}
        self._on_phase = on_phase
        self._phases: list[PhaseRecord] = []
        self._failed_phase: str | None = None

    @contextmanager
    def recording_failure(self) -> Iterator[None]:
        """Save a failed-run record if the block raises an exception, then re-raise it."""
        try:
            yield
        except Exception as error:
            log.exception("Run %s failed in phase %s.", self.name, self._failed_phase)
            summary = f"{type(error).__name__}: {error}".splitlines()[0]
            self._save(
                FailedRun(
                    self.name,
                    self._failed_phase,
                    summary,
                    traceback.format_exc(),
                    self._phases,
                )
            )
            raise

    @contextmanager
    def phase(self, name: str) -> Iterator[PhaseRecord]:
        """Time the enclosed block as a named phase."""
        record = PhaseRecord(name, self._expected.get(name))
        self._phases.append(record)
        start_time = time.monotonic()
        try:
            if self._on_phase:
                self._on_phase(name)
            yield record
        except Exception:
            self._failed_phase = self._failed_phase or name
            raise
        finally:
            record.seconds = time.monotonic() - start_time
        log.info("Phase %s took %.1f s.", name, record.seconds)

    def write(self, name: str, writer: Callable[[], WriteResult]) -> None:
        """Run `writer` as a timed phase and record its row, file and byte counts."""
        with self.phase(name) as record:
            folders, record.row_count = writer()
        for file_count, total_bytes in map(self._files.usage, folders):
            record.file_count += file_count
            record.total_bytes += total_bytes

    def finish(self, since: dt.date | None, counts: BatchCounts) -> RunRecord:
        """Log any alerts, then save and return the run record."""
        record = RunRecord(self.name, since, counts, self._phases, self._alerts(counts))
        for alert in record.alerts:
            log.warning("Run %s: %s", self.name, alert)
        self._save(record)
        return record

    def _save(self, record: RunRecord | FailedRun) -> None:
        payload = asdict(record) | {"state_date": self._output.state.date()}
        self._files.write_text(
            f"{self._output.runs_path}/{self.name}.json",
            json.dumps(payload, default=str),
        )

    def _alerts(self, counts: BatchCounts) -> list[str]:
        alerts = [
            f"{phase.phase} took {phase.seconds:.1f} s, expected at most {phase.expected_seconds:.1f} s"
            for phase in self._phases
            if phase.is_slow
        ]
        if counts.reject_rate > MAX_REJECT_RATE:
            alerts.append(f"{counts.reject_rate:.1%} of the documents were rejected")
        if not counts.lines:
            alerts.append("no fact rows were loaded")
        elif counts.dates[-1] > dt.datetime.now(dt.UTC).date() + dt.timedelta(days=1):
            alerts.append(
                f"an order is dated {counts.dates[-1]}; runs from the saved date will skip all before it"
            )
        return alerts

    def _expectations_from_history(self) -> dict[str, float]:
        durations_by_phase = defaultdict(list)
        for name in self._files.names(self._output.runs_path, "*.json")[-RECENT_RUNS:]:
            record = json.loads(
                self._files.read_text(f"{self._output.runs_path}/{name}")
            )
            for phase in [] if "error" in record else record["phases"]:
                durations_by_phase[phase["phase"]].append(phase["seconds"])
        return {
            phase: SLOWDOWN_FACTOR * statistics.median(durations) + GRACE_SECONDS
            for phase, durations in durations_by_phase.items()
        }


def read_run_history(output: OutputFolder) -> DataFrame:
    """Return one row per run, including failed runs, with its status, resulting watermark date, counts and alerts."""
    counts = col("counts")
    reject_count = aggregate(
        map_values(counts["rejected"]), lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    # An unpartitioned window is safe here: there is only one record per run, regardless of data volume.
    run_no = row_number().over(Window.orderBy("name"))
    runs = _read_run_records(output).select(
        run_no.alias("run_no"),
        col("name").alias("run_name"),
        when(isnull("error"), "succeeded").otherwise("failed").alias("status"),
        "failed_phase",
        "error",
        "state_date",
        counts["documents"].alias("documents"),
        counts["before_since"].alias("skipped"),
        reject_count.alias("rejected"),
        counts["superseded"].alias("superseded"),
        counts["purchases"].alias("kept"),
        counts["lines"].alias("fact_rows"),
        "alerts",
    )
    reject_alert = when(isnull("error"), is_above_reject_limit())
    return runs.withColumns(
        {"reject_alert": reject_alert, "empty_alert": col("fact_rows") == 0}
    )


def read_phase_history(output: OutputFolder) -> DataFrame:
    """Return one row per successful run and phase with actual and expected duration, output metrics and `slow_alert`."""
    return (
        _read_run_records(output)
        .filter(isnull("error"))
        .select(
            col("name").alias("run_name"), posexplode("phases").alias("index", "record")
        )
        .select("run_name", (col("index") + 1).alias("phase_no"), "record.*")
        .withColumn(
            "slow_alert", coalesce(col("seconds") > col("expected_seconds"), lit(False))
        )
    )


def _read_run_records(output: OutputFolder) -> DataFrame:
    if not FileSystem(output.spark).exists(output.runs_path):
        return output.spark.createDataFrame([], _RECORD_SCHEMA)
    return output.spark.read.schema(_RECORD_SCHEMA).json(output.runs_path)
