"""The high-water mark from which incremental runs resume."""

from __future__ import annotations

import datetime as dt
import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from starcart.filesystem import FileSystem
from starcart.functions.times import parse_day, parse_timestamp

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunState:
    """The latest order date that has been loaded, and the time of the run that saved it."""

    last_processed_date: dt.date
    last_run: str | None


class StateFile:
    """A `RunState` persisted as a small JSON file."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._files = FileSystem(spark)

    def read(self) -> RunState | None:
        """Return the saved state, or None if it is missing or malformed."""
        text = self._files.read_text(self.path)
        if text is None:
            return None
        try:
            payload = json.loads(text)
            return RunState(
                parse_day(payload["last_processed_date"]), payload.get("last_run")
            )
        except (ValueError, KeyError, TypeError) as error:
            log.warning("The state in %s is unreadable: %r", self.path, error)
            return None

    def date(self) -> dt.date | None:
        state = self.read()
        return state.last_processed_date if state else None

    def advance(self, state: RunState) -> None:
        """Save `state` without lowering the high-water mark, so a backfill does not reset progress."""
        high_water_mark = max(state.last_processed_date, self.date() or dt.date.min)
        payload = {
            "last_processed_date": high_water_mark.isoformat(),
            "last_run": state.last_run,
        }
        self._files.write_text(self.path, json.dumps(payload, indent=2))


def state_from_table(df: DataFrame) -> RunState | None:
    """Return the latest valid state, if any, from the string columns `last_processed_date` and `last_run`."""
    date_col = col("last_processed_date")
    latest = (
        df.filter((length(date_col) == 10) & parse_timestamp(date_col).isNotNull())
        .orderBy(date_col.desc())
        .first()
    )
    return (
        RunState(parse_day(latest.last_processed_date), latest.last_run)
        if latest
        else None
    )
