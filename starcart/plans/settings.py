"""What a load is asked to do."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from starcart.functions.times import parse_day
from starcart.sinks.state import StateFile
from starcart.sources.database import Database

log = logging.getLogger(__name__)

DIMENSION_MODES = ("replace", "upsert")


@dataclass(frozen=True)
class LoadSettings:
    """The arguments of a load. They are checked here, before anything is read or written.

    since: load purchases created on this UTC day (YYYY-MM-DD) or later.
    last_processed: take that day from the saved state instead.
    dimensions: 'replace' or 'upsert'. By default last-processed and merging runs upsert, and all others replace.
    merge: merge all three tables order by order instead of replacing the batch's dates whole.
    strict: fail on an unreadable order file instead of setting it aside.
    database: where users and products come from if the input folder has no CSV for them.
    raw_copies: take the documents from this raw copy or raw folder of earlier runs, not from the input folder.
    """

    input_dir: str
    output_dir: str
    since: str | None = None
    last_processed: bool = False
    dimensions: str | None = None
    merge: bool = False
    strict: bool = False
    database: Database | None = None
    raw_copies: str | None = None

    def __post_init__(self) -> None:
        if self.since is not None:
            parse_day(self.since)
            if self.last_processed:
                raise ValueError(
                    "Give either a since date or last-processed, not both."
                )
        if self.dimensions not in (None, *DIMENSION_MODES):
            raise ValueError(
                f"dimensions must be one of {DIMENSION_MODES}, got {self.dimensions!r}."
            )
        if self.merge and not self.upserts:
            raise ValueError(
                "A merge keeps earlier facts, so it cannot replace the dimensions."
            )

    @property
    def upserts(self) -> bool:
        return (
            self.dimensions == "upsert"
            if self.dimensions
            else self.last_processed or self.merge
        )

    def start_date(self, state: StateFile) -> dt.date | None:
        """The first order date to load, or None for all. The saved date is loaded again, as it may have grown."""
        if not self.last_processed:
            return parse_day(self.since) if self.since else None
        saved = state.date()
        if saved is None:
            log.warning("No usable state in %s; processing everything.", state.path)
        return saved
