"""Timestamp parsing and UTC calendar functions, independent of the session and system time zones."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    date_from_unix_date,
    dayofmonth,
    floor,
    length,
    month,
    substring,
    timestamp_seconds,
    unix_seconds,
    when,
    year,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Accepted ISO 8601 formats: a date, optionally followed by a time, fractional seconds and a UTC offset.
_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,9})?"
_TIMEZONE_PATTERN = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"

# Unix seconds at the start of year 1 and at the end of year 9999.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, or return null if invalid. The time defaults to midnight and the zone to UTC."""
    has_timezone = text.endswith("Z") | substring(text, -6, 1).isin("+", "-")
    suffix = (
        when(length(text) == 10, "T00:00:00Z").when(has_timezone, "").otherwise("Z")
    )
    timestamp = concat(text, suffix).try_cast("timestamp")
    is_well_formed = text.rlike(
        rf"\A{_DATE_PATTERN}(?:{_TIME_PATTERN}{_TIMEZONE_PATTERN}?)?\z"
    )
    # Check the string first: each use of `timestamp` reparses it, and only boundary years can be out of range.
    is_in_range = text.between("0002", "9999") | unix_seconds(timestamp).between(
        *_EPOCH_SECONDS_RANGE
    )
    return when(is_well_formed & is_in_range, timestamp)


def parse_day(text: str) -> dt.date:
    """Parse a YYYY-MM-DD setting. Raise ValueError for any other format or an invalid date."""
    if not isinstance(text, str) or not re.fullmatch(_DATE_PATTERN, text):
        raise ValueError(f"Expected a date as YYYY-MM-DD, got {text!r}.")
    return dt.date.fromisoformat(text)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp. A plain cast would use the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def to_epoch_hour(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole hours since 1970-01-01 00:00 UTC."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Return the timestamp at the start of an epoch hour."""
    return timestamp_seconds(epoch_hour * SECONDS_PER_HOUR)


def month_label(date: Column | str) -> Column:
    """Format a date as year and month, e.g. '2025-03'."""
    return date_format(date, "yyyy-MM")


def order_calendar_columns(timestamp: Column | str) -> dict[str, Column]:
    """Derive the fact table's UTC date, year, month and day columns from a timestamp."""
    date = utc_date(timestamp)
    return {
        "order_date": date,
        "order_year": year(date),
        "order_month": month(date),
        "order_day": dayofmonth(date),
    }
