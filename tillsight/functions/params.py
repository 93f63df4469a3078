"""Report parameters: instants, UTC day boundaries and clamped integer arguments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc


def instant(value: str | dt.datetime | dt.date) -> dt.datetime:
    """Parse an instant; naive values and plain dates are read as UTC."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=UTC)
    text = str(value).strip().replace("Z", "+00:00")
    parsed = dt.datetime.fromisoformat(text)
    return parsed.replace(tzinfo=UTC) if parsed.tzinfo is None else parsed.astimezone(UTC)


def ts(value: str | dt.datetime | dt.date) -> Column:
    """A timestamp literal for an instant; literals keep filters pushable to the scan."""
    return F.lit(instant(value))


def utc_day(value: str | dt.datetime) -> dt.date:
    """The UTC calendar date of an instant."""
    return instant(value).date()


def day_start(day: dt.date) -> dt.datetime:
    """00:00 UTC of a date."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=UTC)


def clamp(value: int | None, default: int, low: int, high: int) -> int:
    """Integer argument limited to [low, high]; None takes the default."""
    n = default if value is None else int(value)
    return max(low, min(n, high))


def utc_date(col: Column | str) -> Column:
    """UTC calendar date of a timestamp column (the session time zone is UTC)."""
    return F.to_date(col)
