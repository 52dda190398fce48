"""Timestamp helpers and defaults for job parameters. Jobs never read the wall clock, so runs are reproducible."""

from datetime import UTC, date, datetime, time, timedelta

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def utc(text: str) -> datetime:
    """Parse an ISO date or timestamp into a UTC datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime.combine(day, time(), UTC)


def from_micros(micros: int) -> datetime:
    """Convert ``unix_micros`` to a UTC datetime. Unlike a collected timestamp, this ignores the system time zone."""
    return _EPOCH + timedelta(microseconds=micros)


# Default as-of timestamp for all jobs.
AS_OF = utc("2026-07-01")

# Default date range for monthly reports: the last full month before AS_OF.
MONTH_LAST_DAY = AS_OF.date().replace(day=1) - timedelta(days=1)
MONTH_FIRST_DAY = MONTH_LAST_DAY.replace(day=1)
