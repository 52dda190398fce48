"""Column expressions for timestamps, calendar periods and time zones."""

from datetime import date, timedelta
from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def in_time_range(
    moment: ColumnOrName, start: date | Column | None, end: date | Column | None
) -> Column:
    """Return whether ``start <= moment < end``. Pass None to leave either side unbounded."""
    start_condition = F.lit(True) if start is None else as_column(moment) >= start
    return (
        start_condition if end is None else start_condition & (as_column(moment) < end)
    )


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: timedelta) -> Column:
    """Return the time from ``start`` to ``end`` as a fractional number of units."""
    micros = F.unix_micros(end).cast("decimal(20,0)") - F.unix_micros(start)
    return micros.cast("double") / (unit // MICROSECOND)


def add_days(moment: ColumnOrName, days: ColumnOrName) -> Column:
    """Add a number of 24-hour days to a timestamp, returning null on overflow."""
    offset_micros = F.try_multiply(
        as_column(days).cast("bigint"), F.lit(DAY // MICROSECOND)
    )
    return F.timestamp_micros(F.try_add(F.unix_micros(moment), offset_micros))


def time_bucket(moment: ColumnOrName, bucket_width: timedelta) -> Column:
    """Return the index of the timestamp's fixed-width bucket, which is non-decreasing over time."""
    return F.floor(F.unix_seconds(moment) / (bucket_width // SECOND))


def month_start(moment: ColumnOrName) -> Column:
    return F.trunc(F.to_date(moment), "month")


def week_start(moment: ColumnOrName) -> Column:
    """Return the Monday of the week containing the timestamp."""
    return F.trunc(F.to_date(moment), "week")


def month_label(moment: ColumnOrName, missing: str = "undated") -> Column:
    """Format a timestamp as a ``YYYY-MM`` partition value, using ``missing`` for nulls."""
    return F.coalesce(F.date_format(moment, "yyyy-MM"), F.lit(missing))


def month_starts(start: Column, end: Column, step: Column | int = 1) -> Column:
    """Return every ``step``-th month from ``start`` to ``end`` inclusive; null if ``start`` is after ``end``."""
    return F.when(
        start <= end, F.sequence(start, end, F.make_ym_interval(months=F.lit(step)))
    )


@cache
def _zone_names() -> tuple[str, ...]:
    java = SparkSession.active()._jvm.java
    return tuple(
        java.lang.String.join(" ", java.time.ZoneId.getAvailableZoneIds()).split()
    )


def zone_or_utc(zone: str) -> Column:
    """Return the named column's time zone if the JVM recognizes it, otherwise UTC. Spark fails on unknown zones."""
    valid_zones = ", ".join(f"'{name}'" for name in _zone_names())
    return F.expr(f"CASE WHEN {zone} IN ({valid_zones}) THEN {zone} ELSE 'UTC' END")
