"""UTC date and time arithmetic, independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_lit(dt: datetime) -> Column:
    """Create a timestamp literal."""
    return F.timestamp_micros(F.lit(to_micros(to_utc(dt) - EPOCH)))


def to_micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // MICROSECOND


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for watermarks, windows and triggers."""
    return f"{duration // MILLISECOND} milliseconds"


def period_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the epoch-based index of the period containing ``timestamp``; negative before 1970."""
    epoch_micros = F.unix_micros(timestamp)
    period_micros = F.lit(to_micros(duration))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, period_micros), period_micros
    )


def period_start(index: Column, duration: timedelta) -> Column:
    """Return the start timestamp of a period identified by :func:`period_index`."""
    return F.timestamp_micros(index * to_micros(duration))


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return period_start(period_index(timestamp, HOUR), HOUR)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return ``end - start`` as a fractional number of the given unit."""
    return (F.unix_micros(end) - F.unix_micros(start)) / to_micros(unit)


def hour_partition(timestamp: Column | str) -> dict[str, Column]:
    """Derive the year, month, day and hour partition columns from ``timestamp``."""
    utc_date = to_utc_date(timestamp)
    return {
        "year": F.year(utc_date),
        "month": F.month(utc_date),
        "day": F.day(utc_date),
        "hour": F.pmod(period_index(timestamp, HOUR), F.lit(24)).cast("int"),
    }


def partition_filter_since(since: datetime) -> Column:
    """Build a predicate matching the hourly partitions that end after ``since``.

    Spark cannot prune partitions from an event-time filter, so readers add this predicate. It
    uses only simple comparisons, so it can also be pushed down to the metastore.
    """
    since = to_utc(since)
    predicate = F.col("hour") >= since.hour
    for name, value in (
        ("day", since.day),
        ("month", since.month),
        ("year", since.year),
    ):
        predicate = (F.col(name) > value) | ((F.col(name) == value) & predicate)
    return predicate


def partition_filter_for_day(day: date) -> Column:
    """Build a predicate matching the hourly partitions of one UTC day."""
    return (
        (F.col("year") == day.year)
        & (F.col("month") == day.month)
        & (F.col("day") == day.day)
    )
