"""Arithmetic on timezone-naive timestamps.

Timestamps in the tables have no time zone. Spark's ``date_trunc``, ``timestampdiff`` and Python ``datetime``
literals all convert through a time zone, which shifts values around DST transitions. These helpers avoid that.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def now() -> datetime:
    """Return the current UTC time as a naive datetime. This is the default run time for jobs."""
    return datetime.now(UTC).replace(tzinfo=None)


def moment(time: datetime) -> Column:
    """Return ``time`` as a ``timestamp_ntz`` literal."""
    return F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")


def start_of_day(day: Column) -> Column:
    """Convert a date to a ``timestamp_ntz`` at midnight."""
    return day.cast("timestamp_ntz")


def truncate_to_hour_sql(time: str) -> str:
    """Return SQL that truncates a timestamp to the hour."""
    return f"timestampadd(HOUR, hour({time}), CAST(date({time}) AS timestamp_ntz))"


def truncate_to_hour(time: str) -> Column:
    return F.expr(truncate_to_hour_sql(time))


def to_whole_seconds(time: Column) -> Column:
    """Return the seconds since 0001-01-01 (a Monday), truncating fractional seconds."""
    return (time - moment(datetime.min)).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` after truncating both to whole seconds."""
    return to_whole_seconds(end) - to_whole_seconds(start)


def hour_boundaries_sql(start: str, end: str) -> str:
    """Return SQL that counts hour boundaries crossed: 2 from 08:59 to 10:01, 0 from 08:00 to 08:59."""
    return f"bigint({truncate_to_hour_sql(end)} - {truncate_to_hour_sql(start)}) div {SECONDS_PER_HOUR}"


def hour_boundaries(start: str, end: str) -> Column:
    return F.expr(hour_boundaries_sql(start, end))
