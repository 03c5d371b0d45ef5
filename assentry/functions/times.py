"""Date and time helpers. Tables store strings; calculations use integer Unix epoch offsets in UTC.

A string is valid only if it matches the stated format exactly and denotes an existing date or time.
Anything else parses to null. All results are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    overlay,
    substring,
    unix_date,
    when,
)

SECONDS_PER_MINUTE = 60
SECONDS_PER_HALF_HOUR = 1800
SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def second_number(datetime: str = "datetime") -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` column into epoch seconds."""
    datetime_str = col(datetime)
    return when(
        datetime_str.rlike(_DATE_PATTERN + r" \d\d:\d\d:\d\d\z"),
        _to_epoch_seconds(datetime_str),
    )


def hour_number(datehour: str = "datehour") -> Column:
    """Parse a ``yyyy-MM-dd-HH`` column into epoch hours."""
    hour_str = col(datehour)
    hour_start = concat(overlay(hour_str, lit(" "), 11), lit(":00:00"))
    return when(
        hour_str.rlike(_DATE_PATTERN + r"-\d\d\z"),
        floor(_to_epoch_seconds(hour_start) / SECONDS_PER_HOUR),
    )


def day_number(day: str = "day") -> Column:
    """Parse a ``yyyy-MM-dd`` column into epoch days."""
    day_str = col(day)
    return when(
        day_str.rlike(_DATE_PATTERN + r"\z"), unix_date(day_str.try_cast("date"))
    )


def format_datetime(epoch_seconds: Column) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss``."""
    return (expr(_EPOCH) + epoch_seconds * expr("INTERVAL 1 SECOND")).cast("string")


def format_datehour(epoch_hours: Column) -> Column:
    """Format epoch hours as ``yyyy-MM-dd-HH``."""
    return to_datehour(format_datetime(epoch_hours * SECONDS_PER_HOUR))


def format_day(day: Column) -> Column:
    """Format epoch days as ``yyyy-MM-dd``."""
    return date_from_unix_date(day.cast("int")).cast("string")


def to_datehour(datetime: Column) -> Column:
    """Truncate a valid datetime string to its ``yyyy-MM-dd-HH`` hour."""
    return overlay(substring(datetime, 1, 13), lit("-"), 11)


def arrival_day() -> Column:
    """Return the date part of ``datehour``, aliased as ``day``."""
    return substring("datehour", 1, 10).alias("day")


def arrival_epoch_day() -> Column:
    """Return the date of ``datehour`` in epoch days."""
    return floor(hour_number() / HOURS_PER_DAY)


def arrival_month() -> Column:
    """Return the year and month of ``datehour``, aliased as ``month``."""
    return substring("datehour", 1, 7).alias("month")


def slot(column: str, bucket_size: int) -> Column:
    """Return the bucket index of an epoch second, hour or day, at ``bucket_size`` units each."""
    return floor(col(column) / bucket_size)


def _to_epoch_seconds(datetime_str: Column) -> Column:
    return (datetime_str.try_cast("timestamp_ntz") - expr(_EPOCH)).cast("bigint")
