"""Date and time expressions in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    dayofweek,
    floor,
    month,
    pmod,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
    year,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return (pmod(unix_seconds(timestamp), SECONDS_PER_DAY) / SECONDS_PER_HOUR).cast(
        "int"
    )


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def month_start(date_col: Column | str) -> Column:
    """Return the timestamp of midnight UTC on the first day of a date's month."""
    return timestamp_seconds(
        unix_date(trunc(date_col, "month")).cast("long") * SECONDS_PER_DAY
    )


def day_of_week(date_col: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(date_col) - 1


def is_weekend(date_col: Column | str) -> Column:
    """Return whether a date is a Saturday or a Sunday."""
    return day_of_week(date_col).isin(0, 6)


def date_key(date_col: Column | str) -> Column:
    """Return a date as a yyyyMMdd integer, the key of the date dimension."""
    return year(date_col) * 10000 + month(date_col) * 100 + dayofmonth(date_col)
