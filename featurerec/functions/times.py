"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from featurerec.functions.numbers import truncating_divide


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def period_number(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the period containing a timestamp, counted from the epoch and negative before it."""
    epoch_micros = F.unix_micros(timestamp)
    period_micros = F.lit(to_micros(duration))
    return truncating_divide(
        epoch_micros - F.pmod(epoch_micros, period_micros), period_micros
    )


def period_day_bucket(period: Column, duration: timedelta) -> Column:
    """Return a bucket id that groups consecutive periods into spans of about one day."""
    return truncating_divide(period, max(timedelta(days=1) // duration, 1))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        period_number(timestamp, timedelta(days=1)).cast("int")
    )


def utc_week(timestamp: Column) -> Column:
    """Return the Monday that starts the UTC week containing a timestamp."""
    return F.trunc(utc_date(timestamp), "week")
