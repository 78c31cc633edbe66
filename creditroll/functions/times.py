"""Timestamp arithmetic that is independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    unix_micros,
)

_MICROSECOND = timedelta(microseconds=1)


def elapsed(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end``. Plain subtraction would be affected by session DST shifts."""
    return (unix_micros(end) - unix_micros(start)) * lit(_MICROSECOND)


def period_number(timestamp: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods from the Unix epoch to the timestamp, rounded down."""
    micros = unix_micros(timestamp)
    period_micros = lit(period // _MICROSECOND)
    return call_function("div", micros - pmod(micros, period_micros), period_micros)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, timedelta(days=1)).cast("int"))
