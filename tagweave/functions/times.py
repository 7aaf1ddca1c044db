"""Parsing of mixed time texts and epoch numbers into UTC timestamps."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The end of the year 9999, the last second that a timestamp text can name.
LAST_SECOND = 253_402_300_799
LOG_TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss")


def epoch_to_ts(seconds: Column) -> Column:
    """Epoch seconds to a zone-less UTC timestamp."""
    return F.timestamp_seconds(seconds).cast("timestamp_ntz")


def epoch_to_date(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds, independent of the session zone."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def parse_log_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss``, the same with ``T``, or whole epoch seconds.

    Anything else (including impossible dates such as 30 February) is NULL.
    Parsing happens with the session in UTC, see ``tagweave.session``.
    """
    parsed = [F.try_to_timestamp(text, F.lit(fmt)) for fmt in LOG_TIME_FORMATS]
    seconds = F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))
    epoch = F.when(seconds <= LAST_SECOND, F.timestamp_seconds(seconds))
    return F.coalesce(*parsed, epoch).cast("timestamp_ntz")


def whole_number(text: Column) -> Column:
    """Text trimmed and read as a whole number; NULL when it is not one."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("bigint"))
