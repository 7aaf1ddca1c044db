"""Calendar helpers over dates and epoch seconds (UTC)."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def iso_weekday(d: Column) -> Column:
    """1 Monday ... 7 Sunday."""
    return ((F.dayofweek(d) + 5) % 7 + 1).cast("int")


def calendar(d: Column) -> dict[str, Column]:
    first = F.trunc(d, "month")
    last = F.last_day(d)
    y = F.year(d)
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    return {
        "y": y.cast("int"), "m": F.month(d).cast("int"), "d": F.dayofmonth(d).cast("int"),
        "month_days": F.dayofmonth(last).cast("int"),
        "year_days": F.when(leap, F.lit(366)).otherwise(F.lit(365)).cast("int"),
        "first_day": first, "last_day": last,
        "first_wd": iso_weekday(first), "last_wd": iso_weekday(last),
    }
