"""Tags as they were on several past dates, and how long members held them.

A date sees only what had happened before its first second.  The tags of all dates come
from one pass over the orders and one over the page views: each member gets a statistic
per date, so the work hardly grows with the number of dates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tagweave.functions.times import epoch_to_date
from tagweave.operators.orders import days_since, finished
from tagweave.operators.rules import Rule, match_bounds, match_tightest_span
from tagweave.operators.web import is_recent, view_day


def midnight(day: dt.date) -> int:
    """First second of a UTC day."""
    return (day - dt.date(1970, 1, 1)).days * 86400


def per_date(stats: DataFrame, dates: Sequence[dt.date], column: str, tag) -> DataFrame:
    """``(user_id, run_date, tag_id)`` from one column ``<column>_<i>`` per date; ``tag`` maps date and value."""
    found = F.array(*[F.struct(F.lit(day).alias("run_date"), tag(day, F.col(f"{column}_{i}")).alias("tag_id"))
                      for i, day in enumerate(dates)])
    return stats.select("user_id", F.inline(found)).filter(F.col("tag_id").isNotNull())


def purchase_recency(orders: DataFrame, dates: Sequence[dt.date], rules: Sequence[Rule]) -> DataFrame:
    """Days since the last bought order before each date, in the bands of ``rules``."""
    bought = orders.filter(finished(orders))
    at = F.col("finish_time")
    last = bought.groupBy(F.col("member_id").alias("user_id")).agg(
        *[F.max(F.when(at < midnight(day), at)).alias(f"last_{i}") for i, day in enumerate(dates)])
    return per_date(last, dates, "last", lambda day, value: match_bounds(days_since(day, epoch_to_date(value)), rules))


def visit_stats(views: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Per member and date: the last view before it, and the sessions of the 30 days before it."""
    def before(day: dt.date) -> Column:
        return F.when(F.col("ts") < F.lit(f"{day} 00:00:00").cast("timestamp_ntz"), F.col("ts"))
    sessions = views.groupBy("user_id", "site_global_session").agg(
        *[F.max(before(day)).alias(f"last_{i}") for i, day in enumerate(dates)],
        *[F.bool_or(is_recent(day)).alias(f"recent_{i}") for i, day in enumerate(dates)])
    return sessions.groupBy("user_id").agg(
        *[F.max(f"last_{i}").alias(f"last_{i}") for i in range(len(dates))],
        *[F.count_if(f"recent_{i}").alias(f"visits_{i}") for i in range(len(dates))])


def visit_recency(stats: DataFrame, dates: Sequence[dt.date], rules: Sequence[Rule]) -> DataFrame:
    """Within N days of the last view, the smallest N first."""
    return per_date(stats, dates, "last", lambda day, value: match_tightest_span(days_since(day, view_day(value)), rules))


def visit_frequency(members: DataFrame, stats: DataFrame, dates: Sequence[dt.date], rules: Sequence[Rule]) -> DataFrame:
    """Visits in the 30 days before each date, of all who had registered by then; none counts as 0."""
    counts = members.select(F.col("id").alias("user_id"), "register_time").join(stats, "user_id", "left")
    known = [F.when(F.col("register_time") < midnight(day), F.coalesce(f"visits_{i}", F.lit(0))).alias(f"known_{i}")
             for i, day in enumerate(dates)]
    return per_date(counts.select("user_id", *known), dates, "known", lambda day, value: match_bounds(value, rules))


def stretches(snapshots: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """``(user_id, parent_id, tag_id, since, until)``: unbroken runs of ``dates`` with the same value.

    A member has at most one row per tag and date, so no window holds more rows than there are dates.
    """
    order = F.array_position(F.array(*map(F.lit, sorted(dates))), F.col("run_date"))
    same = Window.partitionBy("user_id", "parent_id", "tag_id").orderBy("run_date")
    return (snapshots.withColumn("stretch", order - F.row_number().over(same))
            .groupBy("user_id", "parent_id", "tag_id", "stretch")
            .agg(F.min("run_date").alias("since"), F.max("run_date").alias("until")).drop("stretch"))
