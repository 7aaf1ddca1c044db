"""Typed, de-duplicated page views from the collected web logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tagweave.functions.times import parse_log_time, whole_number

# Every web-log column a tag job may need; selecting one fixed superset lets
# all jobs of a run share the same de-duplicating shuffle (exchange reuse),
# so the log table is read and shuffled once.
VIEW_COLUMNS = ("id", "global_user_id", "log_time", "site_global_session",
                "user_agent", "loc_url")


def with_types(logs: DataFrame, columns=VIEW_COLUMNS) -> DataFrame:
    """Add ``user_id`` (member id as a number) and UTC ``ts``; either may be NULL."""
    out = logs.select(*columns)
    if "global_user_id" in columns:
        out = out.withColumn("user_id", whole_number(F.col("global_user_id")))
    if "log_time" in columns:
        out = out.withColumn("ts", parse_log_time(F.col("log_time")))
    return out


def typed_views(logs: DataFrame, columns=VIEW_COLUMNS) -> DataFrame:
    """One typed row per log id (re-sent copies carry the same id and content)."""
    return with_types(logs, columns).dropDuplicates(["id"])


def usable_views(logs: DataFrame, columns=VIEW_COLUMNS) -> DataFrame:
    """Views of identified members at a readable time, copies included.

    Enough for maxima and distinct counts, which copies do not change.
    """
    return with_types(logs, columns).filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())


def member_views(logs: DataFrame, columns=VIEW_COLUMNS) -> DataFrame:
    """Views of identified members at a readable time, one per log id.

    Copies are identical, so unreadable rows are dropped before the
    de-duplicating shuffle, which then moves only usable rows.
    """
    return usable_views(logs, columns).dropDuplicates(["id"])
