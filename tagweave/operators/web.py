"""Visit statistics per member from page views, and the web-behaviour tags.

All operators take typed views of identified members.  Tags are described by
:class:`ViewTag`, so any number of them share one ``groupBy`` with map-side
partial aggregation; a member who produces a large share of all views costs
one partial row per task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, functions as F

from tagweave.operators.rules import Rule, bound_condition, match_bounds, match_tightest_span

MAX_DWELL_SECONDS = 1800

# Operating system from a lower-cased user agent, first match wins.
SYSTEM_PATTERNS = (
    ("ios", ("iphone", "ipad")),
    ("android", ("android",)),
    ("windows", ("windows",)),
    ("mac", ("mac os x",)),
    ("linux", ("linux",)),
)


def view_day(ts: Column) -> Column:
    return F.to_date(ts)


def rfe_metrics(views: DataFrame, as_of: dt.date) -> DataFrame:
    """``(user_id, r, f, e)``: days since last view, views, distinct pages."""
    return views.groupBy("user_id").agg(
        F.datediff(F.lit(as_of), F.max(view_day(F.col("ts")))).cast("int").alias("r"),
        F.count("*").alias("f"),
        F.count_distinct("loc_url").alias("e"))


def daily_visits(views: DataFrame) -> DataFrame:
    """``(user_id, day, freq, eng)``: views and distinct pages per member and day."""
    return views.groupBy("user_id", view_day(F.col("ts")).alias("day")).agg(
        F.count("*").alias("freq"), F.count_distinct("loc_url").alias("eng"))


class ViewTag(NamedTuple):
    """A tag earned from statistics of a member's views: the aggregates, by name, and an
    array of the tag ids that they lead to."""
    stats: dict[str, Column]
    tag_ids: Column


def view_stats(views: DataFrame, tags: Iterable[ViewTag]) -> DataFrame:
    """One row per member with the statistics of all ``tags``, from one pass over the views."""
    return views.groupBy("user_id").agg(*[c.alias(name) for t in tags for name, c in t.stats.items()])


def earned(stats: DataFrame, tag: ViewTag) -> DataFrame:
    """``(user_id, tag_id)`` rows of one tag."""
    return stats.select("user_id", F.explode(tag.tag_ids).alias("tag_id")).filter(F.col("tag_id").isNotNull())


def most_frequent(name: str, kinds: Sequence[tuple[Column, int | None]]) -> ViewTag:
    """The tag of the kind most views are of; a view is of the first kind that it meets.

    Ties go to the earlier kind.  Kinds without a tag earn none if they win.
    """
    if not kinds:
        return ViewTag({}, F.array(F.lit(None).cast("bigint")))
    kind = None
    for i, (condition, _) in enumerate(kinds):
        kind = F.when(condition, F.lit(i)) if kind is None else kind.when(condition, F.lit(i))
    best = F.array_max(F.array(*[
        F.struct(F.col(f"{name}_{i}").alias("views"), F.lit(-i).alias("place"), F.lit(tag).cast("bigint").alias("tag_id"))
        for i, (_, tag) in enumerate(kinds)]))
    return ViewTag({f"{name}_{i}": F.count_if(kind == i) for i in range(len(kinds))},
                   F.array(F.when(best["views"] > 0, best["tag_id"])))


def visit_hour(ts: Column) -> Column:
    """Hour of day with midnight counted as 24, matching the 1-24 bands."""
    h = F.hour(ts)
    return F.when(h == 0, F.lit(24)).otherwise(h)


def visit_hour_tag(rules: Sequence[Rule]) -> ViewTag:
    """Usual hour band: the band holding most of a member's views."""
    bands = [(bound_condition(visit_hour(F.col("ts")), r), r.tag_id) for r in rules]
    return most_frequent("hours", [(c, tag) for c, tag in bands if c is not None])


def operating_system(agent: Column) -> Column:
    ua = F.lower(agent)
    expr = None
    for name, needles in SYSTEM_PATTERNS:
        cond = None
        for n in needles:
            c = ua.contains(n)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def device_tag(rules: Sequence[Rule]) -> ViewTag:
    """Usual operating system; systems without a rule rank last and earn no tag if they win."""
    system = operating_system(F.col("user_agent"))
    return most_frequent("device", [(system == F.lit(r.text), r.tag_id) for r in rules]
                         + [(system == F.lit(name), None) for name, _ in SYSTEM_PATTERNS])


def dwell_times(views: DataFrame, max_gap: int = MAX_DWELL_SECONDS) -> DataFrame:
    """``(user_id, mean_dwell)``: mean gap to the next view in the same session.

    Longer gaps than ``max_gap`` do not count, so a view's next one lies in the same slot of
    that many seconds or begins the following slot.  Each slot is sorted for itself, with the
    first view of the slot after it; no task sorts a whole session.
    """
    slot = ["user_id", "site_global_session", "slot"]
    at = F.unix_timestamp(F.col("ts").cast("timestamp"))
    seen = views.select("user_id", "site_global_session", F.floor(at / max_gap).alias("slot"), at.alias("at"))
    after = seen.groupBy(*slot).agg(F.min("at").alias("at")).withColumn("slot", F.col("slot") - 1)
    gap = F.lead("at").over(Window.partitionBy(*slot).orderBy("at")) - F.col("at")
    return (seen.unionByName(after).select("user_id", gap.alias("gap")).filter(F.col("gap") <= max_gap)
            .groupBy("user_id").agg(F.avg(F.col("gap").cast("double")).alias("mean_dwell")))


def dwell_tags(views: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``(user_id, mean_dwell, tag_id)``; means between two bands have no tag."""
    return dwell_times(views).withColumn("tag_id", match_bounds(F.col("mean_dwell"), rules))


def last_visit_tag(as_of: dt.date, rules: Sequence[Rule]) -> ViewTag:
    """Within N days of the last view; the smallest matching N wins."""
    days = F.datediff(F.lit(as_of), view_day(F.col("last_view")))
    return ViewTag({"last_view": F.max("ts")}, F.array(match_tightest_span(days, rules)))


def is_recent(as_of: dt.date, days: int = 30) -> Column:
    """Views in ``[as_of - days, as_of)``."""
    # Texts, since a Python datetime is read in the time zone of the machine.
    start, end = (f"{day} 00:00:00" for day in (as_of - dt.timedelta(days=days), as_of))
    return (F.col("ts") >= F.lit(start).cast("timestamp_ntz")) & (F.col("ts") < F.lit(end).cast("timestamp_ntz"))


def recent_visits(as_of: dt.date) -> ViewTag:
    """Number of recent sessions, as ``visits``; :func:`visit_frequency` turns it into tags."""
    return ViewTag({"visits": F.count_distinct(F.when(is_recent(as_of), F.col("site_global_session")))}, F.array())


def visit_frequency(members: DataFrame, stats: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Every member with their recent visit count (0 included) and its band."""
    out = members.select(F.col("id").alias("user_id")).join(stats.select("user_id", "visits"), "user_id", "left").select(
        "user_id", F.coalesce(F.col("visits"), F.lit(0)).cast("bigint").alias("visits"))
    return out.withColumn("tag_id", match_bounds(F.col("visits"), rules))


def pages_seen_tag(rules: Sequence[Rule]) -> ViewTag:
    """Multi-valued: every page kind (URL fragment) a member has viewed; values without a text are never earned."""
    url, rules = F.lower(F.col("loc_url")), [r for r in rules if r.text]
    return ViewTag({f"page_{i}": F.bool_or(url.contains(F.lit(r.text.lower()))) for i, r in enumerate(rules)},
                   F.array(F.lit(None).cast("bigint"), *[F.when(F.col(f"page_{i}"), F.lit(r.tag_id).cast("bigint"))
                                                         for i, r in enumerate(rules)]))
