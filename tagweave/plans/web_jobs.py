"""Web-behaviour tag jobs and visit statistics over the collected page views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from tagweave.operators import products as P
from tagweave.operators import web as W
from tagweave.operators.attribution import order_sources
from tagweave.operators.orders import recent_purchases
from tagweave.operators.rules import load_rules, match_bounds
from tagweave.plans.common import DEFAULT_AS_OF, open_tables, rules_of
from tagweave.sources.logs import member_views, usable_views, with_types

# Catalog tags of the web models.
LAST_VISIT, VISIT_HOURS, DEVICE, PAGE_DWELL, VISIT_FREQUENCY, PAGES_SEEN = 30, 31, 32, 33, 34, 35
PURCHASE_FREQUENCY, LOGIN_FREQUENCY = 50, 51
LOGIN_DAYS = 7


def view_tags(views: DataFrame, tag: W.ViewTag) -> DataFrame:
    return W.earned(W.view_stats(views, [tag]), tag)


def tag_last_login(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Within 1, 7, 14 or 30 days of the last visit; the tightest band wins."""
    t = open_tables(spark, data_dir)
    return view_tags(usable_views(t.logs()), W.last_visit_tag(as_of, rules_of(t, LAST_VISIT)[LAST_VISIT]))


def tag_visit_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usual time-of-day band of a member's visits."""
    t = open_tables(spark, data_dir)
    return view_tags(member_views(t.logs()), W.visit_hour_tag(rules_of(t, VISIT_HOURS)[VISIT_HOURS]))


def tag_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usual operating system from the browser user agent."""
    t = open_tables(spark, data_dir)
    return view_tags(member_views(t.logs()), W.device_tag(rules_of(t, DEVICE)[DEVICE]))


def tag_dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean time on a page (gap to the next view in the session), in bands."""
    t = open_tables(spark, data_dir)
    return W.dwell_tags(member_views(t.logs()), rules_of(t, PAGE_DWELL)[PAGE_DWELL])


def tag_event_frequency(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Visits in the last 30 days for every member, 'never' included."""
    t = open_tables(spark, data_dir)
    recent = usable_views(t.logs()).filter(W.is_recent(as_of))
    stats = W.view_stats(recent, [W.recent_visits(as_of)])
    return W.visit_frequency(t.members(), stats, rules_of(t, VISIT_FREQUENCY)[VISIT_FREQUENCY])


def tag_purchase_login_frequency(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Purchases in 30 days and logins in 7 days of every member, in the next catalog edition's bands."""
    t = open_tables(spark, data_dir)
    rules = load_rules(t.read("tag_catalog_next"), [PURCHASE_FREQUENCY, LOGIN_FREQUENCY])
    recent = usable_views(t.logs(), ("global_user_id", "log_time", "site_global_session")).filter(W.is_recent(as_of, LOGIN_DAYS))
    logins = recent.groupBy("user_id").agg(F.count_distinct("site_global_session").alias("logins"))
    counts = (t.members().select(F.col("id").alias("user_id"))
              .join(recent_purchases(t.orders(), as_of), "user_id", "left").join(logins, "user_id", "left"))
    tags = [F.struct(F.lit(parent).cast("bigint").alias("parent_id"), events.alias("events"),
                     match_bounds(events, rules[parent]).alias("tag_id"))
            for parent, events in ((PURCHASE_FREQUENCY, F.coalesce("purchases", F.lit(0))),
                                   (LOGIN_FREQUENCY, F.coalesce("logins", F.lit(0))))]
    return counts.select("user_id", F.inline(F.array(*tags)))


def product_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each member viewed and ordered each product."""
    t = open_tables(spark, data_dir)
    return P.product_interest(t.logs(), t.lines(), t.orders())


def order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visit before each order, and the site that led to it."""
    t = open_tables(spark, data_dir)
    views = usable_views(t.logs(), ("id", "global_user_id", "log_time", "site_global_session", "ref_url"))
    return order_sources(t.orders(), views)


def tag_items_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kind of page (product, cart, order, search, coupon) a member viewed."""
    t = open_tables(spark, data_dir)
    return view_tags(usable_views(t.logs()), W.pages_seen_tag(rules_of(t, PAGES_SEEN)[PAGES_SEEN]))


def rfe_metrics(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Web recency, frequency and engagement per member."""
    t = open_tables(spark, data_dir)
    return W.rfe_metrics(member_views(t.logs()), as_of)


def daily_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visiting members per day, estimated with HyperLogLog++ (rsd 1%)."""
    t = open_tables(spark, data_dir)
    member = F.trim(F.col("global_user_id"))
    v = (with_types(t.logs(), ("global_user_id", "log_time"))
         .filter(F.col("ts").isNotNull() & member.isNotNull() & (member != "")))
    return (v.groupBy(F.to_date("ts").alias("day"))
            .agg(F.approx_count_distinct(member, 0.01).cast("double").alias("visitors")))
