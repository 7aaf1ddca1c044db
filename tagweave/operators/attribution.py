"""Which visit, and which referring site, came before an order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

SLOT_SECONDS = 3600


def seconds(ts: Column) -> Column:
    return F.unix_timestamp(ts.cast("timestamp"))


def site_of(url: Column) -> Column:
    """Host of a URL in lower case: what stands between ``://`` and the path, query or fragment."""
    rest = F.try_element_at(F.split(url, "://", 2), F.lit(2))
    return F.lower(F.nullif(F.regexp_extract(rest, "^[^/?#]*", 0), F.lit("")))


def last_visits(orders: DataFrame, views: DataFrame) -> DataFrame:
    """``(order_id, user_id, session)``: the session of the member's latest view up to each order.

    Each member's time is cut into slots, and each slot begins with the last view of the
    slots before it.  So views and orders are sorted within a slot only, and no task sorts
    all that a busy member has done.
    """
    view = F.struct(F.col("at"), F.col("id"), F.col("site_global_session").alias("session")).alias("view")
    seen = views.select("user_id", seconds(F.col("ts")).alias("at"), "id", "site_global_session").select(
        "user_id", "at", view, F.lit(None).cast("bigint").alias("order_id"), F.lit(False).alias("is_order"))
    placed = orders.select(F.col("member_id").alias("user_id"), F.col("add_time").alias("at"),
                           F.lit(None).cast(seen.schema["view"].dataType).alias("view"), F.col("id").alias("order_id"),
                           F.lit(True).alias("is_order"))
    events = seen.unionByName(placed).withColumn("slot", F.floor(F.col("at") / SLOT_SECONDS))
    before = Window.partitionBy("user_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.filter("user_id is not null").groupBy("user_id", "slot").agg(
        F.max("view").alias("last"), F.bool_or("is_order").alias("wanted")).select(
        "user_id", "slot", "wanted", F.max("last").over(before).alias("view")).filter("wanted and view is not null").select(
        "user_id", F.col("view.at").alias("at"), "view", F.lit(None).cast("bigint").alias("order_id"), F.lit(False).alias("is_order"), "slot")
    # A view at the very second of an order comes before it.
    upto = Window.partitionBy("user_id", "slot").orderBy("at", "is_order", "view.id").rowsBetween(Window.unboundedPreceding, 0)
    last = F.last("view", ignorenulls=True).over(upto)
    known = F.col("user_id").isNotNull() & F.col("at").isNotNull()
    found = events.filter(known).unionByName(carried).withColumn("last", last).filter("is_order").select(
        "order_id", "user_id", F.col("last.session").alias("session"))
    return found.unionByName(events.filter(~known & F.col("is_order")).select(
        "order_id", "user_id", F.lit(None).cast("string").alias("session")))


def order_sources(orders: DataFrame, views: DataFrame) -> DataFrame:
    """``(order_id, user_id, session, source)`` of every order.

    The source is the site that led to the first view of the session; orders without an
    earlier view have neither.  Re-sent copies of views change nothing.
    """
    entry = views.filter(F.col("site_global_session").isNotNull()).groupBy(
        "user_id", F.col("site_global_session").alias("session")).agg(
        F.min(F.struct("ts", "id", "ref_url"))["ref_url"].alias("ref_url"))
    return last_visits(orders, views).join(entry, ["user_id", "session"], "left").select(
        "order_id", "user_id", "session", site_of(F.col("ref_url")).alias("source"))
