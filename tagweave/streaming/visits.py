"""A list profile whose visit tags follow the web logs as they arrive.

Log rows are condensed to what the visit tags need.  Condensing rows again, or with copies
of them, or in another order, gives the same, so a batch that is repeated after a stop and
rows that come late need no special care.  Condensed rows and profiles are kept in hash
buckets of the member, and a batch rewrites only the buckets of members that it names.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType

from tagweave.operators import web as W
from tagweave.operators.profile import merge_profile, parse_profiles, to_list_profile
from tagweave.operators.rules import Rule
from tagweave.sources.logs import usable_views
from tagweave.sources.parts import PartTable
from tagweave.sources.tables import Tables
from tagweave.streaming.logs import append_new, clean_rows

VIEWS = "user_id bigint, site_global_session string, loc_url string, ts timestamp_ntz, bucket int"
PROFILES = "row_key string, user_id string, tag_ids string, bucket int"


def condensed(views: DataFrame, as_of: dt.date, fragments: Sequence[str]) -> DataFrame:
    """The latest view per member, day, session and kind of page.

    Of a URL only the ``fragments`` that it contains are kept.  Sessions and days that lie
    too far back for the visits of the last 30 days are put together.
    """
    url = F.lower("loc_url")
    kinds = F.concat_ws("\n", *[F.when(url.contains(F.lit(f)), F.lit(f)) for f in fragments])
    recent = F.to_date("ts") >= F.lit(as_of - dt.timedelta(days=30))
    return views.groupBy("user_id", F.when(recent, F.col("site_global_session")).alias("site_global_session"),
                         kinds.alias("loc_url"), F.when(recent, F.to_date("ts")).alias("day")).agg(F.max("ts").alias("ts")).drop("day")


class LiveProfile:
    """The list profile at ``folder``, with the values of three visit tags computed from log rows.

    ``rules`` holds the value rules of the tags named by ``last_visit``, ``frequency`` and
    ``pages``.  ``as_of`` may move forward from run to run, but not back.
    """

    def __init__(self, tables: Tables, folder: str, rules: dict[int, list[Rule]], last_visit: int, frequency: int,
                 pages: int, as_of: dt.date, buckets: int):
        self.tables, self.folder, self.rules, self.as_of = tables, folder, rules, as_of
        self.last_visit, self.frequency, self.pages = last_visit, frequency, pages
        self.fragments = sorted({r.text.lower() for r in rules[pages] if r.text})
        self.views = PartTable(tables.spark, f"{folder}/views", StructType.fromDDL(VIEWS), "bucket")
        self.profiles = PartTable(tables.spark, f"{folder}/profiles", StructType.fromDDL(PROFILES), "bucket")
        self.buckets = len(self.profiles.held()) or buckets

    def bucket(self, user: Column) -> Column:
        return F.pmod(F.hash(user.cast("bigint")), F.lit(self.buckets))

    def visit_tags(self, buckets: list[int]) -> DataFrame:
        """``(user_id, tag_id)``: present values of the visit tags in some buckets."""
        last, pages = W.last_visit_tag(self.as_of, self.rules[self.last_visit]), W.pages_seen_tag(self.rules[self.pages])
        stats = W.view_stats(self.views.read(buckets), [last, pages, W.recent_visits(self.as_of)])
        members = self.tables.members().filter(self.bucket(F.col("id")).isin(buckets))
        visits = W.visit_frequency(members, stats, self.rules[self.frequency]).select("user_id", "tag_id")
        return W.earned(stats, last).unionByName(W.earned(stats, pages)).unionByName(visits)

    def refresh(self, buckets: Iterable[int] | None = None) -> None:
        """Exchange the visit tags in the profiles of some buckets, or of all."""
        buckets = [*range(self.buckets)] if buckets is None else [*buckets]
        held = self.profiles.read(buckets).drop("bucket") if self.profiles.held() else self.tables.profiles()
        merged = merge_profile(held, self.visit_tags(buckets), self.tables.catalog(), self.rules)
        self.profiles.replace(to_list_profile(merged).withColumn("bucket", self.bucket(F.col("user_id"))), buckets)

    def take(self, logs: DataFrame, batch_id: int = 0) -> None:
        """Take in a batch of raw log rows: keep them by day, and renew the profiles of their members."""
        rows = clean_rows(logs).persist()
        try:
            days = [r.day for r in rows.select("day").distinct().collect()]
            if days:
                append_new(rows, f"{self.folder}/clean", days)
        finally:
            rows.unpersist()
        fresh = condensed(usable_views(logs), self.as_of, self.fragments).withColumn("bucket", self.bucket(F.col("user_id"))).persist()
        try:
            buckets = [r.bucket for r in fresh.select("bucket").distinct().collect()]
            if buckets:
                known = self.views.read(buckets).unionByName(fresh)
                self.views.replace(condensed(known, self.as_of, self.fragments).withColumn("bucket", self.bucket(F.col("user_id"))), buckets)
                self.refresh(buckets)
        finally:
            fresh.unpersist()

    def read(self) -> DataFrame:
        """``(user_id, tag_ids)`` of every user with a tag."""
        return parse_profiles(self.profiles.read()).select("user_id", F.array_sort("tag_ids").alias("tag_ids"))
