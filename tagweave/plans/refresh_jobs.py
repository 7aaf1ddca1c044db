"""Jobs that keep what they compute: members, profiles, the wide profile and tag history.

Each job continues from what its last run left in the shared folder and rewrites only the
parts that change.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import IntegerType, StructType

from tagweave.operators import history as H
from tagweave.operators.orders import buy_cycle_tags
from tagweave.operators.profile import merge_profile, parse_profiles, placed_tags, to_list_profile, widen
from tagweave.plans.common import DEFAULT_AS_OF, materialize, open_tables, rules_of, work_tables
from tagweave.plans.daily import daily_assignments, member_columns, scheduled_tags
from tagweave.plans.profile_jobs import profiles, wide_columns
from tagweave.plans.profile_store import keep_profile, kept_profile, publish, store_folder
from tagweave.sources.logs import usable_views
from tagweave.sources.parts import PartTable
from tagweave.sources.tables import Tables
from tagweave.sources.warehouse import files_stamp, upsert

PURCHASE_CYCLE, LAST_VISIT, VISIT_FREQUENCY = 20, 30, 34
MEMBERS_PER_BUCKET = 500_000
HISTORY_DATES = tuple(dt.date(2019, 8, 4) + dt.timedelta(days=7 * k) for k in range(5))


# --- members ---------------------------------------------------------------------

def member_table(t: Tables) -> PartTable:
    """The lasting members table in hash buckets of the id; new files of the source begin a new one."""
    schema = t.members().schema.add("bucket", IntegerType())
    return PartTable(t.spark, f"{store_folder(t)}/members-{files_stamp(t.spark, t.path('members'))}", schema, "bucket")


def refresh_members(t: Tables, per_bucket: int = MEMBERS_PER_BUCKET) -> DataFrame:
    """Apply the pending updates to the lasting members table and return all members.

    The first run copies the source table; later ones rewrite only buckets with updates.
    """
    table, updates = member_table(t), t.read("member_updates")
    held = table.held()
    buckets = len(held) or max(1, math.ceil(t.members().count() / per_bucket))
    place = F.pmod(F.hash("id"), F.lit(buckets))
    if held:
        changed = [r[0] for r in updates.select(place).distinct().collect()]  # at most one row per bucket
        before = table.read(changed).drop("bucket")
    else:
        changed, before = [*range(buckets)], t.members()
    if changed:
        table.replace(upsert(before, updates, "id", "modified").withColumn("bucket", place), changed)
    return table.read().drop("bucket")


def sync_member_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending member updates; later runs and the nightly refresh continue from the result."""
    return refresh_members(open_tables(spark, data_dir))


# --- list profile ------------------------------------------------------------------

def nightly_profile_refresh(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Update the members, rerun the scheduled tags on them and renew the lasting list profile.

    All tags are published together.  That equals one after another in any order, since a
    tag replaces its own values only.  Users who are no longer members leave the profile.
    """
    t = open_tables(spark, data_dir)
    members = refresh_members(t)
    registered = members.select(F.col("id").alias("user_id")).distinct()
    tags = scheduled_tags(t)
    with work_tables(spark):
        found = daily_assignments(t, as_of, tags, members.select(*member_columns(tags)))
        fresh = publish(t, found.join(registered, "user_id", "left_semi"), tags, as_of)
    merged = merge_profile(kept_profile(t), fresh, t.catalog(), tags).join(registered, "user_id", "left_semi")
    return parse_profiles(keep_profile(t, to_list_profile(merged))).select("user_id", "tag_ids")


# --- wide profile -------------------------------------------------------------------

WIDE = "user_id bigint, ids string, parent_id bigint"


def wide_table(t: Tables, published: bool = False) -> PartTable:
    """The stored wide profile, one part per column."""
    stamp = files_stamp(t.spark, t.path("user_tags"))
    folder = f"{store_folder(t)}/wide-{'published-' if published else ''}{stamp}"
    return PartTable(t.spark, folder, StructType.fromDDL(WIDE), "parent_id")


def profile_wide(spark: SparkSession, data_dir: str, published: bool = False) -> DataFrame:
    """Store the wide profile anew from the list profiles, and return it: a row per user, a column per tag."""
    t = open_tables(spark, data_dir)
    table, columns = wide_table(t, published), wide_columns(t)
    table.replace(placed_tags(profiles(t, published), t.catalog()), columns)
    return widen(table.read(columns), columns)


def refresh_column(table: PartTable, tags: DataFrame, parent: int) -> None:
    """Replace one column of the wide profile by ``(user_id, tag_id)`` rows; no other is touched."""
    ids = tags.groupBy("user_id").agg(F.array_join(F.array_sort(F.collect_set("tag_id")).cast("array<string>"), ",").alias("ids"))
    table.replace(ids.withColumn("parent_id", F.lit(parent).cast("bigint")), [parent])


def wide_profile_refresh(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Put the purchase-recency tag of the day into the stored wide profile, rewriting its column only."""
    t = open_tables(spark, data_dir)
    table, columns = wide_table(t), wide_columns(t)
    if not table.held():
        table.replace(placed_tags(t.profiles(), t.catalog()), columns)
    refresh_column(table, buy_cycle_tags(t.orders(), as_of, rules_of(t, PURCHASE_CYCLE)[PURCHASE_CYCLE]), PURCHASE_CYCLE)
    return widen(table.read(columns), columns)


# --- tag history --------------------------------------------------------------------

SNAPSHOT = "user_id bigint, parent_id bigint, tag_id bigint, run_date date"


def snapshot_table(t: Tables) -> PartTable:
    return PartTable(t.spark, f"{store_folder(t)}/history", StructType.fromDDL(SNAPSHOT), "run_date")


def run_dates(t: Tables, dates: Sequence[dt.date]) -> None:
    """Compute the dated tags as of each date and replace the snapshots of these dates."""
    rules = rules_of(t, PURCHASE_CYCLE, LAST_VISIT, VISIT_FREQUENCY)
    with work_tables(t.spark):
        stats = materialize(H.visit_stats(usable_views(t.logs()), dates), "visits_by_date")
        found = {PURCHASE_CYCLE: H.purchase_recency(t.orders(), dates, rules[PURCHASE_CYCLE]),
                 LAST_VISIT: H.visit_recency(stats, dates, rules[LAST_VISIT]),
                 VISIT_FREQUENCY: H.visit_frequency(t.members(), stats, dates, rules[VISIT_FREQUENCY])}
        parts = [tags.withColumn("parent_id", F.lit(parent).cast("bigint")) for parent, tags in found.items()]
        snapshot_table(t).replace(parts[0].unionByName(parts[1]).unionByName(parts[2]), dates)


def tag_history(spark: SparkSession, data_dir: str, dates: Sequence[dt.date] = HISTORY_DATES) -> DataFrame:
    """From when to when members held each value of the dated tags, over weekly runs."""
    t = open_tables(spark, data_dir)
    run_dates(t, dates)
    return H.stretches(snapshot_table(t).read(dates), dates)
