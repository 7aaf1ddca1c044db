"""Jobs that continue from their last run: only what changes is rewritten, and a rerun changes nothing."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from tagweave.operators.profile import parse_profiles, profile_pairs
from tagweave.plans import io_jobs, profile_jobs, refresh_jobs as R
from tagweave.plans.daily import daily_assignments, scheduled_tags
from tagweave.plans.profile_store import current_profile
from tagweave.sources.parts import PartTable
from tagweave.sources.tables import Tables
from tagweave.sources.warehouse import upsert


@pytest.fixture
def shop(sf001, scratch):
    folder = shutil.copytree(sf001, f"{scratch}/shop")  # a folder for which no other test stores anything
    os.chmod(folder, 0o755)  # the tables may be read-only, and so is their copy
    return folder


def rows(df):
    return sorted(map(str, df.collect()))


def test_parts_are_replaced_one_by_one(spark, scratch):
    made = spark.createDataFrame([(1, "a", 1), (2, "b", 2), (3, "c", 2)], "id int, text string, part int")
    table = PartTable(spark, f"{scratch}/table", made.schema, "part")
    assert table.read().collect() == [] and table.held() == {}
    table.replace(made, [1, 2, 3])
    before = table.read()
    first = table.held()
    table.replace(made.filter("id = 2"), [2])
    assert rows(table.read().select("id")) == rows(made.filter("id < 3").select("id"))
    assert rows(table.read([2]).select("id")) == rows(made.filter("id = 2").select("id"))
    assert rows(before) == rows(made) and table.held() == first | {2: table.held()[2]}
    table.replace(made.limit(0), [1, 2])
    assert table.read().collect() == [] and [*table.held()] == [1, 2, 3]


def test_updates_rewrite_only_their_buckets(spark, shop):
    t = Tables(spark, shop)
    wanted = rows(upsert(t.members(), t.read("member_updates"), "id", "modified"))
    assert rows(R.refresh_members(t, per_bucket=50)) == wanted
    first = R.member_table(t).held()
    assert len(first) > 5 and rows(R.refresh_members(t)) == wanted
    # A made-up update of a single member.
    one = t.read("member_updates").limit(1).withColumn("username", F.lit("made up")).withColumn("id", F.lit(7).cast("bigint")).collect()
    schema = t.read("member_updates").schema
    shutil.move(f"{shop}/member_updates.parquet", f"{shop}/earlier.parquet")
    spark.createDataFrame(one, schema).write.parquet(f"{shop}/member_updates.parquet")
    held = R.member_table(t).held()
    changed = R.refresh_members(t)
    assert [r.username for r in changed.filter("id = 7").collect()] == ["made up"] and changed.count() == len(wanted)
    assert sum(run != held[part] for part, run in R.member_table(t).held().items()) == 1


def test_nightly_refresh_merges_all_tags_and_drops_strangers(spark, shop):
    t = Tables(spark, shop)
    members = upsert(t.members(), t.read("member_updates"), "id", "modified")
    tags = scheduled_tags(t)
    found = daily_assignments(t, dt.date(2019, 9, 1), tags, members).select("user_id", "tag_id")
    replaced = {r.id for r in t.catalog().filter(F.col("pid").isin([*tags])).collect()}
    pairs = {tuple(r) for r in profile_pairs(t.profiles()).collect() if r.tag_id not in replaced} | {tuple(r) for r in found.collect()}
    registered = {r.id for r in members.collect()}
    wanted = {}
    for user, tag in sorted(pairs):
        if user in registered:
            wanted.setdefault(user, []).append(tag)
    first = {r.user_id: r.tag_ids for r in R.nightly_profile_refresh(spark, shop).collect()}
    assert first == wanted
    assert {r.user_id: r.tag_ids for r in R.nightly_profile_refresh(spark, shop).collect()} == first
    later = parse_profiles(current_profile(t)).filter(F.size("tag_ids") > 0)
    assert {r.user_id: r.tag_ids for r in later.collect()} == first


def test_refreshing_a_wide_column_leaves_the_others_on_disk(spark, shop):
    whole = R.profile_wide(spark, shop)
    table = R.wide_table(Tables(spark, shop))
    first = table.held()
    refreshed = R.wide_profile_refresh(spark, shop)
    assert {part for part, run in table.held().items() if run != first[part]} == {R.PURCHASE_CYCLE}
    others = [c for c in whole.columns if c != "t_20"]
    known = whole.select("user_id")
    assert rows(refreshed.select(others).join(known, "user_id")) == rows(
        whole.select(others).join(refreshed.select("user_id"), "user_id"))
    assert rows(R.wide_profile_refresh(spark, shop)) == rows(refreshed)


def test_a_rerun_of_one_date_replaces_its_snapshot_only(spark, shop):
    t, dates = Tables(spark, shop), R.HISTORY_DATES
    whole = rows(R.tag_history(spark, shop))
    first = R.snapshot_table(t).held()
    for day in reversed(dates[1:3]):
        R.run_dates(t, [day])
    assert {day for day, run in R.snapshot_table(t).held().items() if run != first[day]} == {*dates[1:3]}
    assert rows(R.H.stretches(R.snapshot_table(t).read(dates), dates)) == whole


def test_the_search_index_is_stored_once_and_follows_the_profiles(spark, shop):
    t = Tables(spark, shop)
    index = profile_jobs.search_index(t)
    assert profile_jobs.search_index(t).inputFiles() == index.inputFiles()
    kept = t.profiles().limit(5).collect()
    schema = t.profiles().schema
    shutil.move(f"{shop}/user_tags.parquet", f"{shop}/earlier.parquet")
    spark.createDataFrame(kept, schema).write.parquet(f"{shop}/user_tags.parquet")
    assert profile_jobs.audience_search(spark, shop).filter("request = 6").count() == len({r.user_id for r in kept})


def test_cells_come_from_the_copies_that_the_job_began_with(spark, shop):
    t = Tables(spark, shop)
    copies = io_jobs.copy_sources(t)
    wanted = rows(io_jobs.load_copies(spark, copies))
    io_jobs.write_version(t.members().limit(1), io_jobs.warehouse_folder(spark, "members"))
    assert rows(io_jobs.load_copies(spark, copies)) == wanted
