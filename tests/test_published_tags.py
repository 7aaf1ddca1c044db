"""Published tags last: jobs add to one profile and replace only their own tags."""

from __future__ import annotations

import datetime as dt
import shutil

from pyspark.sql import functions as F

from tagweave.operators.profile import profile_pairs
from tagweave.operators.web import dwell_times
from tagweave.plans import member_jobs, profile_jobs, web_jobs
from tagweave.plans.profile_store import current_profile, publish
from tagweave.sources.tables import Tables


def test_tags_of_earlier_jobs_stay_in_the_profile(spark, sf001, scratch):
    shop = shutil.copytree(sf001, f"{scratch}/shop")  # a folder that no other test publishes for
    gender = {tuple(r) for r in member_jobs.tag_gender(spark, shop).collect()}
    nation = {tuple(r) for r in member_jobs.tag_nationality(spark, shop).collect()}
    t = Tables(spark, shop)
    stored = {tuple(r) for r in profile_pairs(t.profiles()).collect()}
    values = {r.id for r in t.catalog().filter(F.col("pid").isin(10, 15)).collect()}
    found = {tuple(r) for r in profile_pairs(current_profile(t)).collect()}
    assert gender and nation
    assert found == {(u, tag) for u, tag in stored if tag not in values} | gender | nation
    index = profile_jobs.profile_index(spark, shop, published=True)
    assert {(r.user_id, r.tag_id) for r in index.collect()} == found


def test_the_newest_date_replaces_a_tag_even_by_no_rows(spark, sf001, scratch):
    shop = shutil.copytree(sf001, f"{scratch}/shop")
    t = Tables(spark, shop)
    one = spark.createDataFrame([(1, 10, 101)], "user_id bigint, parent_id bigint, tag_id bigint")
    values = {r.id for r in t.catalog().filter("pid = 10").collect()}

    def holders():
        return {tuple(r) for r in profile_pairs(current_profile(t)).collect() if r.tag_id in values}

    publish(t, one, [10], dt.date(2019, 9, 1))
    assert holders() == {(1, 101)}
    publish(t, one.withColumn("user_id", F.lit(2)), [10], dt.date(2019, 8, 1))
    assert holders() == {(1, 101)}
    assert publish(t, one.limit(0), [10], dt.date(2019, 9, 1)).count() == 0
    assert holders() == set()


def test_recency_depends_on_the_date_of_the_run(spark, sf001):
    now = {tuple(r) for r in web_jobs.tag_last_login(spark, sf001).collect()}
    later = {tuple(r) for r in web_jobs.tag_last_login(spark, sf001, dt.date(2019, 9, 15)).collect()}
    assert now and now != later


def test_dwell_counts_gaps_across_slots(spark):
    times = {"a": [1790, 1810, 3609, 3610, 9000], "b": [0, 1800, 3601], "c": [5, 5]}
    rows = [(1, s, i, t) for s, ts in times.items() for i, t in enumerate(ts)] + [(2, None, 0, 7)]
    views = spark.createDataFrame(rows, "user_id bigint, site_global_session string, id int, at bigint").withColumn(
        "ts", F.timestamp_seconds("at").cast("timestamp_ntz"))
    gaps = [y - x for ts in times.values() for x, y in zip(ts, ts[1:]) if y - x <= 1800]
    assert [tuple(r) for r in dwell_times(views).collect()] == [(1, sum(gaps) / len(gaps))]
