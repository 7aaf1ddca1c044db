"""Laws of jobs that follow visits as they arrive, trace orders to visits and forecast purchases."""

from __future__ import annotations

import datetime as dt
import os
import random
import shutil

import pytest
from pyspark.sql import functions as F

from tagweave.operators.attribution import order_sources
from tagweave.operators.products import companions, recommendations
from tagweave.plans import ml_jobs, stream_jobs
from tagweave.plans.sql import reference_sql
from tagweave.sources.tables import Tables

from compare import duck, duck_rows

DAY = 86_400


def epoch(day: dt.date) -> int:
    return (day - dt.date(1970, 1, 1)).days * DAY


def test_live_profile_does_not_depend_on_how_rows_arrive(spark, odd, scratch):
    """Rows come in small files out of order, then again as copies after a restart."""
    shop = shutil.copytree(odd, f"{scratch}/shop", ignore=shutil.ignore_patterns("web_logs*"))
    os.chmod(shop, 0o755)  # the tables may be read-only, and so is their copy
    logs, place = Tables(spark, odd).logs(), f"{shop}/web_logs.parquet"
    wanted = {user: list(tags) for user, tags in duck_rows(duck(odd), reference_sql()["live_profile"])}
    late = F.col("id") % 3 == 0
    logs.filter(~late).repartition(3, "id").write.parquet(place)
    first = {r.user_id: r.tag_ids for r in stream_jobs.live_profile(spark, shop, files_per_batch=1).collect()}
    assert first != wanted
    logs.filter(late).coalesce(1).write.mode("append").parquet(place)
    logs.limit(200).coalesce(1).write.mode("append").parquet(place)
    for _ in range(2):
        assert {r.user_id: r.tag_ids for r in stream_jobs.live_profile(spark, shop, files_per_batch=1).collect()} == wanted


def test_live_profile_lets_tags_expire(spark, odd, scratch):
    """A later date without new rows gives what a first run on that date gives."""
    later = dt.date(2019, 9, 12)
    one, two = (shutil.copytree(odd, f"{scratch}/{name}") for name in ("one", "two"))
    before = {r.user_id: r.tag_ids for r in stream_jobs.live_profile(spark, one).collect()}
    after = {r.user_id: r.tag_ids for r in stream_jobs.live_profile(spark, one, later).collect()}
    assert after != before and after == {r.user_id: r.tag_ids for r in stream_jobs.live_profile(spark, two, later).collect()}


def test_orders_find_their_last_visit(spark):
    """Made-up views and orders of a busy member and others, with ties, across slots of time."""
    pick = random.Random(8)
    urls = ["https://Search.example/?q=http://x/", "http://a.example:80#top", "no site", None, "x:///path"]
    hosts = ["search.example", "a.example:80", None, None, None]
    views = [(i, pick.choice([1, 1, 1, 2]), pick.randrange(0, 40_000, 50), pick.choice("abcdef"), pick.randrange(5)) for i in range(300)]
    orders = [(i, pick.choice([1, 2, 3]), pick.randrange(0, 90_000, 50)) for i in range(150)] + [(900, None, 50), (901, 1, None)]
    wanted = set()
    for order, member, at in orders:
        seen = [v for v in views if v[1] == member and at is not None and v[2] <= at]
        session = max(seen, key=lambda v: (v[2], v[0]))[3] if seen else None
        entry = min((v for v in views if v[1] == member and v[3] == session), key=lambda v: (v[2], v[0]), default=None)
        wanted.add((order, member, session, hosts[entry[4]] if entry else None))
    made = spark.createDataFrame([(i, u, at, s, urls[k]) for i, u, at, s, k in views * 2],
                                 "id long, user_id long, at long, site_global_session string, ref_url string")
    made = made.withColumn("ts", F.timestamp_seconds("at").cast("timestamp_ntz")).drop("at")
    got = order_sources(spark.createDataFrame(orders, "id long, member_id long, add_time long"), made).collect()
    assert len(got) == len(orders) and {tuple(r) for r in got} == wanted
    assert order_sources(spark.createDataFrame(orders, "id long, member_id long, add_time long"), made.limit(0)).filter(
        "session is not null or source is not null").isEmpty()


def test_recommendations_leave_out_what_is_owned(spark):
    """Made-up purchases: product 2 goes with 1 twice and 3 with 1 once; repeated lines change nothing."""
    rows = [("a", 1, 10), ("a", 2, 10), ("b", 1, 11), ("b", 2, 11), ("b", 3, 11), ("c", 1, 12), ("d", None, 12), ("e", 3, None)]
    bought = spark.createDataFrame(rows + rows, "c_order_sn string, product_id long, member_id long")
    close = companions(bought, 10)
    assert {tuple(r) for r in close.collect()} == {(1, 2, 2), (2, 1, 2), (1, 3, 1), (3, 1, 1), (2, 3, 1), (3, 2, 1)}
    assert {tuple(r) for r in companions(bought, 1).collect()} == {(1, 2, 2), (2, 1, 2), (3, 1, 1)}
    assert {tuple(r) for r in recommendations(bought, close, 10).collect()} == {(10, 1, 3, 2), (12, 1, 2, 2), (12, 2, 3, 1)}


@pytest.fixture(scope="module")
def weekly(spark):
    """Made-up members, of whom those with even ids buy something every week."""
    joined = epoch(dt.date(2018, 3, 1))
    members = [(i, joined + i * 20_000) for i in range(1000)] + [(5000, epoch(dt.date(2019, 7, 20))), (5001, epoch(dt.date(2019, 8, 1)))]
    start = epoch(dt.date(2019, 1, 1))
    orders = [(i, start + 7 * DAY * week + i * 577) for i in range(0, 1000, 2) for week in range(34)]
    return (spark.createDataFrame(members, "id long, register_time long").coalesce(1),
            spark.createDataFrame(orders, "member_id long, pay_time long").coalesce(1))


def forecast(spark, folder, members, orders) -> dict[int, float]:
    members.write.parquet(f"{folder}/members.parquet")
    orders.write.parquet(f"{folder}/shop_orders.parquet")
    return {r.user_id: r.probability for r in ml_jobs.purchase_forecast(spark, str(folder)).collect()}


def test_forecast_tells_buyers_from_others(spark, weekly, scratch):
    members, orders = weekly
    got = forecast(spark, f"{scratch}/a", members, orders)
    assert got.keys() == {*range(1000), 5000} and all(0 <= p <= 1 for p in got.values())
    assert min(got[i] for i in range(0, 1000, 2)) > max(got[i] for i in range(1, 1000, 2))
    # What happens from the date on changes nothing.
    known = forecast(spark, f"{scratch}/b", members, orders.filter(F.col("pay_time") < epoch(dt.date(2019, 8, 1))))
    assert known == pytest.approx(got, abs=1e-9)


def test_forecast_without_anything_to_learn(spark, weekly, scratch):
    members, orders = weekly
    first = epoch(dt.date(2019, 7, 2))
    all_buy = members.filter("id < 1000 and id % 2 = 0")
    for name, who, what in (("none", members, orders.filter(F.col("pay_time") < first)), ("all", all_buy, orders),
                            ("no orders", members, orders.limit(0)), ("new", members.filter("id >= 5000"), orders)):
        got = forecast(spark, f"{scratch}/{name}", who, what)
        assert got and len(set(got.values())) == 1 and 0 <= min(got.values()) <= 1, name
