"""Laws of the jobs that have no single exact answer, checked against
brute-force computations on the same tables."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tagweave.operators import ml as M
from tagweave.operators.profile import BASIC_TAG, PROFILE_JSON_SCHEMA, parse_profiles
from tagweave.plans import (daily, member_jobs, ml_jobs, order_jobs, profile_jobs, web_jobs,
                            io_jobs)
from tagweave.sources.tables import Tables


def rows(df, *cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_daily_run_equals_the_single_tag_jobs(spark, sf001):
    got = rows(daily.daily_tag_run(spark, sf001), "user_id", "parent_id", "tag_id")
    want = Counter()
    for fn in (member_jobs.tag_attribute_match, member_jobs.tag_attribute_range,
               order_jobs.tag_order_value):
        want += rows(fn(spark, sf001), "user_id", "parent_id", "tag_id")
    singles = {11: member_jobs.tag_age_range, 15: member_jobs.tag_nationality,
               16: member_jobs.tag_zodiac, 20: order_jobs.tag_buy_cycle,
               21: order_jobs.tag_payment_mode, 22: order_jobs.tag_payment_latest,
               30: web_jobs.tag_last_login, 31: web_jobs.tag_visit_hours, 32: web_jobs.tag_device,
               34: web_jobs.tag_event_frequency, 35: web_jobs.tag_items_seen,
               26: order_jobs.tag_discount_depth}
    for parent, fn in singles.items():
        df = fn(spark, sf001).filter(F.col("tag_id").isNotNull())
        want += rows(df.select("user_id", F.lit(parent).cast("bigint"), "tag_id"), "*")
    assert got == want


def test_profile_json_round_trip(spark, odd):
    out = profile_jobs.profile_json(spark, odd)
    back = out.select("user_id", F.from_json("json", PROFILE_JSON_SCHEMA).alias("p"))
    assert back.filter((F.col("p.user_id") != F.col("user_id"))).count() == 0
    parsed = parse_profiles(Tables(spark, odd).profiles()).filter("user_id is not null")
    want = Counter((r.user_id, tuple(sorted(r.tag_ids))) for r in parsed.collect())
    got = Counter((r.p.user_id, tuple(r.p.tag_ids)) for r in back.collect())
    assert got == want


def test_kmeans_recovers_planted_centres(spark):
    pts = [(i, [x, x]) for i, x in enumerate([0.1, 0.3, 10.1, 10.3, 20.1, 20.3, 30.1, 30.3])]
    df = M.array_features(spark.createDataFrame(pts, "vec_id long, v array<double>"), "v")
    model = M.kmeans(4, max_iter=20).fit(df)
    centres = sorted(round(float(c[0]), 6) for c in model.clusterCenters())
    assert centres == [0.2, 10.2, 20.2, 30.2]
    assert math.isclose(M.kmeans_cost(model), 0.16, rel_tol=1e-6)


def test_value_tiers_laws(spark, sf001):
    out, model, features, rules = ml_jobs.segment(spark, sf001, ml_jobs.CUSTOMER_VALUE,
                                                  publish_tags=False)
    ranked = {r.cluster: (r.centre_sum, r.rank, r.tag_id)
              for r in M.rank_centres(model, rules, spark).collect()}
    sums = [ranked[c][0] for c in sorted(ranked, key=lambda c: ranked[c][1])]
    assert sums == sorted(sums, reverse=True)
    centres = [np.array(c) for c in model.clusterCenters()]
    pred = model.transform(features).select("features", "cluster", "r_score", "f_score",
                                            "m_score").collect()
    by_feature = {}
    for r in pred:
        x = r.features.toArray()
        d = [float(((x - c) ** 2).sum()) for c in centres]
        assert d[r.cluster] <= min(d) + 1e-9
        by_feature.setdefault((r.r_score, r.f_score, r.m_score), set()).add(r.cluster)
    assert all(len(v) == 1 for v in by_feature.values())
    assert out.count() == features.count()


def test_naive_bayes_matches_brute_force(spark, sf001):
    got = {r.vec_id: r.prediction for r in ml_jobs.ml_naive_bayes(spark, sf001).collect()}
    e = [(r.vec_id, np.array(r.embedding, dtype=float), r.label)
         for r in Tables(spark, sf001).read("embeddings").collect()
         if r.embedding is not None and all(v is not None for v in r.embedding)]
    x = np.stack([v for _, v, _ in e])
    lo, hi = x.min(axis=0), x.max(axis=0)
    span = np.where(hi > lo, hi - lo, 1.0)
    xs = np.where(hi > lo, (x - lo) / span, 0.5)
    train = [i for i, (vid, _, _) in enumerate(e) if vid % 5 != 0]
    labels = sorted({e[i][2] for i in train})
    n = len(train)
    d = x.shape[1]
    want = {}
    params = {}
    for c in labels:
        idx = [i for i in train if e[i][2] == c]
        s = xs[idx].sum(axis=0)
        params[c] = (math.log(len(idx) / n), np.log((s + 1.0) / (s.sum() + d)))
    for i, (vid, _, _) in enumerate(e):
        if vid % 5 != 0:
            continue
        scores = [(params[c][0] + float(xs[i] @ params[c][1]), -c) for c in labels]
        want[vid] = -max(scores)[1]
    assert got == want


def test_pca_matches_numpy_up_to_sign(spark, sf001):
    got = {r.vec_id: np.array(r.pc) for r in ml_jobs.ml_pca(spark, sf001).collect()}
    e = [(r.vec_id, np.array(r.embedding, dtype=float))
         for r in Tables(spark, sf001).read("embeddings").collect()
         if r.embedding is not None and all(v is not None for v in r.embedding)]
    x = np.stack([v for _, v in e])
    w, v = np.linalg.eigh(np.cov(x, rowvar=False))
    comps = v[:, np.argsort(w)[::-1][:4]]
    for vid, vec in e:
        assert np.allclose(np.abs(got[vid]), np.abs(vec @ comps), atol=1e-6)


def test_classifiers_are_repeatable_on_the_tables(spark, sf001):
    e = Tables(spark, sf001).read("embeddings").filter("embedding is not null")
    labels = {r.vec_id: r.label for r in e.collect()}
    train = Counter(l for v, l in labels.items() if v % 5 != 0)
    for fn in (ml_jobs.ml_decision_tree, ml_jobs.ml_random_forest, ml_jobs.ml_naive_bayes):
        first = {r.vec_id: r.prediction for r in fn(spark, sf001).collect()}
        again = {r.vec_id: r.prediction for r in fn(spark, sf001).collect()}
        assert first == again
        assert set(first.values()) <= set(train)
        assert set(first) == {v for v in labels if v % 5 == 0}


def test_every_test_row_has_a_prediction_or_null(spark, odd):
    e = Tables(spark, odd).read("embeddings").filter("vec_id % 5 = 0").collect()
    broken = Counter(r.vec_id for r in e if r.embedding is None or None in r.embedding)
    assert broken
    for fn in (ml_jobs.ml_decision_tree, ml_jobs.ml_random_forest, ml_jobs.ml_naive_bayes):
        found = fn(spark, odd).collect()
        assert Counter(r.vec_id for r in found) == Counter(r.vec_id for r in e)
        assert Counter(r.vec_id for r in found if r.prediction is None) == broken


def test_a_rule_without_text_tags_nobody(spark):
    from tagweave.operators import web as W
    from tagweave.operators.rules import Rule
    rules = [Rule(tag, 35, tag, text, "literal", None, None, None, None, None) for tag, text in ((1, "/cart"), (2, None), (3, ""))]
    views = spark.createDataFrame([(7, "https://shop/CART/1"), (8, "https://shop/")], "user_id bigint, loc_url string")
    tag = W.pages_seen_tag(rules)
    assert [tuple(r) for r in W.earned(W.view_stats(views, [tag]), tag).collect()] == [(7, 1)]


def test_jobs_on_clusters_and_lines(spark, sf001):
    """Ranks follow the centres, score ranges match the members, and lines keep their order."""
    ranked = {r.cluster: r for r in ml_jobs.join_cluster_rank(spark, sf001).collect()}
    assert sorted(r.rank for r in ranked.values()) == [*range(1, len(ranked) + 1)]
    summary = ml_jobs.cluster_summary(spark, sf001).collect()
    tiers = Counter(r.tag_id for r in ml_jobs.tag_customer_value(spark, sf001).collect())
    assert {r.tag_id: r.members for r in summary} == tiers and all(r.min_score <= r.max_score for r in summary)
    for fn, parent in ((ml_jobs.tag_activity, 41), (ml_jobs.tag_promo_sensitivity, 42)):
        values = {r.id for r in Tables(spark, sf001).catalog().filter(F.col("pid") == parent).collect()}
        found = fn(spark, sf001).collect()
        assert found and {r.tag_id for r in found} <= values and len({r.user_id for r in found}) == len(found)
    records = io_jobs.scan_multi_source(spark, sf001)
    assert {r.pos for r in records.select("pos").distinct().collect()} == {1, 2}
    assert records.filter("try_parse_json(record) is null").count() == 0


def test_cluster_jobs_on_vectors(spark, sf001):
    ids = {r.vec_id for r in Tables(spark, sf001).read("embeddings").filter(M.is_complete("embedding")).collect()}
    flat = ml_jobs.ml_kmeans(spark, sf001).collect()
    assert {r.vec_id for r in flat} == ids and {r.cluster for r in flat} <= {*range(10)}
    curve = ml_jobs.ml_k_sweep(spark, sf001).collect()
    assert [r.k for r in curve] == [*range(2, 11)] and sum(r.chosen for r in curve) == 1
    divided = ml_jobs.ml_bisecting_kmeans(spark, sf001).collect()
    assert {r.vec_id for r in divided} == ids and {r.cluster for r in divided} <= {*range(divided[0].k)}


def test_classifiers_beat_the_majority_share_when_labels_carry_signal(spark):
    # Made-up separable data for the test: label c sits around the point (c, c, ...).
    rng = np.random.default_rng(7)
    pts = [(i, [float(i % 4 + rng.normal(0, 0.2)) for _ in range(6)], i % 4) for i in range(400)]
    df = M.array_features(spark.createDataFrame(pts, "vec_id long, v array<double>, label int"), "v")
    train, test = df.filter("vec_id % 5 != 0"), df.filter("vec_id % 5 = 0")
    majority = 0.25
    for est in (M.tree_classifier(5, 32), M.forest_classifier(20, 5)):
        pred = est.fit(train).transform(test)
        assert M.accuracy(pred) > majority + 0.5


def test_split_is_repeatable_and_near_seventy_percent(spark, sf001):
    a = {r.id: r.part for r in ml_jobs.ml_split(spark, sf001).collect()}
    b = {r.id: r.part for r in ml_jobs.ml_split(spark, sf001).collect()}
    assert a == b
    share = sum(p == "train" for p in a.values()) / len(a)
    assert abs(share - 0.7) < 0.03


def test_approximate_queries_stay_within_bounds(spark, sf001):
    spend = sorted(float(r.spend) for r in
                   Tables(spark, sf001).orders().filter("finish_time is not null")
                   .groupBy("member_id").agg(F.sum("order_amount").alias("spend")).collect())
    n = len(spend)
    for r in order_jobs.spend_quantiles_approx(spark, sf001).collect():
        rank = sum(s <= r.cut for s in spend)
        assert abs(rank - r.q * n) <= 0.01 * n + 1
    exact = {r.day: r.n for r in spark.createDataFrame(
        [], "day date, n long").collect()}
    logs = Tables(spark, sf001).logs().dropDuplicates(["id"])
    from tagweave.functions.times import parse_log_time
    m = F.trim(F.col("global_user_id"))
    exact = {r.day: r.n for r in logs.filter(m.isNotNull() & (m != ""))
             .select(F.to_date(parse_log_time(F.col("log_time"))).alias("day"), m.alias("u"))
             .filter("day is not null").groupBy("day").agg(F.count_distinct("u").alias("n")).collect()}
    got = {r.day: r.visitors for r in web_jobs.daily_reach_approx(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_shopping_gender_tree_learns_the_weak_label(spark, sf001):
    tags = ml_jobs.tag_shopping_gender(spark, sf001)
    votes = order_jobs.tag_share_vote(spark, sf001).filter("tag_id is not null")
    a = {r.user_id: r.tag_id for r in tags.collect()}
    b = {r.user_id: r.tag_id for r in votes.collect()}
    agree = sum(a.get(u) == t for u, t in b.items())
    assert agree >= 0.99 * len(b)


def test_upsert_rerun_changes_nothing(spark, sf001, scratch):
    from tagweave.sources.warehouse import upsert
    t = Tables(spark, sf001)
    once = upsert(t.members(), t.read("member_updates"), "id", "modified")
    once.write.parquet(f"{scratch}/once")
    first = spark.read.parquet(f"{scratch}/once")
    twice = upsert(first, t.read("member_updates"), "id", "modified")
    assert rows(twice, *first.columns) == rows(first, *first.columns)


def test_bulk_load_counts_short_lines(spark, odd):
    from tagweave.sources.delimited import parse_log_lines
    dump = Tables(spark, odd).read("log_dump")
    parsed, short = parse_log_lines(dump)
    lines = [r.line for r in dump.collect()]
    assert short.count() == sum(1 for l in lines if l is None or len(l.split("\t")) < 11)
    assert parsed.count() == parsed.select("id").distinct().count()


def test_fit_or_load_reuses_the_saved_model(spark, sf001, scratch):
    from pyspark.ml.clustering import KMeansModel
    feats = M.assemble(ml_jobs.rfm_scores_of(Tables(spark, sf001), ml_jobs.DEFAULT_AS_OF),
                       ml_jobs.VALUE_MODELS[ml_jobs.CUSTOMER_VALUE].columns)
    path = f"{scratch}/model"
    first = ml_jobs.fit_or_load(M.kmeans(3), feats, path, KMeansModel)
    second = ml_jobs.fit_or_load(M.kmeans(5), feats, path, KMeansModel)
    assert len(second.clusterCenters()) == len(first.clusterCenters())


def test_warehouse_rerun_replaces_the_current_copy(spark, scratch):
    from tagweave.sources.warehouse import read_current, write_version
    # Made-up rows for the test, with a line break and a U+0001 to strip.
    from tagweave.sources.warehouse import strip_control
    df = spark.createDataFrame([(1, "a\nb\u0001c"), (2, None)], "id long, s string")
    first = write_version(strip_control(df), f"{scratch}/members")
    second = write_version(strip_control(df.filter("id = 1")), f"{scratch}/members")
    assert first != second
    assert [tuple(r) for r in read_current(spark, f"{scratch}/members").collect()] == [(1, "abc")]
