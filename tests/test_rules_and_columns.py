"""Hand-built cases for rule parsing, matching, masking, conditions and composites."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tagweave.functions.masking import mask_identifier, mask_name
from tagweave.functions.rules import with_rule_bounds
from tagweave.functions.times import parse_log_time
from tagweave.operators.filters import ConditionError, filter_conditions, parse_conditions
from tagweave.operators.profile import merge_profile
from tagweave.operators.rules import Rule, match_bounds, match_text


def test_rule_forms(spark):
    texts = ["1", "0-7", "0.8~0.9", "1222-0119", "<150", ">=180", "7day", "60second-299second",
             "<60second", "<0-0.1", "high", "/cart", " 8-14 "]
    df = spark.createDataFrame([(t,) for t in texts], "rule string")
    got = {r["rule"]: r["b"] for r in with_rule_bounds(df).collect()}
    assert got["1"]["kind"] == "literal" and got["1"]["lo"] is None
    assert (got["0-7"]["kind"], got["0-7"]["lo"], got["0-7"]["hi"]) == ("range", 0.0, 7.0)
    assert (got["0.8~0.9"]["lo"], got["0.8~0.9"]["hi"]) == (0.8, 0.9)
    assert got["1222-0119"]["kind"] == "wrap"
    assert (got["<150"]["kind"], got["<150"]["hi"], got["<150"]["hi_closed"]) == ("open", 150.0, False)
    assert (got[">=180"]["lo"], got[">=180"]["lo_closed"], got[">=180"]["hi"]) == (180.0, True, None)
    assert (got["7day"]["kind"], got["7day"]["lo"], got["7day"]["hi"], got["7day"]["unit"]) == \
        ("range", 0.0, 7.0, "day")
    assert got["60second-299second"]["unit"] == "second"
    assert got["<60second"]["unit"] == "second"
    assert got["<0-0.1"]["kind"] == "invalid"
    assert got["high"]["kind"] == "literal" and got["/cart"]["kind"] == "literal"
    assert got[" 8-14 "]["kind"] == "range"


def _rule(tag, ord_, text, kind, lo=None, hi=None, loc=None, hic=None):
    return Rule(tag, 20, ord_, text, kind, lo, hi, loc, hic, None)


def test_band_edges_first_match_and_nulls(spark):
    rules = [_rule(151, 1, "0-7", "range", 0, 7, True, True),
             _rule(152, 2, "8-14", "range", 8, 14, True, True),
             _rule(155, 5, "61-90", "range", 61, 90, True, True)]
    df = spark.createDataFrame([(0,), (7,), (8,), (90,), (91,), (None,), (60,)], "d int")
    got = dict(df.select("d", match_bounds(F.col("d"), rules).alias("t")).collect())
    assert got == {0: 151, 7: 151, 8: 152, 90: 155, 91: None, None: None, 60: None}


def test_literal_rules_ignore_null_text(spark):
    rules = [_rule(120, 1, "china", "literal"), _rule(123, 4, None, "literal")]
    df = spark.createDataFrame([("china",), ("",), (" china",), (None,)], "n string")
    got = dict(df.select("n", match_text(F.col("n"), rules).alias("t")).collect())
    assert got == {"china": 120, "": None, " china": None, None: None}


def test_masking(spark):
    df = spark.createDataFrame([("abcdefghij",), ("abcdef",), (None,), ("王小明",)], "v string")
    got = [tuple(r) for r in df.select(mask_identifier(F.col("v")), mask_name(F.col("v"))).collect()]
    assert got == [("abc****hij", "a**"), ("abcdef", "a**"), ("", ""), ("王小明", "王**")]


def test_log_time_forms(spark):
    df = spark.createDataFrame([("2019-08-06 14:14:56",), ("2019-08-06T14:14:56",), ("1565195159",),
                                ("2019-02-30 10:00:00",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_log_time(F.col("s")).cast("string")).collect()]
    assert got == ["2019-08-06 14:14:56", "2019-08-06 14:14:56", "2019-08-07 16:25:59",
                   None, None, None]


def test_conditions(spark):
    assert [t.op for t in parse_conditions("gender[eq]2,utime[GT]20190101")] == ["eq", "gt"]
    with pytest.raises(ConditionError):
        parse_conditions("gender[[eq]1")
    df = spark.createDataFrame([(1, 2), (2, None), (3, 1)], "id long, gender int")
    assert [r.id for r in filter_conditions(df, "gender[EQ]2").collect()] == [1]
    assert sorted(r.id for r in filter_conditions(df, "gender[ne]2").collect()) == [3]
    with pytest.raises(ConditionError):
        filter_conditions(df, "height[ge]1")


def test_merge_replaces_parent_values_and_is_idempotent(spark):
    catalog = spark.createDataFrame(
        [(10, "gender", None, 4, 3, 1, 1), (50, "m", "1", 5, 10, 1, 1), (51, "f", "2", 5, 10, 2, 1),
         (150, "x", "1", 5, 19, 4, 1)],
        "id long, name string, rule string, level int, pid long, ord int, state int")
    profiles = spark.createDataFrame([("u_1", "1", "150,51,51, 999,"), ("u_2", " 2 ", "")],
                                     "row_key string, user_id string, tag_ids string")
    fresh = spark.createDataFrame([(1, 50), (3, 51)], "user_id long, tag_id long")
    once = {r.user_id: r.tag_ids for r in merge_profile(profiles, fresh, catalog, [10]).collect()}
    assert once == {1: [50, 150, 999], 3: [51]}
    again_in = spark.createDataFrame([(f"u_{u}", str(u), ",".join(map(str, t))) for u, t in once.items()],
                                     "row_key string, user_id string, tag_ids string")
    twice = {r.user_id: r.tag_ids for r in merge_profile(again_in, fresh, catalog, [10]).collect()}
    assert twice == once
