"""Order lines with their buyer, and the line-based tags.

Lines reach their buyer through the order number.  Orders are as many as
lines, so this is a shuffle (sort-merge) join on the order number; AQE
switches it to a broadcast join only when the runtime order side is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tagweave.operators.rules import Rule, rule_id

# Weak shopping-gender label: a line is labelled 1 when its colour or its
# product type is one usually bought for women.
FEMALE_COLOURS = ("pink", "purple", "rose", "champagne")
FEMALE_TYPES = ("hair_dryer", "beauty_device", "juicer")

# Fixed dictionary codes of line colours and product types; unknown gets 0.
COLOUR_CODES = {"black": 1, "white": 2, "silver": 3, "gray": 4, "gold": 5, "blue": 6,
                "red": 7, "pink": 8, "purple": 9, "rose": 10, "champagne": 11, "green": 12}
TYPE_CODES = {"television": 1, "fridge": 2, "washer": 3, "air_conditioner": 4,
              "water_heater": 5, "kettle": 6, "hair_dryer": 7, "beauty_device": 8,
              "juicer": 9, "oven": 10, "smart_lock": 11}

VOTE_SHARE = 0.6


def lines_with_buyer(lines: DataFrame, orders: DataFrame, *line_cols: str) -> DataFrame:
    """Lines joined to their order on ``c_order_sn = order_sn``; orphans dropped."""
    o = orders.select(F.col("order_sn").alias("c_order_sn"), "member_id")
    return lines.select("c_order_sn", *line_cols).join(o, "c_order_sn", "inner")


def join_lines_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    return lines_with_buyer(lines, orders, "id", "product_id", "og_color", "product_type").select(
        F.col("id").alias("line_id"), "member_id", "product_id", "og_color", "product_type")


def normalised(c: Column) -> Column:
    return F.lower(F.trim(c))


def weak_label(colour: Column, ptype: Column) -> Column:
    """1 for typically female colours or product types, else 0 (NULL included)."""
    hit = (normalised(colour).isin(*FEMALE_COLOURS) | normalised(ptype).isin(*FEMALE_TYPES))
    return F.when(hit, F.lit(1)).otherwise(F.lit(0))


def share_vote(labelled: DataFrame, label_col: str, rules: Sequence[Rule],
               share: float = VOTE_SHARE, weight: str | None = None) -> DataFrame:
    """``(user_id, share1, tag_id)``: vote of a member's lines by class share.

    A row may stand for several lines, as many as its ``weight``.

    ``share1`` is the member's share of class-1 lines; at least ``share``
    takes rule '2' (female), ``1 - share1`` at least ``share`` takes rule '1'.
    """
    weight = F.col(weight) if weight else F.lit(1)
    female = rule_id(rules, "2")
    male = rule_id(rules, "1")
    s = labelled.groupBy(F.col("member_id").alias("user_id")).agg(
        (F.sum(F.col(label_col) * weight) / F.sum(weight)).alias("share1"))
    return s.select("user_id", "share1",
                    F.when(F.col("share1") >= share, F.lit(female))
                    .when(F.lit(1.0) - F.col("share1") >= share, F.lit(male))
                    .cast("bigint").alias("tag_id"))


def share_vote_tags(lines: DataFrame, orders: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    labelled = lines_with_buyer(lines, orders, "og_color", "product_type").withColumn(
        "label", weak_label(F.col("og_color"), F.col("product_type")))
    return share_vote(labelled, "label", rules)


def return_shares(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """``(user_id, share)``: returned or exchanged lines among those with a known state."""
    joined = lines_with_buyer(lines, orders, "after_sale_status")
    return (joined.filter(F.col("after_sale_status").isNotNull())
            .groupBy(F.col("member_id").alias("user_id"))
            .agg((F.count_if(F.col("after_sale_status").isin(1, 2)) / F.count("*")).alias("share")))


def return_rate_tags(lines: DataFrame, orders: DataFrame, rules: Sequence[Rule],
                     high: float = 0.2, medium: float = 0.05) -> DataFrame:
    """Share of returned or exchanged lines, tagged high / medium / low by thresholds."""
    s = return_shares(lines, orders)
    tag = (F.when(F.col("share") >= high, F.lit(rule_id(rules, "high")))
           .when(F.col("share") >= medium, F.lit(rule_id(rules, "medium")))
           .otherwise(F.lit(rule_id(rules, "low"))))
    return (s.select("user_id", tag.cast("bigint").alias("tag_id"), "share")
            .filter(F.col("tag_id").isNotNull()))


def favourite(lines: DataFrame, orders: DataFrame, column: str) -> DataFrame:
    """Most frequent value of ``column`` over a member's lines (ties: smallest)."""
    counts = (lines_with_buyer(lines, orders, column)
              .groupBy("member_id", column).agg(F.count("*").alias("n")))
    best = counts.groupBy(F.col("member_id").alias("user_id")).agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col(column).alias("v"))).alias("b"))
    return best.select("user_id", F.col("b.v").alias(column), (-F.col("b.neg_n")).alias("lines"))


def dictionary_code(c: Column, codes: dict[str, int]) -> Column:
    """Exact-text dictionary lookup; unknown and NULL give 0."""
    m = F.create_map(*[x for k, v in codes.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, c), F.lit(0))
