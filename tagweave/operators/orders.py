"""Purchase statistics per member and the tags built on them.

``order_profile`` computes every per-member order statistic the rule tags
need in one scan of the orders: a first aggregation by (member, payment
code) that Spark combines map-side, then a small one by member.  A member
who places a large share of all orders only adds rows per payment code.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tagweave.functions.times import epoch_to_date
from tagweave.operators.rules import Rule, match_bounds, match_text

UNPAID_STATUS = 200


def finished(orders: DataFrame) -> Column:
    """Orders that count as bought: finished and not left unpaid."""
    return F.col("finish_time").isNotNull() & (F.col("order_status") != UNPAID_STATUS)


def days_since(as_of: dt.date, day: Column) -> Column:
    return F.datediff(F.lit(as_of), day)


def order_profile(orders: DataFrame) -> DataFrame:
    """Per member: last finish, order counts and sums, payment mode, latest payment."""
    by_code = (orders.groupBy("member_id", "payment_code").agg(
        F.count("*").alias("n"),
        F.max(F.when(finished(orders), F.col("finish_time"))).alias("last_finish"),
        F.sum("order_amount").alias("amount"),
        F.max("order_amount").alias("amount_max"),
        F.sum("product_amount").alias("product"),
        F.max(F.when(F.col("pay_time").isNotNull(),
                     F.struct("pay_time", "id"))).alias("latest")))
    code = F.col("payment_code")
    return by_code.groupBy(F.col("member_id").alias("user_id")).agg(
        F.sum("n").alias("orders"),
        F.max("last_finish").alias("last_finish"),
        F.sum("amount").alias("amount"),
        F.max("amount_max").alias("amount_max"),
        F.sum("product").alias("product"),
        F.min(F.when(code.isNotNull(), F.struct((-F.col("n")).alias("neg_n"),
                                                code.alias("code")))).alias("mode"),
        F.max(F.when(F.col("latest").isNotNull(),
                     F.struct(F.col("latest.pay_time").alias("pay_time"),
                              F.col("latest.id").alias("id"),
                              code.alias("code")))).alias("latest"))


def recent_purchases(orders: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """``(user_id, purchases)``: orders paid in the ``days`` before the first second of ``as_of``."""
    end = (as_of - dt.date(1970, 1, 1)).days * 86400
    paid = orders.filter((F.col("pay_time") >= end - days * 86400) & (F.col("pay_time") < end))
    return paid.groupBy(F.col("member_id").alias("user_id")).agg(F.count("*").alias("purchases"))


def buy_cycle_days(profile: DataFrame, as_of: dt.date) -> Column:
    return days_since(as_of, epoch_to_date(profile["last_finish"]))


def paid_share(amount: Column, product: Column) -> Column:
    return F.when(product != 0, amount.cast("double") / product.cast("double"))


def order_tag_columns(as_of: dt.date, rules: dict[int, list[Rule]],
                      models: dict[int, str]) -> list[Column]:
    """Tag columns over ``order_profile`` rows for the order models requested."""
    exprs = {
        "purchase_cycle": lambda r: match_bounds(
            days_since(as_of, epoch_to_date(F.col("last_finish"))), r),
        "payment_method": lambda r: match_text(F.col("mode.code"), r),
        "latest_payment": lambda r: match_text(F.col("latest.code"), r),
        "average_order_value": lambda r: match_bounds(
            F.floor(F.col("amount") / F.col("orders")), r),
        "largest_order": lambda r: match_bounds(F.floor(F.col("amount_max")), r),
        "discount_depth": lambda r: match_bounds(
            paid_share(F.col("amount"), F.col("product")), r),
    }
    return [F.struct(F.lit(parent).cast("bigint").alias("parent_id"),
                     exprs[name](rules[parent]).alias("tag_id"))
            for parent, name in sorted(models.items())]


ORDER_MODELS = ("purchase_cycle", "payment_method", "latest_payment",
                "average_order_value", "largest_order", "discount_depth")
ORDER_MODEL_KINDS = {
    "purchase_cycle": {"range", "open"},
    "payment_method": {"literal"},
    "latest_payment": {"literal"},
    "average_order_value": {"range", "open"},
    "largest_order": {"range", "open"},
    "discount_depth": {"range", "open"},
}
ORDER_COLUMNS = ("id", "member_id", "order_status", "finish_time", "pay_time",
                 "payment_code", "order_amount", "product_amount")


def order_tags(orders: DataFrame, as_of: dt.date, rules: dict[int, list[Rule]],
               models: dict[int, str]) -> DataFrame:
    """``(user_id, parent_id, tag_id)`` of several order tags from one scan."""
    prof = order_profile(orders.select(*ORDER_COLUMNS))
    return (prof.select("user_id", F.inline(F.array(*order_tag_columns(as_of, rules, models))))
            .filter(F.col("tag_id").isNotNull()))


def last_finish_days(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """``(user_id, days)``: days from the last bought order's UTC date to ``as_of``."""
    return (orders.filter(finished(orders))
            .groupBy(F.col("member_id").alias("user_id"))
            .agg(F.max("finish_time").alias("last_finish"))
            .select("user_id", days_since(as_of, epoch_to_date(F.col("last_finish"))).alias("days")))


def buy_cycle_tags(orders: DataFrame, as_of: dt.date, rules: Sequence[Rule]) -> DataFrame:
    return (last_finish_days(orders, as_of)
            .select("user_id", match_bounds(F.col("days"), rules).alias("tag_id"))
            .filter(F.col("tag_id").isNotNull()))


def payment_mode_tags(orders: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Most used payment code per member (ties: smallest code), then matched."""
    counts = (orders.filter(F.col("payment_code").isNotNull())
              .groupBy("member_id", "payment_code").agg(F.count("*").alias("n")))
    winners = counts.groupBy(F.col("member_id").alias("user_id")).agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("payment_code").alias("code")))
        .alias("mode"))
    return (winners.select("user_id", match_text(F.col("mode.code"), rules).alias("tag_id"))
            .filter(F.col("tag_id").isNotNull()))


def payment_latest_tags(orders: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Payment code of each member's latest paid order (ties: greatest id)."""
    latest = (orders.filter(F.col("pay_time").isNotNull())
              .groupBy(F.col("member_id").alias("user_id"))
              .agg(F.max(F.struct("pay_time", "id", "payment_code")).alias("latest")))
    return (latest.select("user_id", match_text(F.col("latest.payment_code"), rules)
                          .alias("tag_id"))
            .filter(F.col("tag_id").isNotNull()))


def payment_usage(orders: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """First recognised payment method (lowest order id) and recognised-order count."""
    recognised = orders.select("id", "member_id",
                               match_text(F.col("payment_code"), rules).alias("tag_id"))
    return (recognised.filter(F.col("tag_id").isNotNull())
            .groupBy(F.col("member_id").alias("user_id"))
            .agg(F.min_by("tag_id", "id").alias("tag_id"), F.count("*").alias("cnt")))


def order_value_tags(orders: DataFrame, avg_rules: Sequence[Rule], max_rules: Sequence[Rule],
                     avg_parent: int, max_parent: int) -> DataFrame:
    stats = orders.groupBy(F.col("member_id").alias("user_id")).agg(
        F.avg("order_amount").alias("avg"), F.max("order_amount").alias("max"))
    pairs = F.array(
        F.struct(F.lit(avg_parent).cast("bigint").alias("parent_id"),
                 match_bounds(F.floor(F.col("avg")), avg_rules).alias("tag_id")),
        F.struct(F.lit(max_parent).cast("bigint").alias("parent_id"),
                 match_bounds(F.floor(F.col("max")), max_rules).alias("tag_id")))
    return stats.select("user_id", F.inline(pairs)).filter(F.col("tag_id").isNotNull())


def discount_depth(orders: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``(user_id, paid_share, tag_id)``: share of list price paid, in decimal bands."""
    sums = orders.groupBy(F.col("member_id").alias("user_id")).agg(
        F.sum("order_amount").alias("amount"), F.sum("product_amount").alias("product"))
    return (sums.filter(F.col("product") != 0)
            .select("user_id", paid_share(F.col("amount"), F.col("product")).alias("paid_share"))
            .withColumn("tag_id", match_bounds(F.col("paid_share"), rules)))


def rfm_metrics(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """``(user_id, r, f, m)`` over bought orders: recency days, orders, exact spend."""
    return (orders.filter(finished(orders))
            .groupBy(F.col("member_id").alias("user_id"))
            .agg(F.max("finish_time").alias("last_finish"),
                 F.count_distinct("order_sn").alias("f"),
                 F.sum("order_amount").cast("decimal(18,2)").alias("m"))
            .select("user_id",
                    days_since(as_of, epoch_to_date(F.col("last_finish"))).cast("int").alias("r"),
                    "f", "m"))


def psm_score(orders: DataFrame) -> DataFrame:
    """Promotion sensitivity per member from coupon discounts.

    Over orders with a known discount: dor = discounted / all, odr = mean
    discount of discounted orders over mean receivable, dara = discount /
    receivable, psm = their sum.  Never-discounted members score 0.
    """
    d = F.col("coupon_code_value")
    base = orders.filter(d.isNotNull()).select(
        "member_id", d.alias("disc"), (F.col("order_amount") + d).alias("recv"))
    s = base.groupBy(F.col("member_id").alias("user_id")).agg(
        F.count("*").alias("n"), F.count_if(F.col("disc") > 0).alias("k"),
        F.sum("disc").cast("double").alias("D"), F.sum("recv").cast("double").alias("R"))
    dor = F.col("k") / F.col("n")
    odr = F.when(F.col("k") == 0, F.lit(0.0)).otherwise(
        F.try_divide(F.col("D") / F.col("k"), F.col("R") / F.col("n")))
    dara = F.when(F.col("k") == 0, F.lit(0.0)).otherwise(F.try_divide(F.col("D"), F.col("R")))
    return (s.select("user_id", dor.cast("double").alias("dor"), odr.alias("odr"),
                     dara.alias("dara"))
            .withColumn("psm", F.col("dor") + F.col("odr") + F.col("dara")))


def member_spend(orders: DataFrame) -> DataFrame:
    """``(user_id, spend)``: sum of order amounts over finished orders."""
    return (orders.filter(F.col("finish_time").isNotNull())
            .groupBy(F.col("member_id").alias("user_id"))
            .agg(F.sum("order_amount").cast("decimal(18,2)").alias("spend")))


def top_spenders(orders: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` biggest spenders, ties broken by member id.

    ``orderBy(...).limit(n)`` plans as a TakeOrderedAndProject: each task
    keeps its local top ``n`` and only those reach the final merge.
    """
    top = member_spend(orders).orderBy(F.col("spend").desc(), F.col("user_id").asc()).limit(n)
    w = Window.orderBy(F.col("spend").desc(), F.col("user_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_id", "spend")


def spend_quantiles(orders: DataFrame, probabilities=(0.2, 0.4, 0.6, 0.8),
                    accuracy: int = 10000) -> DataFrame:
    """Approximate spend cut points (Greenwald-Khanna sketch, relative error 1/accuracy)."""
    spend = member_spend(orders)
    cuts = spend.agg(F.percentile_approx(F.col("spend").cast("double"),
                                         list(probabilities), accuracy).alias("c"))
    qs = F.array(*[F.lit(float(p)) for p in probabilities])
    return cuts.select(F.inline(F.arrays_zip(qs.alias("q"), F.col("c").alias("cut"))))
