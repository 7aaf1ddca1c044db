"""Products that members looked at and bought, who buys them, and what is bought with them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tagweave.operators.lines import lines_with_buyer
from tagweave.operators.orders import UNPAID_STATUS
from tagweave.operators.profile import profile_pairs, profile_users
from tagweave.sources.logs import with_types


def product_of(url: Column) -> Column:
    """The number of ``/product/<number>.html``, in any case; the first ``/product/`` of a URL counts."""
    rest = F.try_element_at(F.split(F.lower(url), "/product/", 2), F.lit(2))
    return F.regexp_extract(rest, r"^([0-9]+)\.html", 1).try_cast("bigint")


def product_views(logs: DataFrame) -> DataFrame:
    """``(user_id, product_id, views)``; re-sent rows count once, and the time does not matter."""
    seen = with_types(logs, ("id", "global_user_id", "loc_url")).select(
        "id", "user_id", product_of(F.col("loc_url")).alias("product_id")).dropna()
    return seen.dropDuplicates(["id"]).groupBy("user_id", "product_id").agg(F.count("*").alias("views"))


def purchases(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """``(c_order_sn, product_id, member_id)``: each product of an order once, unpaid orders left out."""
    once = lines.select("c_order_sn", "product_id").distinct()
    return lines_with_buyer(once, orders.filter(F.col("order_status") != UNPAID_STATUS), "product_id")


def product_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """``(user_id, product_id, orders)``: orders with the product, unpaid ones left out."""
    bought = purchases(lines, orders)
    return bought.groupBy(F.col("member_id").alias("user_id"), "product_id").agg(F.count_distinct("c_order_sn").alias("orders"))


def product_interest(logs: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Views and orders of every product that a member viewed or bought.

    Both sides are counted by member and product before they meet.
    """
    found = product_views(logs).join(product_orders(lines, orders), ["user_id", "product_id"], "full")
    return found.select("user_id", "product_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("views", "orders")])


def item_profiles(user_tags: DataFrame, bought: DataFrame) -> DataFrame:
    """``(product_id, tag_id, holders, buyers, lift)``: tags of each product's buyers against those of all users.

    Only buyers with a profile count, each once per product.  A lift above 1 means that
    holders of the tag buy the product more often than others do.
    """
    users, pairs = profile_users(user_tags), profile_pairs(user_tags)
    buyers = (bought.select("product_id", F.col("member_id").alias("user_id")).dropna().distinct()
              .join(users, "user_id", "left_semi"))
    held = buyers.join(pairs, "user_id").groupBy("product_id", "tag_id").agg(F.count("*").alias("holders"))
    sizes = buyers.groupBy("product_id").agg(F.count("*").alias("buyers"))
    usual = pairs.groupBy("tag_id").agg((F.count("*") / F.lit(users.count())).alias("usual"))
    return held.join(sizes, "product_id").join(usual, "tag_id").select(
        "product_id", "tag_id", "holders", "buyers", (F.col("holders") / F.col("buyers") / F.col("usual")).alias("lift"))


def companions(bought: DataFrame, most: int) -> DataFrame:
    """``(product_id, companion, times)``: the products most often in the same orders, ties to the smaller id.

    Each pair of an order is made once and counted before it is shuffled; what follows has at
    most one row per pair of products, in both directions.
    """
    baskets = bought.select("c_order_sn", "product_id").dropna().distinct()
    other = baskets.withColumnRenamed("product_id", "companion")
    times = baskets.join(other, "c_order_sn").filter("product_id < companion").groupBy(
        "product_id", "companion").agg(F.count("*").alias("times"))
    both = times.unionByName(times.select(F.col("companion").alias("product_id"), F.col("product_id").alias("companion"), "times"))
    order = Window.partitionBy("product_id").orderBy(F.desc("times"), "companion")
    return both.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= most).drop("place")


def recommendations(bought: DataFrame, close: DataFrame, most: int) -> DataFrame:
    """``(user_id, rank, product_id, score)``: companions of a member's products that the member has not bought.

    The score adds up how often the candidate was bought with each of the member's products.
    """
    owned = bought.select(F.col("member_id").alias("user_id"), "product_id").dropna().distinct()
    found = owned.join(close, "product_id").select("user_id", F.col("companion").alias("product_id"), "times")
    # Owned products join the same aggregation, where they rule themselves out.
    scored = found.unionByName(owned.withColumn("times", F.lit(None).cast("bigint"))).groupBy("user_id", "product_id").agg(
        F.sum("times").alias("score"), F.bool_or(F.col("times").isNull()).alias("owned")).filter("not owned")
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most).select(
        "user_id", "rank", "product_id", "score")
