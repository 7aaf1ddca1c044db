"""Purchase-based tag jobs and reports over orders and order lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from tagweave.operators import lines as L
from tagweave.operators import orders as O
from tagweave.operators import products as P
from tagweave.operators.rules import load_rules, match_bounds, validate_rules
from tagweave.plans.common import DEFAULT_AS_OF, materialize, open_tables, rules_of, tag_and_publish, work_tables
from tagweave.session import new_output_path

# Catalog tags of the purchase models.
PURCHASE_CYCLE, PAYMENT_METHOD, LATEST_PAYMENT = 20, 21, 22
AVERAGE_ORDER, LARGEST_ORDER, RETURN_RATE, DISCOUNT_DEPTH = 23, 24, 25, 26
SHOPPING_GENDER = 28
RECOMMENDED = 10


def tag_buy_cycle(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Days since the last bought order, in the catalog's recency bands."""
    t = open_tables(spark, data_dir)
    rules = rules_of(t, PURCHASE_CYCLE)
    validate_rules(rules, {PURCHASE_CYCLE: O.ORDER_MODEL_KINDS["purchase_cycle"]})
    tags = O.buy_cycle_tags(t.orders(), as_of, rules[PURCHASE_CYCLE])
    return tag_and_publish(t, tags, PURCHASE_CYCLE, as_of)


def buy_cycle_band_counts(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Members per purchase-recency band, by band name, empty bands included."""
    t = open_tables(spark, data_dir)
    rules = rules_of(t, PURCHASE_CYCLE)[PURCHASE_CYCLE]
    tags = O.buy_cycle_tags(t.orders(), as_of, rules)
    counts = tags.groupBy("tag_id").agg(F.count("*").alias("members"))
    bands = (t.catalog().filter((F.col("pid") == PURCHASE_CYCLE) & (F.col("level") == 5)
                                & (F.col("state") != -1))
             .select(F.col("id").alias("tag_id"), "name"))
    return (bands.join(counts, "tag_id", "left")
            .select("tag_id", "name",
                    F.coalesce(F.col("members"), F.lit(0)).cast("bigint").alias("members")))


def tag_payment_mode(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Most used payment code, matched to the catalog after the winner is chosen."""
    t = open_tables(spark, data_dir)
    rules = rules_of(t, PAYMENT_METHOD)[PAYMENT_METHOD]
    tags = O.payment_mode_tags(t.orders(), rules)
    return tag_and_publish(t, tags, PAYMENT_METHOD, as_of)


def tag_payment_latest(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Payment code of the most recently paid order."""
    t = open_tables(spark, data_dir)
    rules = rules_of(t, LATEST_PAYMENT)[LATEST_PAYMENT]
    tags = O.payment_latest_tags(t.orders(), rules)
    return tag_and_publish(t, tags, LATEST_PAYMENT, as_of)


def payment_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """First recognised payment method and the number of recognised orders."""
    t = open_tables(spark, data_dir)
    return O.payment_usage(t.orders(), rules_of(t, PAYMENT_METHOD)[PAYMENT_METHOD])


def tag_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average and largest order amount in the catalog's money bands."""
    t = open_tables(spark, data_dir)
    r = rules_of(t, AVERAGE_ORDER, LARGEST_ORDER)
    return O.order_value_tags(t.orders(), r[AVERAGE_ORDER], r[LARGEST_ORDER],
                              AVERAGE_ORDER, LARGEST_ORDER)


def tag_discount_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of list price paid, in the catalog's decimal bands."""
    t = open_tables(spark, data_dir)
    return O.discount_depth(t.orders(), rules_of(t, DISCOUNT_DEPTH)[DISCOUNT_DEPTH])


def tag_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of bought lines returned or exchanged: high, medium or low."""
    t = open_tables(spark, data_dir)
    return L.return_rate_tags(t.lines(), t.orders(), rules_of(t, RETURN_RATE)[RETURN_RATE])


def tag_return_rate_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of bought lines returned or exchanged, in the bands of the next catalog edition."""
    t = open_tables(spark, data_dir)
    rules = load_rules(t.read("tag_catalog_next"), [RETURN_RATE])[RETURN_RATE]
    tagged = L.return_shares(t.lines(), t.orders()).withColumn("tag_id", match_bounds(F.col("share"), rules))
    return tagged.filter(F.col("tag_id").isNotNull()).select("user_id", "tag_id", "share")


def tag_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Favourite brand: the brand on most of a member's order lines."""
    t = open_tables(spark, data_dir)
    return L.favourite(t.lines(), t.orders(), "brand_id")


def tag_favourite_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Favourite category: the one on most of a member's order lines."""
    t = open_tables(spark, data_dir)
    return L.favourite(t.lines(), t.orders(), "cate_id")


def tag_favourite_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Favourite product: the one on most of a member's order lines."""
    t = open_tables(spark, data_dir)
    return L.favourite(t.lines(), t.orders(), "product_id")


def tag_share_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shopping-gender vote from the weak colour and type label of lines."""
    t = open_tables(spark, data_dir)
    return L.share_vote_tags(t.lines(), t.orders(), rules_of(t, SHOPPING_GENDER)[SHOPPING_GENDER])


def join_lines_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with their buyer; lines of unknown orders dropped."""
    t = open_tables(spark, data_dir)
    return L.join_lines_orders(t.lines(), t.orders())


def rfm_metrics(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Purchase recency, frequency and money per member."""
    t = open_tables(spark, data_dir)
    return O.rfm_metrics(t.orders(), as_of)


def psm_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotion sensitivity per member."""
    t = open_tables(spark, data_dir)
    return O.psm_score(t.orders())


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 biggest spenders on finished orders."""
    t = open_tables(spark, data_dir)
    return O.top_spenders(t.orders(), 20)


def spend_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quintile cut points of member spend."""
    t = open_tables(spark, data_dir)
    return O.spend_quantiles(t.orders())


def count_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished orders paid with the exact code 'alipay', counted without returning them."""
    t = open_tables(spark, data_dir)
    hits = t.orders().filter(F.col("finish_time").isNotNull() & (F.col("payment_code") == "alipay"))
    # A plain filter reaches the Parquet scan as pushed predicates (row groups
    # whose statistics exclude 'alipay' are skipped); the count is map-side.
    return hits.agg(F.count(F.lit(1)).alias("n"))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten products per member that others bought together with what the member has."""
    t = open_tables(spark, data_dir)
    path = new_output_path(spark, "recommendations", "products")
    with work_tables(spark):
        bought = materialize(P.purchases(t.lines(), t.orders()), "purchases")
        close = materialize(P.companions(bought, RECOMMENDED), "companions")
        P.recommendations(bought, close, RECOMMENDED).write.parquet(path)
    return spark.read.parquet(path)
