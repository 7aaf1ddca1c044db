"""Profile and audience jobs over the list profile.

They read the profiles stored in ``user_tags``; with ``published=True`` also the tags that
jobs have published since.  Audiences are answered from a search index, which the first
question after a change of the profiles builds and stores.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession, functions as F

from tagweave.operators import audience as A
from tagweave.operators import profile as P
from tagweave.operators import products
from tagweave.operators import search_index as I
from tagweave.operators.catalog import catalog_leaves
from tagweave.operators.member_tags import MEMBER_ATTRIBUTES, single_attribute_tag
from tagweave.operators.orders import buy_cycle_tags
from tagweave.plans.common import DEFAULT_AS_OF, materialize, open_tables, rules_of, work_tables
from tagweave.plans.profile_store import current_profile, kept_folder, newest_runs, store_folder
from tagweave.session import new_output_path
from tagweave.sources.tables import Tables
from tagweave.sources.warehouse import current_version, files_stamp, write_version

# Audience parameters of the standard reports: payment-method tag and the
# 'mainland' nationality value; and the female + married audience.
AUDIENCE_NODES = (21, 120)
ALL_OF_TAGS = (101, 115)
GENDER, PURCHASE_CYCLE = 10, 20
EXPORT_ROWS_PER_FILE = 65_535


def profiles(t: Tables, published: bool) -> DataFrame:
    return current_profile(t) if published else t.profiles()


def search_index(t: Tables, published: bool = False) -> DataFrame:
    """The stored audience index ``(tag_type, tag_id, range, users)`` of the present profiles.

    Rows are in the order of their tags, so a reader that names tags skips all others.
    """
    state = files_stamp(t.spark, *map(t.path, ("user_tags", "merge_tags", "merge_members")))
    if published:
        runs = sorted(newest_runs(t).items())
        state = hashlib.sha1(f"{state} {runs} {current_version(t.spark, kept_folder(t))}".encode()).hexdigest()[:10]
    folders = [f"{store_folder(t)}/index-{state}/{kind}" for kind in ("basic", "composite")]
    paths = [current_version(t.spark, folder) for folder in folders]
    if not all(paths):
        def store(index: DataFrame, folder: str) -> str:
            return write_version(index.repartitionByRange("tag_type", "tag_id", "range").sortWithinPartitions(
                "tag_type", "tag_id", "range"), folder)
        paths[0] = store(I.basic_index(profiles(t, published)), folders[0])
        basic = t.spark.read.parquet(paths[0])
        paths[1] = store(I.composite_index(basic, t.read("merge_tags"), t.read("merge_members")), folders[1])
    return t.spark.read.parquet(*paths)


def profile_index(spark: SparkSession, data_dir: str, published: bool = False) -> DataFrame:
    """Tag-to-user pairs of the stored audience index."""
    index = search_index(open_tables(spark, data_dir), published)
    return I.listed_users(index.filter(F.col("tag_type") == P.BASIC_TAG), "tag_type", "tag_id")


def profile_json(spark: SparkSession, data_dir: str, published: bool = False) -> DataFrame:
    """List profiles as JSON records."""
    return P.profile_json(profiles(open_tables(spark, data_dir), published))


def profile_merge(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Merge fresh gender and purchase-cycle tags into the list profile snapshot."""
    t = open_tables(spark, data_dir)
    rules = rules_of(t, GENDER, PURCHASE_CYCLE)
    fresh = (single_attribute_tag(t.members(), MEMBER_ATTRIBUTES["gender"], rules[GENDER])
             .unionByName(buy_cycle_tags(t.orders(), as_of, rules[PURCHASE_CYCLE])))
    merged = P.merge_profile(t.profiles(), fresh, t.catalog(), [GENDER, PURCHASE_CYCLE])
    path = new_output_path(spark, "profiles", "merged")
    merged.write.parquet(path)
    return spark.read.parquet(path)


def wide_columns(t) -> list[int]:
    """Level-4 tags that have value rows: the wide profile's columns."""
    cat = t.catalog()
    parents = (cat.filter(F.col("level") == 5).select(F.col("pid").alias("id")).distinct()
               .join(cat.filter(F.col("level") == 4).select("id"), "id")
               .orderBy("id").collect())
    return [r["id"] for r in parents]


def user_portrait(spark: SparkSession, data_dir: str, published: bool = False) -> DataFrame:
    """Each user's tag values grouped under their level-4 tag, with names."""
    t = open_tables(spark, data_dir)
    return P.user_portrait(profiles(t, published), t.catalog())


def coverage_counts(spark: SparkSession, data_dir: str, published: bool = False) -> DataFrame:
    """Holders per tag value and their share of profiled users."""
    t = open_tables(spark, data_dir)
    return A.coverage_counts(profiles(t, published), t.catalog())


def standard_audience(t: Tables, published: bool) -> DataFrame:
    leaves = catalog_leaves(t.catalog(), AUDIENCE_NODES).select("leaf_id").distinct().collect()  # part of the catalog
    return I.holders_of_any(search_index(t, published), [r.leaf_id for r in leaves])


def audience_any(spark: SparkSession, data_dir: str, published: bool = False) -> DataFrame:
    """Users holding any value under the payment-method tag or 'mainland'."""
    return standard_audience(open_tables(spark, data_dir), published)


def audience_all(spark: SparkSession, data_dir: str, published: bool = False) -> DataFrame:
    """Users holding both 'female' and 'married'."""
    wanted = {1: [(P.BASIC_TAG, tag) for tag in ALL_OF_TAGS]}
    return I.answer_requests(search_index(open_tables(spark, data_dir), published), wanted).select("user_id")


def audience_composite(spark: SparkSession, data_dir: str, published: bool = False) -> DataFrame:
    """Users satisfying each active composite tag."""
    index = search_index(open_tables(spark, data_dir), published)
    found = I.listed_users(index.filter(F.col("tag_type") == P.COMPOSITE_TAG), "tag_id")
    return found.select("user_id", F.col("tag_id").alias("composite_id"))


def audience_search(spark: SparkSession, data_dir: str, published: bool = False) -> DataFrame:
    """Audiences of the saved requests, which mix basic and composite tags."""
    basic, composite = P.BASIC_TAG, P.COMPOSITE_TAG
    saved = {1: [(basic, 115), (basic, 156)], 2: [(composite, 504)], 3: [(basic, 191), (composite, 502)],
             4: [(basic, 106), (composite, 505)], 5: [(composite, 506)], 6: []}
    return I.answer_requests(search_index(open_tables(spark, data_dir), published), saved)


def audience_page(spark: SparkSession, data_dir: str, published: bool = False) -> DataFrame:
    """Page 3 (15 per page) of the standard audience in user order."""
    t = open_tables(spark, data_dir)
    return A.audience_page(standard_audience(t, published), 3, 15)


def audience_sample(spark: SparkSession, data_dir: str, published: bool = False) -> DataFrame:
    """First five holders of each tag value, masked."""
    t = open_tables(spark, data_dir)
    return A.audience_sample(profiles(t, published), t.catalog(), t.members(), 5)


def audience_export(spark: SparkSession, data_dir: str, published: bool = False) -> DataFrame:
    """Export the standard audience's contacts as CSV parts of at most 65,535 rows."""
    t = open_tables(spark, data_dir)
    users = standard_audience(t, published)
    out = (users.join(t.members().select(F.col("id").alias("user_id"),
                                         F.col("username").alias("name"), "mobile", "email"),
                      "user_id")
           .select("user_id", "name", "mobile", "email"))
    path = new_output_path(spark, "exports", "audience")
    (out.write.option("header", True).option("maxRecordsPerFile", EXPORT_ROWS_PER_FILE)
     .csv(path))
    return out


def item_profile(spark: SparkSession, data_dir: str, published: bool = False) -> DataFrame:
    """Profile each product by the tags of its buyers; the result is stored beside the user profiles."""
    t = open_tables(spark, data_dir)
    with work_tables(spark):
        bought = materialize(products.purchases(t.lines(), t.orders()), "purchases")
        path = write_version(products.item_profiles(profiles(t, published), bought), f"{store_folder(t)}/item-profiles")
    return spark.read.parquet(path)
