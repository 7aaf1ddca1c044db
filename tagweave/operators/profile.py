"""List profiles: parsing, merging new tags, pivoting, inverting, JSON.

The canonical form of tags is the long assignment table
``(user_id, tag_type, parent_id, tag_id, as_of)``; the stored list profile
``(row_key, user_id, tag_ids)`` and the wide profile are views of it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, functions as F

from tagweave.functions.profiles import profile_user, tag_id_list

BASIC_TAG = 1
COMPOSITE_TAG = 2


def parse_profiles(user_tags: DataFrame) -> DataFrame:
    """``(row_key, user_id, tag_ids)`` with a numeric user and a distinct id list."""
    return user_tags.select("row_key", profile_user(F.col("user_id")).alias("user_id"),
                            tag_id_list(F.col("tag_ids")).alias("tag_ids"))


def profile_pairs(user_tags: DataFrame) -> DataFrame:
    """``(user_id, tag_id)``: one row per distinct held tag of a readable user."""
    return (parse_profiles(user_tags).filter(F.col("user_id").isNotNull())
            .select("user_id", F.explode("tag_ids").alias("tag_id"))
            .distinct())


def profile_users(user_tags: DataFrame) -> DataFrame:
    return (user_tags.select(profile_user(F.col("user_id")).alias("user_id"))
            .filter(F.col("user_id").isNotNull()).distinct())


def merge_profile(user_tags: DataFrame, assignments: DataFrame, catalog: DataFrame,
                  replace_parents: Iterable[int]) -> DataFrame:
    """New list profile ``(user_id, tag_ids)`` after merging fresh assignments.

    Held ids whose catalog parent is being recomputed are dropped for every
    user, then the new ids are added; ids outside the catalog are kept.
    Ids are compared as numbers, so holding 150 never hides 50, and merging
    the same assignments twice gives the same profile.
    """
    parents = sorted({int(p) for p in replace_parents})
    replaced = (catalog.filter(F.col("pid").isin(parents))
                .select(F.col("id").alias("tag_id"), F.lit(True).alias("replaced")))
    held = (profile_pairs(user_tags).join(replaced, "tag_id", "left")
            .filter(F.col("replaced").isNull()).select("user_id", "tag_id"))
    fresh = assignments.select(F.col("user_id").cast("bigint"), F.col("tag_id").cast("bigint"))
    return (held.unionByName(fresh).filter(F.col("tag_id").isNotNull())
            .groupBy("user_id").agg(F.array_sort(F.collect_set("tag_id")).alias("tag_ids")))


def to_list_profile(profile: DataFrame) -> DataFrame:
    """``(user_id, tag_ids array)`` to the stored layout ``(row_key, user_id, tag_ids)``."""
    return profile.select(F.concat(F.lit("u_"), F.col("user_id").cast("string")).alias("row_key"),
                          F.col("user_id").cast("string").alias("user_id"),
                          F.array_join(F.col("tag_ids").cast("array<string>"), ",").alias("tag_ids"))


def placed_tags(user_tags: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(user_id, parent_id, ids)``: a user's value ids under one level-4 tag, ascending and comma-joined."""
    parent = catalog.filter(F.col("level") == 5).select(
        F.col("id").alias("tag_id"), F.col("pid").alias("parent_id"))
    tags4 = catalog.filter(F.col("level") == 4).select(F.col("id").alias("parent_id"))
    placed = (profile_pairs(user_tags).join(parent, "tag_id")
              .join(tags4, "parent_id", "left_semi"))
    return placed.groupBy("user_id", "parent_id").agg(
        F.array_join(F.array_sort(F.collect_list("tag_id")).cast("array<string>"), ",").alias("ids"))


def widen(placed: DataFrame, tag_parents: list[int]) -> DataFrame:
    """One row per user, one text column ``t_<parent>`` per tag of ``tag_parents``, NULL where none is held."""
    return placed.groupBy("user_id").agg(*[
        F.max(F.when(F.col("parent_id") == p, F.col("ids"))).alias(f"t_{p}") for p in tag_parents])


def profile_json(user_tags: DataFrame) -> DataFrame:
    """``(user_id, json)`` with ids ascending: ``{"user_id":1,"tag_ids":[2,3]}``."""
    p = parse_profiles(user_tags).filter(F.col("user_id").isNotNull())
    return p.select("user_id", F.to_json(F.struct(
        F.col("user_id"), F.array_sort(F.col("tag_ids")).alias("tag_ids"))).alias("json"))


PROFILE_JSON_SCHEMA = "user_id bigint, tag_ids array<bigint>"


def profile_from_json(records: DataFrame, column: str = "json") -> DataFrame:
    return records.select(F.from_json(F.col(column), PROFILE_JSON_SCHEMA).alias("p")).select("p.*")


def user_portrait(user_tags: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(user_id, group_id, group_name, tag_names)``: values under their level-4 tag."""
    values = catalog.select(F.col("id").alias("tag_id"), F.col("pid").alias("group_id"),
                            "ord", F.trim(F.col("name")).alias("tag_name"))
    groups = catalog.select(F.col("id").alias("group_id"), F.trim(F.col("name")).alias("group_name"))
    held = (profile_pairs(user_tags).join(values, "tag_id")
            .join(groups, "group_id", "left"))
    agg = held.groupBy("user_id", "group_id", "group_name").agg(
        F.array_sort(F.collect_list(F.struct("ord", "tag_id", "tag_name"))).alias("v"))
    return agg.select("user_id", "group_id", "group_name",
                      F.transform(F.col("v"), lambda e: e["tag_name"]).alias("tag_names"))
