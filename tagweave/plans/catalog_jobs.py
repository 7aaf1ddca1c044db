"""Catalog overview jobs: typed rules, sources, paths, leaves, search, details."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagweave.operators import catalog as C
from tagweave.plans.common import open_tables


def catalog_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every level-5 rule text as typed bounds."""
    t = open_tables(spark, data_dir)
    return C.catalog_rules(t.catalog()).drop("state")


def catalog_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inputs each level-4 tag names in its source rule."""
    return C.catalog_sources(open_tables(spark, data_dir).catalog())


def catalog_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level-5 descendants of nodes 3, 21, 150 and the unknown 8888."""
    return C.catalog_leaves(open_tables(spark, data_dir).catalog(), [3, 21, 150, 8888])


def catalog_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ancestor ids and display path of every catalog node."""
    return C.catalog_paths(open_tables(spark, data_dir).catalog())


def catalog_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible catalog rows whose name contains 'pay', with their paths."""
    return C.catalog_search(open_tables(spark, data_dir).catalog(), "pay")


def catalog_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level-4 tags with their registered job and schedule."""
    t = open_tables(spark, data_dir)
    return C.catalog_details(t.catalog(), t.read("job_registry"))


def composite_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each composite tag's member count and member names in order."""
    t = open_tables(spark, data_dir)
    return C.composite_members(t.read("merge_tags"), t.read("merge_members"), t.catalog())


def catalog_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows per level."""
    return C.catalog_level_counts(open_tables(spark, data_dir).catalog())
