"""The tag catalog as dimension tables: typed rules, sources, paths, leaves.

The catalog is a small, fixed tree (industry > sub-industry > category >
tag > tag value, linked by ``pid``).  Every operator here stays a DataFrame
so Spark can broadcast it when it joins assignment tables of any size.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, functions as F

from tagweave.functions.rules import strip_ws, with_rule_bounds

# The catalog tree has five levels; walking six parent links covers it.
MAX_DEPTH = 6
TAG_LEVEL = 4
VALUE_LEVEL = 5
HIDDEN_STATE = -1


def catalog_rules(catalog: DataFrame) -> DataFrame:
    """Typed bounds of every level-5 rule whose parent is a level-4 tag."""
    values = catalog.filter(F.col("level") == VALUE_LEVEL).alias("v")
    tags = catalog.filter(F.col("level") == TAG_LEVEL).select("id").alias("t")
    parsed = with_rule_bounds(
        values.join(tags, F.col("v.pid") == F.col("t.id"), "left_semi")
        .select(F.col("id").alias("tag_id"), F.col("pid").alias("parent_id"), "ord", "rule", "state"))
    return parsed.select("tag_id", "parent_id", "ord", "rule", "b.kind", "b.lo", "b.hi",
                         "b.lo_closed", "b.hi_closed", "b.unit", "state")


def _rule_entries(spec: F.Column) -> F.Column:
    """``key=value`` lines as an array of trimmed ``(key, value)`` structs."""
    lines = F.filter(F.split(spec, r"\r?\n"), lambda x: F.instr(x, "=") > 0)
    return F.transform(lines, lambda x: F.struct(
        strip_ws(F.substring_index(x, "=", 1)).alias("key"),
        strip_ws(F.substr(x, F.instr(x, "=") + 1)).alias("value")))


def _entry(entries: F.Column, key: str) -> F.Column:
    return F.get(F.filter(entries, lambda e: e["key"] == F.lit(key)), 0)["value"]


def catalog_sources(catalog: DataFrame) -> DataFrame:
    """Inputs named by each level-4 rule: one row per ``#``-separated input."""
    tags = catalog.filter((F.col("level") == TAG_LEVEL) & F.col("rule").isNotNull())
    inputs = tags.select(F.col("id").alias("tag_id"),
                         F.posexplode(F.split(F.col("rule"), "#")).alias("p", "spec"))
    entries = inputs.select("tag_id", (F.col("p") + 1).cast("int").alias("pos"),
                            _rule_entries(F.col("spec")).alias("e"))
    fields = _entry(F.col("e"), "selectFieldNames")
    return entries.select(
        "tag_id", "pos",
        _entry(F.col("e"), "inType").alias("kind"),
        _entry(F.col("e"), "table").alias("source_table"),
        F.when(fields.isNotNull(),
               F.transform(F.split(fields, ","), lambda x: strip_ws(x))).alias("fields"),
        _entry(F.col("e"), "whereFieldNames").alias("conditions"))


def catalog_paths(catalog: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """``(id, ancestors, path)``: ids and names from the root down to the parent.

    Parent links are followed by a fixed number of self-joins; a
    missing parent ends the walk, so such a node keeps what was found.
    """
    nodes = catalog.select("id", "name", "pid")
    walk = nodes.select("id", F.col("pid").alias("p0"))
    for i in range(max_depth):
        step = nodes.select(F.col("id").alias(f"a{i}"), F.col("name").alias(f"n{i}"),
                            F.col("pid").alias(f"p{i + 1}"))
        walk = walk.join(step, F.col(f"p{i}") == F.col(f"a{i}"), "left")
    over = F.coalesce(F.col(f"p{max_depth}"), F.lit(-1)) != -1
    walk = walk.withColumn("id", F.when(over, F.raise_error(F.lit(f"the catalog is deeper than {max_depth} levels")))
                           .otherwise(F.col("id")))
    ids = F.array(*[F.col(f"a{i}") for i in range(max_depth)])
    names = F.array(*[F.col(f"n{i}") for i in range(max_depth)])
    found = F.filter(F.arrays_zip(ids.alias("i"), names.alias("n")), lambda e: e["i"].isNotNull())
    up = F.reverse(found)
    return walk.select(
        "id",
        F.transform(up, lambda e: e["i"]).cast("array<bigint>").alias("ancestors"),
        F.array_join(F.transform(up, lambda e: e["n"]), " --- ").alias("path"))


def catalog_leaves(catalog: DataFrame, node_ids: Iterable[int]) -> DataFrame:
    """``(node_id, leaf_id)``: every level-5 row below each chosen node, any state.

    A level-5 node yields itself; an unknown id yields nothing.
    """
    wanted = [int(n) for n in node_ids]
    if not wanted:
        return catalog.sparkSession.createDataFrame([], "node_id bigint, leaf_id bigint")
    levels = catalog.select("id", "level")
    leaves = (catalog_paths(catalog).join(levels, "id")
              .filter(F.col("level") == VALUE_LEVEL))
    return (leaves.select(F.explode(F.array_union(F.col("ancestors"),
                                                  F.array(F.col("id")))).alias("node_id"),
                          F.col("id").alias("leaf_id"))
            .filter(F.col("node_id").isin(wanted))
            .distinct())


def catalog_search(catalog: DataFrame, text: str, level: int | None = None,
                   pid: int | None = None) -> DataFrame:
    """Visible catalog rows whose name contains ``text`` (case ignored), with paths."""
    hits = catalog.filter((F.col("state") != HIDDEN_STATE)
                          & F.lower(F.col("name")).contains(text.lower()))
    if level is not None:
        hits = hits.filter(F.col("level") == level)
    if pid is not None:
        hits = hits.filter(F.col("pid") == pid)
    return (hits.select("id", "name", "level")
            .join(catalog_paths(catalog).select("id", "path"), "id", "left"))


def catalog_details(catalog: DataFrame, registry: DataFrame) -> DataFrame:
    """Level-4 tags with their registered job and schedule; tags without a job kept."""
    tags = catalog.filter(F.col("level") == TAG_LEVEL).select(
        F.col("id").alias("tag_id"), strip_ws(F.col("name")).alias("name"), "state")
    children = (catalog.filter(F.col("level") == VALUE_LEVEL)
                .groupBy(F.col("pid").alias("tag_id")).agg(F.count("*").alias("children")))
    jobs = registry.select("tag_id", "model_name", "model_main",
                           F.substring_index(F.col("sche_time"), ",", 1).alias("frequency"))
    return (tags.join(jobs, "tag_id", "left")
            .join(children, "tag_id", "left")
            .select("tag_id", "name", "state", "model_name", "model_main", "frequency",
                    F.coalesce(F.col("children"), F.lit(0)).cast("bigint").alias("children")))


def composite_members(composites: DataFrame, members: DataFrame,
                      catalog: DataFrame) -> DataFrame:
    """Each composite tag with its member count and member names in order."""
    names = catalog.select(F.col("id").alias("basic_tag_id"), F.col("name").alias("tag_name"))
    named = members.join(names, "basic_tag_id", "left")
    agg = named.groupBy(F.col("merge_tag_id").alias("composite_id")).agg(
        F.count("*").alias("members"),
        F.array_sort(F.collect_list(F.when(F.col("tag_name").isNotNull(),
                                           F.struct("id", "tag_name")))).alias("m"))
    return (composites.select(F.col("id").alias("composite_id"), "name", "state")
            .join(agg, "composite_id", "left")
            .select("composite_id", "name", "state",
                    F.coalesce(F.col("members"), F.lit(0)).cast("bigint").alias("members"),
                    F.coalesce(F.transform(F.col("m"), lambda e: e["tag_name"]),
                               F.array().cast("array<string>")).alias("member_names")))


def catalog_level_counts(catalog: DataFrame) -> DataFrame:
    """Rows per catalog level, any state."""
    return catalog.groupBy("level").agg(F.count("*").alias("n"))
