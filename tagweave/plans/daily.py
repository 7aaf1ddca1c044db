"""The daily tag run: every scheduled rule and statistics tag in one job.

The run resolves scheduled tags from the catalog and the job registry,
validates their rules, and computes all tags of a source table from one
read of it: member attributes in one projection, order statistics in one
two-step aggregation, web tags from one aggregation of the page views.
The union is written once as the day's assignment snapshot (partitioned by
``parent_id``), which makes it part of the current profile.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from tagweave.operators import orders as O
from tagweave.operators import web as W
from tagweave.operators.member_tags import MEMBER_ATTRIBUTES, attribute_tags
from tagweave.operators.rules import CatalogError, Rule, validate_rules
from tagweave.plans.common import DEFAULT_AS_OF, materialize, open_tables, rules_of, work_tables
from tagweave.plans.profile_store import publish
from tagweave.sources.logs import member_views
from tagweave.sources.tables import Tables

ACTIVE = 1

# Rule and statistics models run by the daily job, by registered model name.
WEB_MODELS = {
    "last_visit": {"range"},
    "visit_hours": {"range", "open"},
    "device": {"literal"},
    "page_dwell": {"range", "open"},
    "visit_frequency": {"range", "open", "literal"},
    "pages_seen": {"literal"},
}
DAILY_MODELS = {**{m: set(s.kinds) for m, s in MEMBER_ATTRIBUTES.items()},
                **O.ORDER_MODEL_KINDS, **WEB_MODELS}


def scheduled_tags(tables: Tables, models=DAILY_MODELS) -> dict[int, str]:
    """Active level-4 tags with an active registry row whose model the run knows."""
    cat = tables.catalog().filter((F.col("level") == 4) & (F.col("state") == ACTIVE))
    reg = tables.read("job_registry").filter(F.col("state") == ACTIVE)
    rows = (cat.select("id").join(reg.select(F.col("tag_id").alias("id"), "model_name"), "id")
            .filter(F.col("model_name").isin(list(models))).collect())
    return {r["id"]: r["model_name"] for r in rows}


def member_columns(tags: dict[int, str]) -> list[str]:
    return sorted({"id", *(MEMBER_ATTRIBUTES[m].column for m in tags.values()
                           if m in MEMBER_ATTRIBUTES)})


def daily_assignments(tables: Tables, as_of: dt.date, tags: dict[int, str] | None = None,
                      members: DataFrame | None = None) -> DataFrame:
    """``(user_id, parent_id, tag_id)`` of all scheduled daily tags.

    ``members`` may pass one shared (persisted) projection of the members
    table so the attribute tags and the visit-frequency member list read it
    once.
    """
    tags = scheduled_tags(tables) if tags is None else tags
    rules = rules_of(tables, *tags)
    try:
        validate_rules(rules, {p: DAILY_MODELS[m] for p, m in tags.items()})
    except CatalogError as e:
        raise CatalogError(f"catalog rejected for the daily run: {e}") from e
    parts: list[DataFrame] = []

    member_specs = {p: MEMBER_ATTRIBUTES[m] for p, m in tags.items() if m in MEMBER_ATTRIBUTES}
    if members is None:
        members = tables.members()
    if member_specs:
        parts.append(attribute_tags(members, member_specs, rules))

    order_models = {p: m for p, m in tags.items() if m in O.ORDER_MODEL_KINDS}
    if order_models:
        parts.append(O.order_tags(tables.orders(), as_of, rules, order_models))

    web = {m: p for p, m in tags.items() if m in WEB_MODELS}
    if web:
        parts += web_tags(tables, as_of, web, rules, members)

    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def web_tags(tables: Tables, as_of: dt.date, web: dict[str, int], rules: dict[int, list[Rule]],
             members: DataFrame) -> list[DataFrame]:
    """Tags from page views; all but the dwell time come from one row of statistics per member."""
    views = member_views(tables.logs())
    parts = []
    if "page_dwell" in web:
        views = materialize(views, "member_views")
        p = web["page_dwell"]
        parts.append(_with_parent(W.dwell_tags(views, rules[p]).filter(F.col("tag_id").isNotNull()), p))
    kinds = {"last_visit": lambda r: W.last_visit_tag(as_of, r), "visit_hours": W.visit_hour_tag,
             "device": W.device_tag, "pages_seen": W.pages_seen_tag,
             "visit_frequency": lambda r: W.recent_visits(as_of)}
    tags = {m: kinds[m](rules[p]) for m, p in web.items() if m in kinds}
    if not tags:
        return parts
    stats = materialize(W.view_stats(views, tags.values()), "view_stats")
    for model, tag in tags.items():
        p = web[model]
        found = (W.visit_frequency(members, stats, rules[p]).filter(F.col("tag_id").isNotNull())
                 if model == "visit_frequency" else W.earned(stats, tag))
        parts.append(_with_parent(found, p))
    return parts


def _with_parent(tags: DataFrame, parent: int) -> DataFrame:
    return tags.select("user_id", F.lit(parent).cast("bigint").alias("parent_id"), "tag_id")


def daily_tag_run(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Run the day's scheduled tags, publish them and return the assignments."""
    t = open_tables(spark, data_dir)
    tags = scheduled_tags(t)
    members = t.members().select(*member_columns(tags)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with work_tables(spark):
            written = publish(t, daily_assignments(t, as_of, tags, members), tags, as_of)
    finally:
        members.unpersist()
    return written.select("user_id", "tag_type", "parent_id", "tag_id", "as_of")
