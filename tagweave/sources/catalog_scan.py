"""Typed scans of the inputs a catalog tag names in its source rule.

A level-4 rule lists ``inType``, ``table``, ``selectFieldNames`` and
optional ``whereFieldNames`` conditions; ``#`` separates several inputs.
The spec is read from the catalog (a few rows), validated, and turned into
``read -> select -> filter`` so Catalyst prunes columns and pushes the
conditions into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from tagweave.operators.catalog import catalog_sources
from tagweave.operators.filters import ConditionError, condition_column
from tagweave.sources.tables import CATALOG_TABLES, OTHER_TABLES, SOURCE_TABLES, Tables

READABLE_TABLES = frozenset(SOURCE_TABLES + CATALOG_TABLES + OTHER_TABLES)


@dataclass(frozen=True)
class SourceSpec:
    tag_id: int
    pos: int
    kind: str | None
    table: str | None
    fields: tuple[str, ...]
    conditions: str | None


def source_specs(tables: Tables, tag_id: int) -> list[SourceSpec]:
    rows = (catalog_sources(tables.catalog()).filter(F.col("tag_id") == tag_id)
            .orderBy("pos").collect())
    return [SourceSpec(r["tag_id"], r["pos"], r["kind"], r["source_table"],
                       tuple(r["fields"] or ()), r["conditions"]) for r in rows]


def scan_source(tables: Tables, spec: SourceSpec) -> DataFrame:
    """The typed, filtered input of one spec; bad tables, fields or terms raise."""
    if spec.table not in READABLE_TABLES:
        raise ConditionError(f"tag {spec.tag_id} names unknown table {spec.table!r}")
    df = tables.read(spec.table)
    missing = [f for f in spec.fields if f not in df.columns]
    if missing or not spec.fields:
        raise ConditionError(f"tag {spec.tag_id} names unknown fields {missing} of {spec.table}")
    return df.filter(condition_column(df, spec.conditions)).select(*spec.fields)


def scan_tag_sources(tables: Tables, tag_id: int) -> list[DataFrame]:
    """Every input of a tag, in declared order."""
    specs = source_specs(tables, tag_id)
    if not specs:
        raise ConditionError(f"tag {tag_id} has no source rule")
    return [scan_source(tables, s) for s in specs]
