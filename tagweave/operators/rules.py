"""Rule-driven tagging: resolve a tag's value rules, then match values to them.

Rules come from the catalog at run time.  A tag has a handful of values, so
its rules are collected once (behind a size check) and compiled into a
``when`` chain: first rule in ``ord`` order wins, and an unmatched or NULL
value earns no tag because the chain has no ``otherwise``.  The chain runs
inside whole-stage codegen with no join or shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from tagweave.operators.catalog import HIDDEN_STATE, catalog_rules

# A tag with more value rules than this is not a rule tag; refuse to compile it.
MAX_RULES_PER_TAG = 1000


@dataclass(frozen=True)
class Rule:
    tag_id: int
    parent_id: int
    ord: int
    rule: str | None
    kind: str
    lo: float | None
    hi: float | None
    lo_closed: bool | None
    hi_closed: bool | None
    unit: str | None

    @property
    def text(self) -> str:
        return "" if self.rule is None else self.rule


class CatalogError(ValueError):
    """The catalog cannot drive a job: missing or malformed rules."""


def load_rules(catalog: DataFrame, parents: Iterable[int]) -> dict[int, list[Rule]]:
    """Visible value rules of each parent tag, in ``ord`` then id order.

    One small Spark job for all parents; the result is bounded by
    ``MAX_RULES_PER_TAG`` per parent and checked before it reaches the driver.
    """
    wanted = sorted({int(p) for p in parents})
    limit = MAX_RULES_PER_TAG * max(len(wanted), 1) + 1
    rows = (catalog_rules(catalog)
            .filter(F.col("parent_id").isin(wanted) & (F.col("state") != HIDDEN_STATE))
            .orderBy("parent_id", "ord", "tag_id")
            .limit(limit).collect())
    if len(rows) >= limit:
        raise CatalogError("too many value rules for a rule tag")
    out: dict[int, list[Rule]] = {p: [] for p in wanted}
    for r in rows:
        out[r["parent_id"]].append(Rule(r["tag_id"], r["parent_id"], r["ord"], r["rule"],
                                        r["kind"], r["lo"], r["hi"], r["lo_closed"],
                                        r["hi_closed"], r["unit"]))
    return out


def validate_rules(rules: dict[int, list[Rule]], kinds: dict[int, set[str]]) -> None:
    """Fail when a tag has no rules or a rule of a kind its matcher cannot use."""
    for parent, allowed in kinds.items():
        tag_rules = rules.get(parent, [])
        if not tag_rules:
            raise CatalogError(f"tag {parent} has no visible value rules")
        for r in tag_rules:
            if r.rule is None:
                continue  # a value without a rule text can never be earned
            if r.kind not in allowed:
                raise CatalogError(
                    f"rule {r.tag_id} of tag {parent} is {r.kind!r} ({r.rule!r}); "
                    f"expected one of {sorted(allowed)}")


def _first_match(pairs: Sequence[tuple[Column, int]]) -> Column:
    if not pairs:
        return F.lit(None).cast("bigint")
    expr = None
    for cond, tag_id in pairs:
        expr = (F.when(cond, F.lit(tag_id)) if expr is None
                else expr.when(cond, F.lit(tag_id)))
    return expr.cast("bigint")


def match_text(value: Column, rules: Sequence[Rule]) -> Column:
    """Tag id of the first rule whose text equals ``value`` exactly."""
    return _first_match([(value == F.lit(r.rule), r.tag_id) for r in rules if r.rule is not None])


def match_prefix(value: Column, rules: Sequence[Rule], n: int = 3) -> Column:
    """Tag id of the first rule whose first ``n`` characters start ``value``."""
    return _first_match([(value.startswith(F.lit(r.rule[:n])), r.tag_id)
                         for r in rules if r.rule is not None])


def bound_condition(value: Column, r: Rule) -> Column | None:
    """Numeric test of one rule; ``None`` for rules that can never match."""
    if r.kind == "range":
        return (value >= F.lit(r.lo)) & (value <= F.lit(r.hi))
    if r.kind == "wrap":
        return (value >= F.lit(r.lo)) | (value <= F.lit(r.hi))
    if r.kind == "open":
        if r.lo is not None:
            return value >= F.lit(r.lo) if r.lo_closed else value > F.lit(r.lo)
        return value <= F.lit(r.hi) if r.hi_closed else value < F.lit(r.hi)
    if r.kind == "literal":
        try:
            return value == F.lit(float(r.text.strip()))
        except ValueError:
            return None
    return None


def match_bounds(value: Column, rules: Sequence[Rule]) -> Column:
    """Tag id of the first rule whose bounds hold ``value`` (a number)."""
    pairs = []
    for r in rules:
        cond = bound_condition(value, r)
        if cond is not None:
            pairs.append((cond, r.tag_id))
    return _first_match(pairs)


def match_tightest_span(value: Column, rules: Sequence[Rule]) -> Column:
    """``Nday``-style rules: the smallest N with ``value <= N`` wins."""
    spans = sorted((r for r in rules if r.hi is not None), key=lambda r: (r.hi, r.ord))
    return _first_match([(value <= F.lit(r.hi), r.tag_id) for r in spans])


def rule_id(rules: Sequence[Rule], text: str) -> int | None:
    """Id of the first rule (in ``ord`` order) whose trimmed text is ``text``."""
    for r in rules:
        if r.rule is not None and r.rule.strip() == text:
            return r.tag_id
    return None


def rule_by_text(rules: Sequence[Rule], text: str) -> Rule:
    for r in rules:
        if r.text.strip() == text:
            return r
    raise CatalogError(f"no rule {text!r} among {[r.text for r in rules]}")
