"""Tags computed from member attributes: coded values, texts, dates, bands."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from tagweave.operators.rules import Rule, match_bounds, match_prefix, match_text


@dataclass(frozen=True)
class AttributeTag:
    """How one member attribute becomes a tag value.

    ``value`` derives the compared value from the member row; ``match``
    turns it into the tag id given the tag's rules.
    """

    column: str
    value: Callable[[Column], Column]
    match: Callable[[Column, Sequence[Rule]], Column]
    kinds: frozenset[str]


def _as_text(c: Column) -> Column:
    return c.cast("string")


def _as_ymd(c: Column) -> Column:
    return F.date_format(c, "yyyyMMdd").cast("int")


def _as_md(c: Column) -> Column:
    return F.date_format(c, "MMdd").cast("int")


def _floored(c: Column) -> Column:
    return F.floor(c)


_CODED = frozenset({"literal"})
_BANDS = frozenset({"range", "open", "literal"})

# Attribute models by registered model name.
CODED_ATTRIBUTES = {
    "gender": AttributeTag("gender", _as_text, match_text, _CODED),
    "occupation": AttributeTag("job", _as_text, match_text, _CODED),
    "marital_status": AttributeTag("marriage", _as_text, match_text, _CODED),
    "political_status": AttributeTag("political_face", _as_text, match_text, _CODED),
    "education": AttributeTag("education", _as_text, match_text, _CODED),
    "nationality": AttributeTag("nationality", lambda c: c, match_text, _CODED),
}
RANGED_ATTRIBUTES = {
    "age_range": AttributeTag("birthday", _as_ymd, match_bounds, frozenset({"range"})),
    "star_sign": AttributeTag("birthday", _as_md, match_bounds, frozenset({"range", "wrap"})),
    "height": AttributeTag("height", _floored, match_bounds, _BANDS),
    "house_value": AttributeTag("house_value", _floored, match_bounds, _BANDS),
    "car_value": AttributeTag("car_value", _floored, match_bounds, _BANDS),
}
AGE_PREFIX = AttributeTag("birthday", lambda c: F.date_format(c, "yyyyMMdd"),
                          match_prefix, frozenset({"range"}))
MEMBER_ATTRIBUTES = {**CODED_ATTRIBUTES, **RANGED_ATTRIBUTES}


def attribute_tags(members: DataFrame, specs: dict[int, AttributeTag],
                   rules: dict[int, list[Rule]]) -> DataFrame:
    """``(user_id, parent_id, tag_id)`` for many attribute tags in one scan.

    Every tag becomes one ``when`` chain in a single projection; the rows
    are then unpivoted, so members is read once however many tags run.
    """
    if not specs:
        return members.sparkSession.createDataFrame(
            [], "user_id bigint, parent_id bigint, tag_id bigint")
    cols = sorted({s.column for s in specs.values()})
    pairs = [F.struct(F.lit(parent).cast("bigint").alias("parent_id"),
                      spec.match(spec.value(F.col(spec.column)), rules[parent]).alias("tag_id"))
             for parent, spec in sorted(specs.items())]
    return (members.select(F.col("id").alias("user_id"), *cols)
            .select("user_id", F.inline(F.array(*pairs)))
            .filter(F.col("tag_id").isNotNull()))


def single_attribute_tag(members: DataFrame, spec: AttributeTag,
                         tag_rules: Sequence[Rule]) -> DataFrame:
    """``(user_id, tag_id)`` of one attribute tag."""
    return (members.select(F.col("id").alias("user_id"),
                           spec.match(spec.value(F.col(spec.column)), tag_rules).alias("tag_id"))
            .filter(F.col("tag_id").isNotNull()))
