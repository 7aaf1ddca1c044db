"""Member attribute tag jobs: coded values, nationality, birth decade, star sign."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tagweave.operators.member_tags import (AGE_PREFIX, MEMBER_ATTRIBUTES, attribute_tags,
                                            single_attribute_tag)
from tagweave.operators.rules import validate_rules
from tagweave.plans.common import DEFAULT_AS_OF, open_tables, rules_of, tag_and_publish

# Catalog tags of the member attribute models.
GENDER, AGE_RANGE, OCCUPATION, MARRIAGE, POLITICAL = 10, 11, 12, 13, 14
NATIONALITY, STAR_SIGN, EDUCATION, HEIGHT, HOUSE_VALUE = 15, 16, 17, 18, 19
CODED_TAGS = {GENDER: "gender", OCCUPATION: "occupation", MARRIAGE: "marital_status",
              POLITICAL: "political_status", EDUCATION: "education"}
RANGED_TAGS = {HEIGHT: "height", HOUSE_VALUE: "house_value"}


def _attribute_job(spark: SparkSession, data_dir: str, parent: int, model: str,
                   as_of: dt.date) -> DataFrame:
    t = open_tables(spark, data_dir)
    spec = MEMBER_ATTRIBUTES[model]
    rules = rules_of(t, parent)
    validate_rules(rules, {parent: set(spec.kinds)})
    tags = single_attribute_tag(t.members(), spec, rules[parent])
    return tag_and_publish(t, tags, parent, as_of)


def tag_gender(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Gender code to the catalog's gender values; written into the profile."""
    return _attribute_job(spark, data_dir, GENDER, "gender", as_of)


def tag_job(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Occupation code to the catalog's occupation values."""
    return _attribute_job(spark, data_dir, OCCUPATION, "occupation", as_of)


def tag_marriage(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Marital status code to the catalog's values."""
    return _attribute_job(spark, data_dir, MARRIAGE, "marital_status", as_of)


def tag_political(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Political status code to the catalog's values."""
    return _attribute_job(spark, data_dir, POLITICAL, "political_status", as_of)


def tag_nationality(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Nationality text, matched exactly, to the catalog's values."""
    return _attribute_job(spark, data_dir, NATIONALITY, "nationality", as_of)


def tag_age_range(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Birthday (as a yyyyMMdd number) to the catalog's birth-decade ranges."""
    return _attribute_job(spark, data_dir, AGE_RANGE, "age_range", as_of)


def tag_zodiac(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Month and day of birth to star signs; one range wraps the new year."""
    return _attribute_job(spark, data_dir, STAR_SIGN, "star_sign", as_of)


def tag_age_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Birth decade by the first three characters of each range rule."""
    t = open_tables(spark, data_dir)
    rules = rules_of(t, AGE_RANGE)[AGE_RANGE]
    return single_attribute_tag(t.members(), AGE_PREFIX, rules)


def tag_attribute_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five coded attributes tagged in one pass over members."""
    t = open_tables(spark, data_dir)
    rules = rules_of(t, *CODED_TAGS)
    specs = {p: MEMBER_ATTRIBUTES[m] for p, m in CODED_TAGS.items()}
    validate_rules(rules, {p: set(s.kinds) for p, s in specs.items()})
    return attribute_tags(t.members(), specs, rules)


def tag_attribute_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Height and house value in numeric bands (open top or bottom bands)."""
    t = open_tables(spark, data_dir)
    rules = rules_of(t, *RANGED_TAGS)
    specs = {p: MEMBER_ATTRIBUTES[m] for p, m in RANGED_TAGS.items()}
    validate_rules(rules, {p: set(s.kinds) for p, s in specs.items()})
    return attribute_tags(t.members(), specs, rules)
