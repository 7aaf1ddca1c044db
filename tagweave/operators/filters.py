"""Row selection by condition strings and predicate trees.

Conditions use the catalog's ``field[op]value`` syntax (``eq ne gt ge lt
le``, any case), comma-separated and ANDed.  Values are converted to the
field's type before comparing, so the filter reaches the Parquet scan as a
typed pushed-down predicate.
"""

from __future__ import annotations

import datetime as dt
import decimal
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F, types as T

TERM = re.compile(r"^\s*([A-Za-z_][A-Za-z0-9_]*)\[(eq|ne|gt|ge|lt|le)\](.*?)\s*$", re.IGNORECASE)


class ConditionError(ValueError):
    """A malformed condition term, or one naming an unknown field."""


@dataclass(frozen=True)
class Term:
    field: str
    op: str
    value: str


def parse_conditions(text: str | None) -> list[Term]:
    if text is None or not text.strip():
        return []
    terms = []
    for raw in text.split(","):
        m = TERM.match(raw)
        if not m:
            raise ConditionError(f"malformed condition term {raw!r}")
        terms.append(Term(m.group(1), m.group(2).lower(), m.group(3)))
    return terms


def _typed_value(dtype: T.DataType, text: str):
    try:
        if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            return int(text)
        if isinstance(dtype, (T.FloatType, T.DoubleType)):
            return float(text)
        if isinstance(dtype, T.DecimalType):
            return decimal.Decimal(text)
        if isinstance(dtype, T.DateType):
            return dt.datetime.strptime(text, "%Y%m%d" if "-" not in text else "%Y-%m-%d").date()
        if isinstance(dtype, T.BooleanType):
            return text.strip().lower() in ("1", "true")
    except ValueError as e:
        raise ConditionError(f"value {text!r} does not fit type {dtype.simpleString()}") from e
    return text


def compare(c: Column, op: str, value) -> Column:
    lit = F.lit(value)
    return {"eq": c == lit, "ne": c != lit, "gt": c > lit, "ge": c >= lit,
            "lt": c < lit, "le": c <= lit}[op]


def condition_column(df: DataFrame, text: str | None, keep_missing: bool = False) -> Column:
    """AND of the terms; a NULL field fails its term unless ``keep_missing``."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = F.lit(True)
    for term in parse_conditions(text):
        if term.field not in types:
            raise ConditionError(f"unknown field {term.field!r}")
        c = F.col(term.field)
        test = compare(c, term.op, _typed_value(types[term.field], term.value))
        test = (c.isNull() | test) if keep_missing else (c.isNotNull() & test)
        out = out & test
    return out


def filter_conditions(df: DataFrame, text: str | None, keep_missing: bool = False) -> DataFrame:
    return df.filter(condition_column(df, text, keep_missing))


@dataclass(frozen=True)
class All:
    parts: Sequence


@dataclass(frozen=True)
class Any:
    parts: Sequence


@dataclass(frozen=True)
class Pred:
    field: str
    op: str
    value: object


def predicate_column(tree) -> Column:
    """Nested AND/OR of comparisons in which a missing value fails its comparison."""
    if isinstance(tree, Pred):
        return F.coalesce(compare(F.col(tree.field), tree.op, tree.value), F.lit(False))
    cols = [predicate_column(p) for p in tree.parts]
    if isinstance(tree, All):
        out = F.lit(True)
        for c in cols:
            out = out & c
        return out
    out = F.lit(False)
    for c in cols:
        out = out | c
    return out


def key_range(df: DataFrame, key: str, start: str | None, stop: str | None) -> DataFrame:
    """Half-open ``[start, stop)`` range of a text key in binary order."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(key) >= F.lit(start))
    if stop is not None:
        cond = cond & (F.col(key) < F.lit(stop))
    return df.filter(cond)
