"""Level-5 rule texts of the tag catalog as typed bounds.

A rule says which values earn a tag value.  Its forms:

* ``a-b`` / ``a~b``      inclusive range (``kind='range'``); ``a > b`` wraps
                          around the year (``kind='wrap'``, e.g. ``1222-0119``)
* ``<x <=x >x >=x``      one open bound (``kind='open'``)
* ``7day``, ``60second-299second``, ``<60second``: the same with a unit;
                          ``Nday`` alone means 0..N
* other text starting with ``<`` or ``>`` (``<0-0.1``) is ``'invalid'``
* everything else (``1``, ``alipay``, ``/cart``, ``high``) is ``'literal'``
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_NUM = r"([0-9]+(?:\.[0-9]+)?)"
_UNIT = r"(day|second)?"
RANGE_PATTERN = rf"^{_NUM}{_UNIT}\s*[-~]\s*{_NUM}{_UNIT}$"
OPEN_PATTERN = rf"^(<=|>=|<|>)\s*{_NUM}{_UNIT}$"
SPAN_PATTERN = rf"^{_NUM}(day|second)$"


def strip_ws(c: Column) -> Column:
    """Trim all white space (spaces, tabs, line breaks) at both ends."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _empty_to_null(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def parse_rule(rule: Column) -> Column:
    """``struct(kind, lo, hi, lo_closed, hi_closed, unit)`` for a rule text.

    ``rule`` should already be trimmed (see ``with_rule_bounds``).
    """
    r = rule
    is_range = r.rlike(RANGE_PATTERN)
    r_lo = F.regexp_extract(r, RANGE_PATTERN, 1).try_cast("double")
    r_u1 = F.regexp_extract(r, RANGE_PATTERN, 2)
    r_hi = F.regexp_extract(r, RANGE_PATTERN, 3).try_cast("double")
    r_u2 = F.regexp_extract(r, RANGE_PATTERN, 4)
    range_ok = is_range & (r_u1 == r_u2)

    is_open = r.rlike(OPEN_PATTERN)
    o_op = F.regexp_extract(r, OPEN_PATTERN, 1)
    o_x = F.regexp_extract(r, OPEN_PATTERN, 2).try_cast("double")
    o_u = F.regexp_extract(r, OPEN_PATTERN, 3)
    o_lower = o_op.startswith(">")
    o_closed = o_op.endswith("=")

    is_span = r.rlike(SPAN_PATTERN)
    s_x = F.regexp_extract(r, SPAN_PATTERN, 1).try_cast("double")
    s_u = F.regexp_extract(r, SPAN_PATTERN, 2)

    bad_bound = r.startswith("<") | r.startswith(">")
    kind = (F.when(range_ok, F.when(r_lo > r_hi, F.lit("wrap")).otherwise(F.lit("range")))
            .when(is_open, F.lit("open"))
            .when(is_span, F.lit("range"))
            .when(bad_bound, F.lit("invalid"))
            .otherwise(F.lit("literal")))
    lo = (F.when(range_ok, r_lo)
          .when(is_open & o_lower, o_x)
          .when(is_span, F.lit(0.0)))
    hi = (F.when(range_ok, r_hi)
          .when(is_open & ~o_lower, o_x)
          .when(is_span, s_x))
    lo_closed = (F.when(range_ok | is_span, F.lit(True))
                 .when(is_open & o_lower, o_closed))
    hi_closed = (F.when(range_ok | is_span, F.lit(True))
                 .when(is_open & ~o_lower, o_closed))
    unit = (F.when(range_ok, _empty_to_null(r_u1))
            .when(is_open, _empty_to_null(o_u))
            .when(is_span, s_u))
    return F.struct(kind.alias("kind"), lo.cast("double").alias("lo"),
                    hi.cast("double").alias("hi"), lo_closed.alias("lo_closed"),
                    hi_closed.alias("hi_closed"), unit.alias("unit"))


def with_rule_bounds(df, rule_col: str = "rule", out: str = "b"):
    """Add the parsed bounds of ``rule_col`` as struct column ``out``.

    The text is trimmed once in its own projection, so the parser's many
    references to it stay cheap to analyse and evaluate.
    """
    trimmed = df.withColumn("_rule_trimmed", strip_ws(df[rule_col]))
    return trimmed.withColumn(out, parse_rule(trimmed["_rule_trimmed"])).drop("_rule_trimmed")
