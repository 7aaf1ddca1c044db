"""Document fingerprints from closed syncmers, with DataFrame functions only.

A run of ``K`` units is an anchor if the least of its inner runs of ``S`` units (by hash)
is its first or last one.  That depends on the run alone, not on what stands around it, so
an edit disturbs only the anchors that it touches, and equal passages have equal anchors.
Units are words; texts of few words, or of words as long as in scripts without spaces, have
their characters' anchors as well.

A sketch is the ``SIZE`` smallest distinct anchor hashes of one kind, and a fingerprint holds
the sketch of words (even hashes) and that of characters (odd ones).  The likeness of two
fingerprints estimates the Jaccard similarity of their characters' anchors if both have
them, else of their words' anchors.  Every text without characters' anchors has a full
sketch of words, so near copies are comparable whatever their length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

WORD_K, WORD_S = 5, 2
CHAR_K, CHAR_S = 8, 3
SIZE = 64
#: Characters per word above which words are no good units.
LONG_WORDS = 16


def _runs(count: Column, size: int, value) -> Column:
    """``value(i)`` for each place at which ``size`` of ``count`` units begin."""
    last = count - size
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), value)).otherwise(F.array().cast("array<bigint>"))


def _inner(units: Column, size: int) -> Column:
    """Hashes of the inner runs."""
    return _runs(F.size(units), size, lambda i: F.xxhash64(*(F.get(units, i + k) for k in range(size))))


def _closed(inner: Column, width: int) -> Column:
    """Positions and hashes of the runs of ``width`` inner runs whose least is at an edge."""
    def anchor(i: Column) -> Column:
        own = [F.get(inner, i + k) for k in range(width)]
        edge = F.least(own[0], own[-1])
        return F.when(edge <= F.least(*own[1:-1]), F.xxhash64(*own))
    return _runs(F.size(inner), width, anchor)


def with_anchors(df: DataFrame, text_col: str, name: str) -> DataFrame:
    """Add ``name``: the anchor hash at each word position, null where there is no anchor.

    Equal passages of two texts are found where equal anchors lie at a constant offset.
    """
    words = F.filter(F.split(F.coalesce(F.col(text_col), F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    df = df.withColumn(name, F.transform(words, lambda w: F.xxhash64(w)))
    df = df.withColumn(name, _inner(F.col(name), WORD_S))
    return df.withColumn(name, _closed(F.col(name), WORD_K - WORD_S + 1))


def _sketch(anchors: Column) -> Column:
    return F.slice(F.sort_array(F.array_distinct(F.array_compact(anchors))), 1, SIZE)


def with_fingerprint(df: DataFrame, text_col: str, name: str) -> DataFrame:
    """Add ``name``: the fingerprint (hashes of words, then of characters) of a text column.

    A null text counts as empty.  A text without any anchor has its own hash instead, so
    only equal texts of that kind are alike.  ``name`` must be a new column.
    """
    text, chars = F.coalesce(F.col(text_col), F.lit("")), f"{name} characters"
    df = with_anchors(df, text_col, name)
    df = df.withColumns({name: _sketch(F.col(name)), chars: F.length(text) > LONG_WORDS * (F.size(name) + WORD_K)})
    split = F.when(F.col(chars) | (F.size(name) < SIZE), F.split(text, "")).otherwise(F.array().cast("array<string>"))
    df = df.withColumn(chars, F.transform(split, lambda c: F.xxhash64(c)))
    df = df.withColumn(chars, _inner(F.col(chars), CHAR_S))
    df = df.withColumn(chars, _sketch(_closed(F.col(chars), CHAR_K - CHAR_S + 1)))
    df = df.withColumn(name, F.concat(F.transform(name, lambda h: h.bitwiseAND(F.lit(-2).cast("bigint"))),
                                      F.transform(chars, lambda h: h.bitwiseOR(F.lit(1).cast("bigint"))))).drop(chars)
    return df.withColumn(name, F.when(F.size(name) > 0, F.col(name)).otherwise(
        F.array(F.xxhash64(text).bitwiseOR(F.lit(1).cast("bigint")))))


def likeness(a: Column, b: Column) -> Column:
    """Estimated similarity of two fingerprints, from 0 to 1."""
    def kind(odd: int) -> tuple[Column, Column]:
        return tuple(F.filter(x, lambda h: h.bitwiseAND(F.lit(1).cast("bigint")) == odd) for x in (a, b))

    def alike(x: Column, y: Column) -> Column:
        least = F.slice(F.sort_array(F.array_union(x, y)), 1, SIZE)
        return F.size(F.array_intersect(F.array_intersect(least, x), y)) / F.greatest(F.size(least), F.lit(1))

    chars = kind(1)
    return F.when((F.size(chars[0]) > 0) & (F.size(chars[1]) > 0), alike(*chars)).otherwise(alike(*kind(0)))


def as_text(fingerprint: Column) -> Column:
    return F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")
