"""Whole texts as flat byte arrays, the form in which the text operators read them.

A task receives Arrow batches and works on slices of a few megabytes, so its memory
does not depend on the size of its partition.  Words are runs of bytes other than
``0x20`` and ``0x09-0x0D``; letter case is folded for A-Z only.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

SLICE_BYTES = 4 << 20
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: 1 letters, 2 digits, 3 other marks; 0 for white space and what is not ASCII.
KIND = np.zeros(256, np.uint8)
KIND[33:127] = 3
KIND[48:58] = 2
KIND[[*range(65, 91), *range(97, 123)]] = 1

_random = np.random.RandomState(7)
_BYTE = _random.randint(1, 2**63 - 1, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[SPACE] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEPS = _random.randint(1, 2**63 - 1, 64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones(1, np.uint64)


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *keep: str) -> DataFrame:
    """``(id, text)`` with the text as UTF-8 bytes; a null text is empty.

    Only the named columns are read, so others may have any name.  Arrow batches are
    kept short because single texts can be long.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    return docs.select(F.col(id_col).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"), *keep)


class Flat(NamedTuple):
    """Rows of a batch with their texts as one byte array."""
    rows: pa.RecordBatch
    data: np.ndarray      # uint8
    offsets: np.ndarray   # int64, one more than rows

    def text(self, row: int) -> bytes:
        return self.data[self.offsets[row]:self.offsets[row + 1]].tobytes()


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = SLICE_BYTES) -> Iterator[Flat]:
    """Cut the batches into slices of at most ``size`` text bytes, or one longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        array = batch.column(column).cast(pa.large_binary())
        _, ends, data = array.buffers()
        ends = np.frombuffer(ends, np.int64)[array.offset:array.offset + len(array) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
        first = 0
        while first < len(array):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + size, "right")) - 1)
            yield Flat(batch.slice(first, last - first), data[ends[first]:ends[last]],
                       ends[first:last + 1] - ends[first])
            first = last


def kind_changes(data: np.ndarray) -> np.ndarray:
    """Mask of the bytes at which ASCII letters, digits and marks take turns.

    There every split pattern for tokens breaks; an apostrophe may belong to the letters
    that follow it, so there is no change after one.
    """
    kind = KIND[data]
    change = np.zeros(len(data), bool)
    change[1:] = (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0) & (data[:-1] != 39)
    return change


class Words(NamedTuple):
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray     # index of each row's first word; one more than rows


def words(flat: Flat, cuts: np.ndarray | None = None, inside: np.ndarray | None = None) -> Words:
    """Spans of the words of each row, cut also where ``cuts`` is set.

    ``inside`` may say of each byte whether it belongs to a word, in place of white space.
    """
    word = ~SPACE[flat.data] if inside is None else inside
    edge = flat.offsets[(flat.offsets > 0) & (flat.offsets < len(word))]
    before = np.concatenate(([False], word[:-1])) if len(word) else word
    before[edge] = False
    if cuts is not None:
        before &= ~cuts
    starts = np.flatnonzero(word & ~before)
    after = np.concatenate((word[1:], [False])) if len(word) else word
    after[edge - 1] = False
    if cuts is not None:
        after[:-1] &= ~cuts[1:]
    return Words(starts, np.flatnonzero(word & ~after) + 1, np.searchsorted(starts, flat.offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 1024), _BASE)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
    return _powers


def hash_words(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word that begins at ``starts`` (white space counts nothing)."""
    if not len(starts):
        return np.empty(0, np.uint64)
    return hash_spans(_BYTE[data[starts[0]:]], starts - starts[0])


def hash_spans(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Polynomial hashes of the spans that begin at ``starts`` and reach to the next one."""
    sizes = np.diff(starts, append=len(values))
    place = np.arange(len(values)) - np.repeat(starts, sizes)
    return mix(np.add.reduceat(values * powers(int(sizes.max()))[place], starts))


def byte_values(data: np.ndarray) -> np.ndarray:
    """Random 64-bit values of bytes, all of them, for :func:`hash_spans`."""
    return mix(data.astype(np.uint64) + np.uint64(1))


def shingle(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of each run of ``size`` consecutive values (none if there are fewer)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total += hashes[k:k + n] * _STEPS[k]
    return mix(total)


def gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices of the spans ``[start, start + size)``, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)
