"""Quality rules: repetition counts and divergence from what a language normally looks like.

A document's histograms of character classes and of common words are compared with those
of each language by Jensen-Shannon distance.  Text far from every language is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tagweave.llm.textbatch import (KIND, LOWER, SPACE, Flat, Words, byte_values, hash_spans, hash_words,
                                    mix, slices, texts, words)

COMMON_WORDS = 40
MIN_WORDS = 50
MAX_CLASS_DISTANCE = 0.28
MAX_WORD_DISTANCE = 0.45

#: Classes: white space, other ASCII marks, symbols, digits, upper case, lower case, beyond ASCII.
CLASSES = 7
CLASS = np.full(256, 6, np.uint8)
CLASS[:128] = 1
CLASS[SPACE] = 0
SYMBOL = np.zeros(256, bool)
SYMBOL[[*b"#*$%&|<>"]] = True
CLASS[SYMBOL] = 2
CLASS[KIND == 2] = 3
CLASS[65:91] = 4
CLASS[97:123] = 5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def per_row(flat: Flat, mask: np.ndarray) -> np.ndarray:
    """How many bytes of each row the mask selects."""
    return np.diff(np.concatenate(([0], np.cumsum(mask, dtype=np.int64)))[flat.offsets])


def text_counts(flat: Flat, spans: Words) -> list[np.ndarray]:
    """The values named in ``COUNTS`` of each row."""
    rows, data = flat.rows.num_rows, flat.data
    n_words = np.diff(spans.first)
    chars = per_row(flat, ~SPACE[data] & ((data & 0xC0) != 0x80))
    symbols = per_row(flat, SYMBOL[data])

    duplicate = repeated = np.zeros(rows, np.int64)
    if len(spans.starts):
        opens = np.zeros(len(data), bool)
        opens[flat.offsets[:-1][np.diff(flat.offsets) > 0]] = True
        opens[1:] |= data[:-1] == 10
        lines = np.flatnonzero(opens)
        values = byte_values(data)
        values[data == 10] = 0
        owner = np.searchsorted(flat.offsets, lines, "right") - 1
        full = np.diff(np.searchsorted(spans.starts, np.append(lines, len(data)))) > 0
        keys = hash_spans(values, lines) + mix(owner.astype(np.uint64) + np.uint64(1))
        keys, owner = keys[full], owner[full]
        again = np.ones(len(keys), bool)
        again[np.unique(keys, return_index=True)[1]] = False
        duplicate = np.bincount(owner[again], minlength=rows)

        owner = np.repeat(np.arange(rows), n_words)
        hashes = hash_words(data, spans.starts)
        inside = np.flatnonzero(owner[:-2] == owner[2:]) if len(owner) > 2 else np.empty(0, np.int64)
        keys = mix(hashes[inside] + np.uint64(3) * mix(hashes[inside + 1] + np.uint64(5) * mix(
            hashes[inside + 2] + owner[inside].astype(np.uint64))))
        _, back, times = np.unique(keys, return_inverse=True, return_counts=True)
        first = inside[times[back] > 1]
        covered = np.zeros(len(owner), bool)
        for k in range(3):
            covered[first + k] = True
        repeated = np.bincount(owner[covered], minlength=rows)
    return [n_words, chars, symbols, duplicate, repeated]


def class_counts(flat: Flat) -> np.ndarray:
    return np.stack([per_row(flat, CLASS[flat.data] == k) for k in range(CLASSES)], 1)


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2) of each row of ``p`` to each row of ``q``."""
    p = p[:, None] / np.maximum(p.sum(1), 1)[:, None, None]
    q = (q / np.maximum(q.sum(1), 1)[:, None])[None]
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        kl = np.where(p > 0, p * np.log2(p / m), 0).sum(2) + np.where(q > 0, q * np.log2(q / m), 0).sum(2)
    return np.sqrt(np.maximum(kl / 2, 0))


class References(NamedTuple):
    languages: list[str]
    classes: np.ndarray        # language x class, counts
    common: list[np.ndarray]   # hashes of each language's common words, sorted
    words: list[np.ndarray]    # their counts and, last, that of all other words


def fit_references(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                   common: int = COMMON_WORDS) -> References:
    """Histograms of each language over all its texts; rows without a language do not count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for flat in slices(batches):
            lang = np.array(flat.rows.column("lang").to_pylist(), object)
            spans, classes = words(flat), class_counts(flat)
            hashes = hash_words(LOWER[flat.data], spans.starts)
            owner = np.repeat(lang, np.diff(spans.first))
            for name in sorted(set(lang)):
                keys, times = np.unique(hashes[owner == name], return_counts=True)
                own = np.append(classes[lang == name].sum(0), times.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(pa.scalar(name, pa.string()), len(own) + len(keys)), pa.array(np.arange(len(own) + len(keys)) >= len(own)),
                     pa.array(np.concatenate((np.arange(len(own)), keys.view(np.int64)))),
                     pa.array(np.concatenate((own, times)).astype(np.int64))], ["lang", "word", "key", "n"])

    source = texts(labelled.filter(F.col(lang_col).isNotNull()), lang_col, text_col).withColumnRenamed("id", "lang")
    sums = source.mapInArrow(run, "lang string, word boolean, key bigint, n bigint").groupBy(
        "lang", "word", "key").agg(F.sum("n").alias("n"))
    first = Window.partitionBy("lang", "word").orderBy(F.desc("n"), "key")
    # The plain limit lets each task cut its words before they meet.
    top = sums.withColumn("rank", F.row_number().over(first)).filter(
        (F.col("rank") <= max(common, CLASSES + 1)) & (~F.col("word") | (F.col("rank") <= common))).toPandas()
    languages, classes, found, counts = sorted(top.lang.unique()), [], [], []
    for name in languages:
        own = top[top.lang == name]
        sizes = own[~own.word].set_index("key").n.reindex(range(CLASSES + 1), fill_value=0)
        own = own[own.word].assign(key=own.key.astype("uint64")).sort_values("key")
        classes.append(sizes[:CLASSES].to_numpy(float))
        found.append(own.key.to_numpy(np.uint64))
        counts.append(np.append(own.n.to_numpy(float), max(0, sizes[CLASSES] - own.n.sum())))
    return References(languages, np.array(classes).reshape(-1, CLASSES), found, counts)


def word_distances(hashes: np.ndarray, n_words: np.ndarray, refs: References) -> np.ndarray:
    """Distance of each row's common-word histogram to each language's."""
    owner, out = np.repeat(np.arange(len(n_words)), n_words), []
    for common, counts in zip(refs.common, refs.words):
        at = np.searchsorted(common, hashes)
        other = np.ones(len(hashes), bool)
        inside = at < len(common)
        other[inside] = common[at[inside]] != hashes[inside]
        at[other] = len(common)
        size = len(common) + 1
        own = np.bincount(owner * size + at, minlength=len(n_words) * size).reshape(-1, size)
        out.append(js_distance(own.astype(float), counts[None])[:, 0])
    return np.stack(out, 1)


RATED = ("{id}, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
         "base_failed boolean, class_distance double, word_distance double, kept boolean")


def rate_quality(docs: DataFrame, refs: References, id_col: str = "doc_id", text_col: str = "text",
                 max_class: float = MAX_CLASS_DISTANCE, max_word: float = MAX_WORD_DISTANCE,
                 min_words: int = MIN_WORDS) -> DataFrame:
    """Counts, distances and verdict of every row, from its whole text.

    A text fails the base rules if it has fewer than ``min_words`` words (so do null and
    empty texts) or more than half of its words lie in repeated runs of three.  Distances
    are those to the nearest language, and null for texts too short to compare or if no
    language is known; then the base rules alone decide.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for flat in slices(batches):
            spans = words(flat)
            counts = text_counts(flat, spans)
            n_words, repeated = counts[0], counts[4]
            failed = (n_words < min_words) | (100 * repeated > 50 * n_words)
            near = np.full((2, len(n_words)), np.nan)
            if refs.languages:
                near[0] = js_distance(class_counts(flat).astype(float), refs.classes).min(1)
                near[1] = word_distances(hash_words(LOWER[flat.data], spans.starts), n_words, refs).min(1)
                near[:, n_words < min_words] = np.nan
            far = (near[0] > max_class) | (near[1] > max_word)
            yield pa.RecordBatch.from_arrays(
                [flat.rows.column("id"), *(pa.array(c, pa.int64()) for c in counts), pa.array(failed),
                 *(pa.array(x, mask=np.isnan(x)) for x in near), pa.array(~failed & ~far)],
                ["id", *COUNTS, "base_failed", "class_distance", "word_distance", "kept"])

    rows = texts(docs, id_col, text_col)
    return rows.mapInArrow(run, RATED.format(id=f"id {rows.schema['id'].dataType.simpleString()}"))
