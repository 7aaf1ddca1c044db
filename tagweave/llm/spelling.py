"""Spelling variants: rare words that differ from a frequent one by a single character.

A word's letters, each counted as often as it occurs, form a binary vector.  One inserted,
deleted or replaced character changes at most two places of it.  So if the alphabet is
dealt into four parts, two parts of both words hold the same letters: words are joined on
every choice of two parts (partition and enumerate).  Such an edit also leaves the first
or the second half of a word alone, which is part of the key and keeps words of the same
letters apart.  Pairs that meet are verified by their edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tagweave.llm.textbatch import KIND, LOWER, byte_values, hash_spans, slices, texts, words
from tagweave.plans.common import materialize, stored_result

MIN_LETTERS, MIN_COUNT, RATIO = 6, 5, 5
PARTS, DIFFERENT = 4, 2
#: Frequent letters of European languages first; dealt in turn, so that parts hold similar shares of a text.
ALPHABET = "enaotirhsulcdfgbmzwyvpkjxq"


def letter_bytes(data: np.ndarray) -> np.ndarray:
    """Mask of the UTF-8 bytes of A-Z, a-z and U+00C0 to U+00FF, whose first byte is C3."""
    high = data == 0xC3
    mask = (KIND[data] == 1) | high
    mask[1:] |= high[:-1]
    return mask


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(word, n)``: runs of letters in all whole texts, A-Z as a-z; null texts have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for flat in slices(batches):
            inside, data = letter_bytes(flat.data), LOWER[flat.data]
            spans = words(flat, inside=inside)
            if not len(spans.starts):
                continue
            values = byte_values(data)
            values[~inside] = 0
            hashes = hash_spans(values[spans.starts[0]:], spans.starts - spans.starts[0])
            _, first, n = np.unique(hashes, return_index=True, return_counts=True)
            raw = data.tobytes()
            found = [raw[a:b] for a, b in zip(spans.starts[first].tolist(), spans.ends[first].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()).cast(pa.string()), pa.array(n)], ["word", "n"])

    only_text = docs.select(F.lit(0).alias("id"), F.col(text_col).alias("text"))
    counted = texts(only_text, "id").mapInArrow(run, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def letters_of_part(letters: Column, part: int) -> Column:
    """Those of the sorted letters that belong to one part of the alphabet."""
    def chosen(letter: Column) -> Column:
        place = F.position(letter, F.lit(ALPHABET))
        return F.when(place > 0, place).otherwise(F.ascii(letter)) % PARTS == part
    return F.array_join(F.filter(letters, chosen), "")


def with_signatures(counts: DataFrame) -> DataFrame:
    """One row per word and ``key``; two words share a key if one edit turns one into the other."""
    size = F.length("word")
    # The shorter of two words may have one letter less, and its half counts for both.
    halves = F.array_distinct(F.array(F.floor(size / 2), F.floor((size - 1) / 2)).cast("array<int>"))
    sides = F.flatten(F.transform(halves, lambda h: F.array(
        F.concat(F.lit("<"), F.substring("word", F.lit(1), h)), F.concat(F.lit(">"), F.substring("word", size - h + 1, h)))))
    letters = counts.select("word", "n", F.array_sort(F.split("word", "")).alias("letters"), sides.alias("sides"))
    parts = letters.select("word", "n", "sides", F.array(*[
        letters_of_part(F.col("letters"), k) for k in range(PARTS)]).alias("parts"))
    kept = parts.select("word", "n", "sides", F.explode(F.array(*[
        F.concat_ws(" ", F.lit(str(k)), *(F.col("parts")[p] for p in choice))
        for k, choice in enumerate(combinations(range(PARTS), PARTS - DIFFERENT))])).alias("kept"))
    return kept.select("word", "n", "kept", F.explode("sides").alias("side")).select("word", "n", F.xxhash64("side", "kept").alias("key"))


def near_words(counts: DataFrame) -> DataFrame:
    """``(word, other, other_n)`` for all pairs of words one edit apart, in both directions."""
    keyed = with_signatures(counts)
    # Spark takes the many keys of a word for as small as the word and would broadcast them.
    a, b = keyed.alias("a"), keyed.alias("b").hint("merge")
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.word") < F.col("b.word"))
                   & (F.levenshtein("a.word", "b.word", 1) == 1)).select(
        F.col("a.word").alias("x"), F.col("a.n").alias("xn"), F.col("b.word").alias("y"), F.col("b.n").alias("yn")).distinct()
    return pairs.select(F.inline(F.array(
        F.struct(F.col("x").alias("word"), F.col("y").alias("other"), F.col("yn").alias("other_n")),
        F.struct(F.col("y").alias("word"), F.col("x").alias("other"), F.col("xn").alias("other_n")))))


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where each word of ``(word, form)`` ends if one form leads to the next.

    Every round doubles how far a word looks ahead.  Forms may not lead in a circle.
    """
    roots, moved = forms.select("word", F.col("form").alias("root")), True
    while moved:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = materialize(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        roots, moved = step.select("word", "root"), not step.filter("moved").isEmpty()
    return roots


@stored_result("spelling")
def spelling_variants(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS,
                      min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for each word of some length and frequency.

    ``n_near`` counts the listed words that are one edit away.  The most frequent of them
    (of equals, the first in code-point order) is the word's ``form`` if it occurs at least
    ``ratio`` times as often; else ``form`` is null.  ``root`` is where the forms end.
    """
    if ratio < 2:
        raise ValueError("a form must occur at least twice as often, or forms could lead in a circle")
    counts = materialize(word_counts(docs, text_col).filter((F.length("word") >= min_letters) & (F.col("n") >= min_count)), "words")
    near = near_words(counts).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    often = -F.col("best.less") >= ratio * F.col("n")
    found = materialize(counts.join(near, "word", "left").select(
        "word", F.when(often, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(often, -F.col("best.less")).alias("form_n")), "near_words")
    roots = last_forms(found.filter("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
