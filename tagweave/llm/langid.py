"""Language identification by rank-order profiles.

A profile is a language's most frequent letter n-grams in order of frequency.  A document's
own most frequent n-grams are compared with every profile: each contributes the distance
between its two ranks, or the full profile length where the profile lacks it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tagweave.llm.textbatch import slices, texts

PROFILE_LENGTH = 400
UNKNOWN = "und"
SUMMED = 1_000_000
_LETTER = np.zeros(0x110000, np.uint32)


def letters() -> np.ndarray:
    """Maps code points to their lower-case letter, and all others to 0."""
    if not _LETTER[97]:
        for code in range(0x110000):
            if (sign := chr(code)).isalpha():
                _LETTER[code] = ord(sign.lower()[0])
    return _LETTER


def ngrams(text: bytes) -> np.ndarray:
    """Codes of all runs of one to three letters, where 0 marks a word's edge."""
    points = np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    signs = np.concatenate(([0], letters()[points], [0])).astype(np.uint64)
    signs = signs[(signs > 0) | np.concatenate(([True], signs[:-1] > 0))]
    two = signs[:-1] << np.uint64(21) | signs[1:]
    three = two[:-1] << np.uint64(21) | signs[2:]
    return np.concatenate((signs[signs > 0], two, three[signs[1:-1] > 0]))


def counted(codes: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    if weights is None:
        return np.unique(codes, return_counts=True)
    order = np.argsort(codes, kind="stable")
    codes, weights = codes[order], weights[order]
    first = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1])))
    return codes[first], np.add.reduceat(weights, first)


def ranked(codes: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """The most frequent codes; of equally frequent ones, the smaller first."""
    return codes[np.lexsort((codes, -counts))[:length]]


class Profiles(NamedTuple):
    languages: list[str]
    codes: np.ndarray     # sorted codes that any profile holds
    ranks: np.ndarray     # language x code, the profile length where it is missing


def fit_profiles(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                 length: int = PROFILE_LENGTH) -> Profiles:
    """Count n-grams per language over all rows with a language and keep the most frequent.

    The driver receives ``length`` codes per language, whatever the size of the table.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([k for k, (c, _) in sums.items() for _ in range(len(c))], pa.string()),
                 pa.array(np.concatenate([c for c, _ in sums.values()]).astype(np.int64)),
                 pa.array(np.concatenate([n for _, n in sums.values()]).astype(np.int64))],
                ["lang", "code", "n"])

        for flat in slices(batches):
            found: dict[str, list[np.ndarray]] = {}
            for row, lang in enumerate(flat.rows.column("lang").to_pylist()):
                found.setdefault(lang, []).append(ngrams(flat.text(row)))
            for lang, parts in found.items():
                codes, counts = counted(np.concatenate(parts))
                if lang in sums:
                    codes, counts = counted(np.concatenate((sums[lang][0], codes)),
                                            np.concatenate((sums[lang][1], counts)))
                sums[lang] = codes, counts
            if sum(len(c) for c, _ in sums.values()) > SUMMED:
                yield rows()
                sums.clear()
        if sums:
            yield rows()

    source = texts(labelled.filter(F.col(lang_col).isNotNull()), lang_col, text_col).withColumnRenamed("id", "lang")
    counts = source.mapInArrow(run, "lang string, code bigint, n bigint").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    first = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    top = counts.withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= length).toPandas()
    languages, codes = sorted(top.lang.unique()), np.unique(top.code.to_numpy(np.uint64))
    ranks = np.full((len(languages), len(codes)), length, np.int32)
    ranks[np.searchsorted(languages, top.lang), np.searchsorted(codes, top.code.to_numpy(np.uint64))] = top["rank"] - 1
    return Profiles(languages, codes, ranks)


def predict_language(docs: DataFrame, profiles: Profiles, id_col: str = "doc_id", text_col: str = "text",
                     length: int = PROFILE_LENGTH) -> DataFrame:
    """``(id, lang_pred, score)`` of every row, from its whole text.

    The score is 1 less the mean out-of-place distance as a share of the profile length.
    A text that is null, empty or without a letter is ``und`` with score 0; so is every
    text if there are no profiles.  Of equally near languages the first by name wins.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for flat in slices(batches):
            languages, scores = [], []
            for row in range(flat.rows.num_rows):
                codes = ngrams(flat.text(row))
                if not codes.any() or not profiles.languages:
                    languages.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                codes = ranked(*counted(codes), length)
                at = np.minimum(np.searchsorted(profiles.codes, codes), len(profiles.codes) - 1)
                known = profiles.codes[at] == codes
                ranks = np.where(known, profiles.ranks[:, at], length)
                away = np.where(ranks < length, np.abs(ranks - np.arange(len(codes))), length).sum(1)
                best = int(away.argmin())
                languages.append(profiles.languages[best])
                scores.append(1 - float(away[best]) / (length * len(codes)))
            yield pa.RecordBatch.from_arrays(
                [flat.rows.column("id"), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                ["id", "lang_pred", "score"])

    rows = texts(docs, id_col, text_col)
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double")
