"""License notices in texts, also when misspelt or wrapped over lines.

A notice that occurs with at most k edits contains one of its k + 1 pieces unchanged.  So
one pass over all texts looks for the exact pieces of all notices; where one is found, a
fuzzy pattern verifies the whole notice and counts its edits.  Texts are compared as lower
case words with single spaces, so marks and line breaks between words do not matter.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from tagweave.llm.textbatch import KIND, LOWER, Flat, gather, slices, texts, words

LETTERS_PER_EDIT = 12
SPACE = 32


class Notice(NamedTuple):
    label: str
    text: str          # lower case words with single spaces
    edits: int = 0


#: Names of licenses, which count only as they are.
NAMES = (
    Notice("gpl", "gnu general public license"),
    Notice("apache", "apache license"),
    Notice("cc-by", "cc by"),
    Notice("mit", "mit license"),
)

#: Phrases of public license texts and of the notices that refer to them.
PHRASES = {
    "gpl": ("gnu general public license", "licensed under the gpl", "this program is free software you can redistribute it"),
    "lgpl": ("gnu lesser general public license", "gnu library general public license"),
    "agpl": ("gnu affero general public license",),
    "apache": ("the apache license", "apache license version 2 0", "apache software license"),
    "mit": ("the mit license", "spdx license identifier mit", "permission is hereby granted free of charge to any person"),
    "bsd": ("the bsd license", "redistribution and use in source and binary forms"),
    "isc": ("the isc license", "permission to use copy modify and or distribute this software for any purpose"),
    "mpl": ("mozilla public license",),
    "epl": ("eclipse public license",),
    "cc-by": ("creative commons attribution", "licensed under cc by"),
    "cc-by-nc": ("cc by nc", "creative commons attribution noncommercial"),
    "cc-by-sa": ("cc by sa", "creative commons attribution sharealike"),
    "cc0": ("creative commons zero", "cc0 1 0 universal"),
    "unlicense": ("free and unencumbered software released into the public domain",),
}
NOTICES = NAMES + tuple(Notice(label, text, len(text) // LETTERS_PER_EDIT) for label, found in PHRASES.items() for text in found)

SPAN = "struct<label: string, notice: string, first_word: bigint, last_word: bigint, edits: int, text: string>"
SPAN_TYPE = pa.list_(pa.struct([("label", pa.string()), ("notice", pa.string()), ("first_word", pa.int64()),
                                ("last_word", pa.int64()), ("edits", pa.int32()), ("text", pa.string())]))


class Spaced(NamedTuple):
    """Rows of a slice as lower case words, each with one space after it; every row begins with a space."""
    text: bytes
    words: np.ndarray    # where each word begins
    first: np.ndarray    # index of each row's first word; one more than rows
    rows: np.ndarray     # where each row begins, and the end


def spaced_words(flat: Flat) -> Spaced:
    data = LOWER[flat.data]
    # Letters, digits and all that is not ASCII.
    spans = words(flat, inside=(data >= 128) | (KIND[data] == 1) | (KIND[data] == 2))
    sizes, counts = spans.ends - spans.starts, np.diff(spans.first)
    row = np.repeat(np.arange(len(counts)), counts)
    starts = np.cumsum(sizes) - sizes + np.arange(len(sizes)) + row + 1
    out = np.full(int(sizes.sum()) + len(sizes) + len(counts), SPACE, np.uint8)
    out[gather(starts, sizes)] = data[gather(spans.starts, sizes)]
    lengths = np.concatenate(([0], np.cumsum(sizes)))[spans.first] + spans.first + np.arange(len(spans.first))
    return Spaced(out.tobytes(), starts, spans.first, lengths)


def pieces(notice: Notice) -> list[tuple[int, str]]:
    """Place and text of ``edits + 1`` pieces of about the same length."""
    cuts = [len(notice.text) * k // (notice.edits + 1) for k in range(notice.edits + 2)]
    return [(a, notice.text[a:b]) for a, b in zip(cuts, cuts[1:])]


class Scanner:
    """Finds notices in a slice of texts."""

    def __init__(self, notices: Sequence[Notice]):
        self.notices = notices
        found = defaultdict(list)
        for k, notice in enumerate(notices):
            for place, piece in pieces(notice):
                found[piece.encode().decode("latin-1")].append((k, len(notice.text[:place].encode())))
        self.seeds = ahocorasick.Automaton()
        for piece, uses in found.items():
            self.seeds.add_word(piece, (len(piece), uses))
        self.seeds.make_automaton()
        self.patterns = [regex.compile(rf"(?e)(?<= )(?:{regex.escape(n.text, literal_spaces=True)}){{e<={n.edits}}}(?= )")
                         for n in notices]

    def candidates(self, text: bytes) -> dict[int, list[tuple[int, int]]]:
        """Where each notice would begin, and where the piece of it is that occurs."""
        found = defaultdict(list)
        for last, (size, uses) in self.seeds.iter(text.decode("latin-1")):
            for k, place in uses:
                found[k].append((last + 1 - size - place, last))
        return found

    def scan(self, slice_: Spaced) -> Iterator[tuple[int, int, int, int]]:
        """Notice, start, end and edits of every occurrence; places are those of bytes."""
        text = slice_.text
        for k, hits in self.candidates(text).items():
            notice, size = self.notices[k], len(self.notices[k].text.encode())
            if not notice.edits:
                yield from ((k, start, start + size, 0) for start, _ in hits
                            if text[start - 1] == SPACE and text[start + size] == SPACE)
                continue
            # Each edit moves the rest by one character of up to four bytes; the spaces around a match count too.
            slack, done = 4 * notice.edits + 1, 0
            row = np.searchsorted(slice_.rows, [hit for _, hit in hits], "right") - 1
            for (start, _), begin, end in sorted(zip(hits, slice_.rows[row].tolist(), slice_.rows[row + 1].tolist())):
                low, high = max(begin, start - slack, done), min(end, start + size + slack)
                while low < high and text[low] & 0xC0 == 0x80:
                    low += 1
                window = text[low:max(low, high)].decode(errors="ignore")
                for match in self.patterns[k].finditer(window):
                    first = low + len(window[:match.start()].encode())
                    done = first + len(match[0].encode())
                    yield k, first, done, sum(match.fuzzy_counts)


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``(id, n_words, spans)``: the notices in each whole text, in their order.

    A span names its label and notice, its first and last word (from 0), the edits between
    notice and text, and the text itself as lower case words.  Spans of different notices
    may overlap.  Null and empty texts have no words and no spans.
    """
    labels, wanted = [n.label for n in notices], tuple(notices)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(wanted)
        for flat in slices(batches):
            spaced = spaced_words(flat)
            spans: list[list[dict]] = [[] for _ in range(flat.rows.num_rows)]
            for k, start, end, edits in sorted(scanner.scan(spaced), key=lambda s: s[1:3] + s[:1]):
                row = int(np.searchsorted(spaced.rows, start, "right")) - 1
                first, last = np.searchsorted(spaced.words, (start, end)) - spaced.first[row]
                spans[row].append({"label": labels[k], "notice": wanted[k].text, "first_word": int(first),
                                   "last_word": int(last) - 1, "edits": edits, "text": spaced.text[start:end].decode()})
            yield pa.RecordBatch.from_arrays([flat.rows.column("id"), pa.array(np.diff(spaced.first), pa.int64()),
                                              pa.array(spans, SPAN_TYPE)], ["id", "n_words", "spans"])

    rows = texts(docs, id_col, text_col)
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n_words bigint, spans array<{SPAN}>")


def license_labels(scanned: DataFrame) -> DataFrame:
    """One row of labels per text from the result of :func:`scan_licenses` with all ``NOTICES``.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` concern the exact license
    names; ``labels`` those of all notices, and ``score`` is the likeness of the best one.
    """
    names = [n.text for n in NAMES]
    # A name may also be a notice that permits edits; then only one of the two spans counts as the name.
    exact = F.array_distinct(F.filter("spans", lambda s: (s["edits"] == 0) & s["notice"].isin(names)))
    starts = F.transform(exact, lambda s: s["first_word"])
    joined = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    like = F.transform("spans", lambda s: 1 - s["edits"] / F.length(s["notice"]))
    return scanned.select("id", "n_words", F.size(exact).cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"),
                          F.array_max(starts).alias("last_word"), joined(exact).alias("base_labels"),
                          joined(F.col("spans")).alias("labels"), F.coalesce(F.array_max(like), F.lit(0.0)).alias("score"), "spans")
