"""Fill-in-the-middle training texts, rearranged as seekable compressed frames.

A text is stored as independent Zstandard frames of a limited number of characters (code
points), with the number of characters up to the end of each.  A cut then concerns one
frame: only frames with a cut are decompressed and packed anew, all others move as they
are.  Digests read one frame after another, so no task needs a whole text at once.
Frames joined together are an ordinary Zstandard file.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, functions as F

from tagweave.llm.textbatch import texts

FRAME_CHARS = 1 << 16
MARKS = {"prefix": b"<P>", "middle": b"<M>", "suffix": b"<S>"}
FORMS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
PLAIN = "plain"

_packer, _unpacker = zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()
FRAMES = "frames array<binary>, ends array<bigint>"
CHOICES = "n bigint, form string, prefix_chars bigint, middle_chars bigint"


def pack(text: bytes) -> bytes:
    return _packer.compress(text)


def unpack(frame: bytes) -> bytes:
    return _unpacker.decompress(frame)


PACKED_MARKS = {part: pack(mark) for part, mark in MARKS.items()}


def char_places(text: bytes) -> np.ndarray:
    """Where each character of UTF-8 text begins, and the end of the text."""
    data = np.frombuffer(text, np.uint8)
    places = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    places[0] = 0
    return places


class FrameReader:
    """Characters of a stored text by their place; the frame read last stays open."""

    def __init__(self, frames: list[bytes], ends: list[int]):
        self.frames, self.ends = frames, ends
        self.open, self.text, self.places = -1, b"", None

    def frame(self, number: int) -> bytes:
        if self.open != number:
            self.open, self.text, self.places = number, unpack(self.frames[number]), None
        return self.text

    def cut(self, start: int, end: int) -> Iterator[tuple[bytes, int]]:
        """Frames with the characters from ``start`` to ``end``, and how many each has."""
        number = bisect_right(self.ends, start)
        while start < end:
            first, last = self.ends[number - 1] if number else 0, self.ends[number]
            stop = min(end, last)
            if (start, stop) == (first, last):
                yield self.frames[number], stop - start
            else:
                text = self.frame(number)
                if self.places is None:
                    self.places = char_places(text)
                yield pack(text[self.places[start - first]:self.places[stop - first]]), stop - start
            start, number = stop, number + 1


FRAME_FIELDS = [("frames", pa.list_(pa.binary())), ("ends", pa.list_(pa.int64()))]


def frame_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                frame_chars: int = FRAME_CHARS) -> DataFrame:
    """``(id, marked, frames, ends)``: each text in frames of at most ``frame_chars`` characters.

    ``ends`` counts the characters up to the end of each frame.  A null or empty text has
    no frames.  ``marked`` says whether the text contains one of the marks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frames, ends = [], []
            for text in batch.column("text"):
                text = text.as_py()
                places = char_places(text) if text else np.zeros(1, int)
                firsts = range(0, len(places) - 1, frame_chars)
                stops = [min(first + frame_chars, len(places) - 1) for first in firsts]
                frames.append([pack(text[places[a]:places[b]]) for a, b in zip(firsts, stops)])
                ends.append(stops)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("marked"),
                 *(pa.array(c, t) for c, (_, t) in zip((frames, ends), FRAME_FIELDS))], ["id", "marked", "frames", "ends"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    marked = F.lit(False)
    for mark in MARKS.values():
        marked |= text.contains(mark.decode())
    rows = texts(docs, id_col, text_col, marked.alias("marked"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, marked boolean, {FRAMES}")


def draws(key: Column, seed: int) -> list[Column]:
    """Four random numbers below 2^32 that depend on the seed and the key alone; a null key is empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("bigint") for k in range(4)]


def choose_cuts(framed: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Add ``n, form, prefix_chars, middle_chars`` to framed texts.

    Both cuts may lie at any place, ends included.  Texts stay plain if they are empty,
    contain a mark, or belong to the ``plain_percent`` that training needs unchanged; then
    the sizes are null.  Of the others, ``suffix_first_percent`` begin with the suffix.
    """
    one, two, kind, order = draws(F.col("id"), seed)
    n = F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(0)).cast("bigint")
    plain = (n == 0) | F.col("marked") | (kind % 100 >= 100 - plain_percent)
    cuts = one % (n + 1), two % (n + 1)
    first, last = F.least(*cuts), F.greatest(*cuts)
    return framed.select(
        "id", n.alias("n"),
        F.when(plain, PLAIN).when(order % 100 < suffix_first_percent, "spm").otherwise("psm").alias("form"),
        F.when(~plain, first).alias("prefix_chars"), F.when(~plain, last - first).alias("middle_chars"), "frames", "ends")


def rearrange(frames: list[bytes], ends: list[int], form: str, prefix: int, middle: int) -> tuple[list[bytes], list[int]]:
    """Frames of a text with its parts in the order of ``form``, a mark before each."""
    source, n = FrameReader(frames, ends), ends[-1]
    spans = {"prefix": (0, prefix), "middle": (prefix, prefix + middle), "suffix": (prefix + middle, n)}
    out, stops, size = [], [], 0
    for part in FORMS[form]:
        for frame, chars in ((PACKED_MARKS[part], len(MARKS[part])), *source.cut(*spans[part])):
            size += chars
            out.append(frame)
            stops.append(size)
    return out, stops


def restored(frames: list[bytes], form: str) -> Iterator[bytes]:
    """The original text, frame after frame, from a rearranged one.

    Each part begins with a frame that holds its mark alone; no other frame can, since
    texts with marks are never rearranged.
    """
    if form == PLAIN:
        yield from map(unpack, frames)
        return
    names = {mark: part for part, mark in MARKS.items()}
    parts: dict[str, list[bytes]] = {}
    for frame in frames:
        name = names.get(unpack(frame)) if zstandard.frame_content_size(frame) == 3 else None
        if name:
            here = parts.setdefault(name, [])
        else:
            here.append(frame)
    for part in MARKS:
        yield from map(unpack, parts[part])


def digest(pieces: Iterable[bytes]) -> str:
    sha = hashlib.sha256()
    for piece in pieces:
        sha.update(piece)
    return sha.hexdigest()


def fill_in_middle(chosen: DataFrame) -> DataFrame:
    """Rearranged texts ``(id, n, form, prefix_chars, middle_chars, frames, ends)``."""
    schema = f"id {chosen.schema['id'].dataType.simpleString()}, {CHOICES}, {FRAMES}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [(frames, ends) if form == PLAIN else rearrange(frames, ends, form, prefix, middle)
                   for frames, ends, form, prefix, middle in zip(*(batch.column(c).to_pylist() for c in (
                       "frames", "ends", "form", "prefix_chars", "middle_chars")))]
            columns = zip(*out) if out else ([], [])
            yield pa.RecordBatch.from_arrays(batch.columns[:5] + [pa.array([*c], t) for c, (_, t) in zip(columns, FRAME_FIELDS)],
                                             batch.schema.names)

    return chosen.select("id", "n", "form", "prefix_chars", "middle_chars", "frames", "ends").mapInArrow(run, schema)


def text_digests(made: DataFrame) -> DataFrame:
    """Replace the frames by ``output_sha256``, and ``restored_sha256`` of the text rebuilt from them."""
    schema = (f"id {made.schema['id'].dataType.simpleString()}, {CHOICES}, output_sha256 string, restored_sha256 string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [*zip(batch.column("frames").to_pylist(), batch.column("form").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                batch.columns[:5] + [pa.array([digest(map(unpack, f)) for f, _ in rows], pa.string()),
                                     pa.array([digest(restored(f, form)) for f, form in rows], pa.string())],
                [*batch.schema.names[:5], "output_sha256", "restored_sha256"])

    return made.mapInArrow(run, schema)


def plain_texts(framed: DataFrame) -> DataFrame:
    """``(id, text)`` of texts in frames."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = [b"".join(map(unpack, f)) for f in batch.column("frames").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(text, pa.binary()).cast(pa.string())], ["id", "text"])

    return framed.select("id", "frames").mapInArrow(run, f"id {framed.schema['id'].dataType.simpleString()}, text string")
