"""Duplicate lines of a corpus, exact ones and those within a few edited characters.

Two lines within ``EDITS`` edits share a segment: cut the shorter into one segment more than
there may be edits, and one of them stands unchanged in the other, hardly shifted.  Lines
therefore meet under hashes of their length, segment number and text at the few places that
count.  Letter histograms then rule out nearly all lines that merely share a segment, and a
bit-parallel edit distance within a narrow band decides about the rest.  Only hashes are
shuffled until then; texts follow for the lines that are left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tagweave.llm.components import components
from tagweave.llm.ngram_join import runs
from tagweave.llm.textbatch import SPACE, Flat, byte_values, mix, powers, slices, texts
from tagweave.plans.common import materialize, stored_result

EDITS = 2
#: Shorter lines have duplicates only where they are equal.
MIN_CHARS = 30
#: Keys shared by more lines are divided before lines are compared.
MANY_LINES = 256
_PLACES = np.arange(0, 64, 4).astype(np.uint64)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_back = np.ones(1, np.uint64)
_VALUES = byte_values(np.arange(256, dtype=np.uint8))
#: Each low byte half counts in one of four 16-bit lanes of one of four sums.
_HALVES = np.arange(256, dtype=np.uint64) & np.uint64(15)
_LANES = [np.where(_HALVES // np.uint64(4) == k, np.uint64(1) << (_HALVES % np.uint64(4) * np.uint64(16)), np.uint64(0))
          for k in range(4)]
#: Slices of this size keep the arrays made from them in a processor's cache.
LINE_SLICE = 256 << 10


def line_spans(flat: Flat) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, number, start and end of each line that holds more than white space."""
    data, n = flat.data, len(flat.data)
    opens = np.zeros(n + 1, bool)
    opens[flat.offsets[:-1]] = True
    opens[1:] |= data == 10
    starts = np.flatnonzero(opens[:n])
    owner = np.searchsorted(flat.offsets, starts, "right") - 1
    ends = np.append(starts[1:], n)
    ends = ends - (data[ends - 1] == 10) if len(ends) else ends
    number = np.arange(len(starts)) - np.searchsorted(owner, owner)
    seen = np.concatenate(([0], np.cumsum(~SPACE[data])))
    full = seen[ends] > seen[starts]
    return owner[full], number[full], starts[full], ends[full]


class Spans:
    """Hashes of any spans of ``data`` from one pass over its bytes."""

    def __init__(self, data: np.ndarray):
        global _back
        n = len(data)
        if len(_back) <= n:
            _back = np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(n, _INVERSE))), dtype=np.uint64)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_VALUES[data] * powers(n)[:n], out=self.sums[1:])

    def hash(self, starts: np.ndarray, ends: np.ndarray, salt: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _back[starts] + mix(salt.astype(np.uint64)))

    def lines(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self.hash(starts, ends, ends - starts)


def probes(edits: int) -> Iterator[tuple[int, int, int]]:
    """Length difference, segment and shift under which a line looks for a shorter one."""
    for shorter in range(edits + 1):
        for part in range(edits + 1):
            for shift in range(-part, part + 1):
                if abs(shift - shorter) <= edits - part:
                    yield shorter, part, shift


def characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each character of UTF-8 data begins, and the end; how many begin before each byte, and in all."""
    lead = (data & 0xC0) != 0x80
    return np.append(np.flatnonzero(lead), len(data)), np.concatenate(([0], np.cumsum(lead)))


def segment_keys(spans: Spans, places: np.ndarray, starts: np.ndarray, ends: np.ndarray, edits: int) -> np.ndarray:
    """One column of keys for each probe; a line's own segments are among them.

    Lines are given by their characters, which begin at ``places``.
    """
    keys = []
    for shorter, part, shift in probes(edits):
        length = ends - starts - shorter
        first, last = (length * k // (edits + 1) for k in (part, part + 1))
        a = np.clip(starts + first + shift, starts, ends)
        b = np.clip(starts + last + shift, a, ends)
        keys.append(spans.hash(places[a], places[b], length * (edits + 1) + part))
    return np.stack(keys, 1)


def letter_counts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sixteen counts of low halves of characters per line, each modulo 16, packed in 64 bits."""
    packed = np.zeros(len(starts), np.uint64)
    for k in range(0, 16, 4):
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_LANES[k // 4][data], out=sums[1:])
        four = sums[ends] - sums[starts]
        for lane in range(4):
            packed |= (four >> np.uint64(16 * lane) & np.uint64(15)) << np.uint64(4 * (k + lane))
    for i in np.flatnonzero(ends - starts >= 1 << 16):  # too long for sums of 16 bits
        counts = np.bincount(data[starts[i]:ends[i]] & 15, minlength=16) & 15
        packed[i] = sum(int(c) << (4 * k) for k, c in enumerate(counts))
    return packed


def counts_near(a: np.ndarray, b: np.ndarray, edits: int) -> np.ndarray:
    """False where the letter counts differ more than that many edits can explain."""
    gap = ((np.atleast_1d(a)[:, None] >> _PLACES) - (np.atleast_1d(b)[:, None] >> _PLACES)) & np.uint64(15)
    return np.minimum(gap, np.uint64(16) - gap).sum(1) <= 2 * edits


def code_points(line: bytes) -> np.ndarray:
    if line.isascii():
        return np.frombuffer(line, np.uint8)
    return np.frombuffer(line.decode(errors="replace").encode("utf-32-le"), np.int32)


def within_edits(left: list[bytes], right: list[bytes], edits: int) -> np.ndarray:
    """Whether each pair of lines is within ``edits`` edits.

    For each number of edits a bit mask holds the diagonals that can be reached, from
    ``edits`` below the main one to ``edits`` above.  All pairs advance together.
    """
    out = np.zeros(len(left), bool)
    order = np.argsort(np.fromiter(map(len, left), np.int64, len(left)), kind="stable")
    for part in np.split(order, range(2048, len(order), 2048)):
        a, b = [code_points(left[i]) for i in part], [code_points(right[i]) for i in part]
        n, m = (np.fromiter(map(len, x), np.int64, len(part)) for x in (a, b))
        width = int(max(n.max(initial=0), m.max(initial=0))) + 2 * edits + 1
        x, y = np.full((width, len(part)), -1, np.int32), np.full((width + 2 * edits, len(part)), -2, np.int32)
        for i, (p, q) in enumerate(zip(a, b)):
            x[:len(p), i] = p
            y[edits:edits + len(q), i] = q
        reach = [np.full(len(part), sum(1 << (edits + k) for k in range(e + 1)), np.int64) for e in range(edits + 1)]
        full, gap = (1 << (2 * edits + 1)) - 1, m - n
        close = np.abs(gap) <= edits
        bit = np.where(close, 1 << np.where(close, gap + edits, 0), 0)
        out[part[n == 0]] = m[n == 0] <= edits
        for i in range(int(n.max(initial=0))):
            match = np.zeros(len(part), np.int64)
            for d in range(2 * edits + 1):
                match |= (x[i] == y[i + d]).astype(np.int64) << d
            now = [reach[0] & match]
            for e in range(1, edits + 1):
                now.append(((reach[e] & match) | reach[e - 1] | (reach[e - 1] >> 1) | (now[e - 1] << 1)) & full)
            reach = now
            if not i % 16 and not reach[edits].any():
                break
            end = n == i + 1
            if end.any():
                out[part[end]] = (reach[edits] & bit)[end] > 0
    return out


def distinct_rows(rows: pa.RecordBatch) -> pa.RecordBatch:
    """The rows in order of key and line, each pair of them once."""
    key, line = rows.column("key").to_numpy(), rows.column("line").to_numpy()
    order = np.lexsort((line, key))
    key, line = key[order], line[order]
    return rows.take(pa.array(order[np.append(True, (key[1:] != key[:-1]) | (line[1:] != line[:-1]))[:len(order)]]))


def close_pairs(keys: np.ndarray, letters: np.ndarray, edits: int,
                wanted: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows with equal keys and near letter counts; all keys advance together.

    Rows are sorted by key.  Neighbours come first, then rows at growing distance;
    ``wanted`` says which pairs are still of interest at that time.
    """
    bounds = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
    ends = np.repeat(bounds[1:], np.diff(bounds))
    rows, distance = np.arange(len(keys)), 0
    while len(rows):
        distance += 1
        rows = rows[rows + distance < ends[rows]]
        pair = rows[wanted(rows, rows + distance)]
        pair = pair[counts_near(letters[pair], letters[pair + distance], edits)]
        if len(pair):
            yield pair, pair + distance


def divide(keys: np.ndarray, lines: np.ndarray, letters: np.ndarray, edits: int) -> tuple[np.ndarray, ...]:
    """Replace keys with many lines by finer ones that lines within ``edits`` edits still share.

    So many edits change ``2 * edits`` of the sixteen letter counts at most.  With the counts
    cut into one part more than that, near lines agree in at least one whole part.
    """
    bounds = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
    sizes = np.diff(bounds)
    many = np.repeat(sizes > MANY_LINES, sizes)
    if not many.any():
        return keys, lines, letters
    parts = 2 * edits + 1
    finer = [keys[~many]]
    for part in range(parts):
        mask = sum(15 << (4 * k) for k in range(part, 16, parts))
        finer.append(mix(mix(keys[many].view(np.uint64) + np.uint64(part + 1)) + (letters[many] & np.uint64(mask))).view(np.int64))
    keys = np.concatenate(finer)
    lines, letters = (np.concatenate((x[~many], np.tile(x[many], parts))) for x in (lines, letters))
    order = np.lexsort((lines, keys))
    return keys[order], lines[order], letters[order]


def connect(keys: np.ndarray, letters: np.ndarray, bodies: list[bytes], edits: int) -> tuple[list[int], list[int]]:
    """Links between rows with equal keys: enough of them to connect all near lines."""
    parent, held = np.arange(len(keys)), []
    a, b = [], []

    def settle() -> None:
        nonlocal parent
        i, j = (np.concatenate(x) for x in zip(*held))
        held.clear()
        apart = parent[i] != parent[j]
        i, j = i[apart], j[apart]
        near = within_edits([bodies[k] for k in i], [bodies[k] for k in j], edits)
        for x, y in zip(i[near].tolist(), j[near].tolist()):
            u, v = x, y
            while parent[u] != u:
                u = parent[u]
            while parent[v] != v:
                v = parent[v]
            if u != v:
                parent[max(u, v)] = min(u, v)
                a.append(x)
                b.append(y)
        while (parent[parent] != parent).any():
            parent = parent[parent]

    for n, pair in enumerate(close_pairs(keys, letters, edits, lambda i, j: parent[i] != parent[j])):
        held.append(pair)
        if n < 2 or sum(len(i) for i, _ in held) >= 4096:
            settle()
    if held:
        settle()
    return a, b


def near_lines(rows: DataFrame, edits: int) -> DataFrame:
    """Edges ``(a, b)`` that connect different lines within ``edits`` edits."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for flat in slices(batches, size=LINE_SLICE):
            _, _, starts, ends = line_spans(flat)
            spans = Spans(flat.data)
            lines, first = np.unique(spans.lines(starts, ends), return_index=True)
            places, count = characters(flat.data)
            starts, ends = count[starts[first]], count[ends[first]]
            long = ends - starts >= MIN_CHARS
            lines, starts, ends = lines[long], starts[long], ends[long]
            if len(lines):
                keys = segment_keys(spans, places, starts, ends, edits)
                signs = flat.data[places[1:] - 1]  # the last byte stands for its character
                spread = lambda x: pa.array(np.repeat(x, keys.shape[1]).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.ravel().view(np.int64)), spread(lines), spread(letter_counts(signs, starts, ends))],
                    ["key", "line", "letters"])

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(map(distinct_rows, batches), "key"):
            table = distinct_rows(table.combine_chunks().to_batches()[0])
            key, line, letters = (table.column(c).to_numpy() for c in ("key", "line", "letters"))
            letters = letters.view(np.uint64)
            key, line, letters = divide(key, line, letters, edits)
            near = np.zeros(len(key), bool)
            for i, j in close_pairs(key, letters, edits, lambda i, j: ~(near[i] & near[j])):
                near[i] = near[j] = True
            yield pa.RecordBatch.from_arrays([pa.array(key[near]), pa.array(line[near]), pa.array(letters[near].view(np.int64))],
                                             ["key", "line", "letters"])

    def bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for flat in slices(batches, size=LINE_SLICE):
            _, _, starts, ends = line_spans(flat)
            lines, first = np.unique(Spans(flat.data).lines(starts, ends), return_index=True)
            raw = flat.data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(lines.view(np.int64)),
                 pa.array([raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())], pa.binary())], ["line", "body"])

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, "key"):
            key, line, body = table.column("key").to_numpy(), table.column("line").to_numpy(), table.column("body").to_pylist()
            a, b = connect(key, table.column("letters").to_numpy().view(np.uint64), body, edits)
            yield pa.RecordBatch.from_arrays([pa.array(line[a], pa.int64()), pa.array(line[b], pa.int64())], ["a", "b"])

    def by_key(df: DataFrame) -> DataFrame:
        return df.repartition("key").sortWithinPartitions("key")

    keyed = by_key(rows.mapInArrow(entries, "key bigint, line bigint, letters bigint"))
    found = materialize(keyed.mapInArrow(candidates, "key bigint, line bigint, letters bigint"), "line-candidates")
    wanted = materialize(found.select("line").distinct(), "line-wanted")  # stored, so that Spark knows its size
    body = rows.mapInArrow(bodies, "line bigint, body binary").join(wanted, "line").dropDuplicates(["line"])
    return by_key(found.join(body, "line").select("key", "line", "letters", "body")).mapInArrow(verified, "a bigint, b bigint")


@stored_result("line-duplicates")
def duplicate_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", edits: int = EDITS) -> DataFrame:
    """``(id, n_lines, duplicates)`` of every document.

    Lines linked by chains of near ones form a class; its first line, by id and then by
    number, stays, and ``duplicates`` lists all others as ``(line, first_id)``.  ``n_lines``
    counts lines with more than white space; the others are never duplicates.  Null and
    empty texts have no lines.  Rows with the same id count as one document, whose lines with
    the same number count once.
    """
    rows = texts(docs, id_col, text_col).filter("id is not null")

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for flat in slices(batches, size=LINE_SLICE):
            owner, number, starts, ends = line_spans(flat)
            yield pa.RecordBatch.from_arrays(
                [flat.rows.column("id").cast(pa.int64()).take(pa.array(owner)), pa.array(number.astype(np.int32)),
                 pa.array(Spans(flat.data).lines(starts, ends).view(np.int64))], ["id", "number", "line"])

    classes = components(near_lines(rows, edits), "line-classes").select(F.col("node").alias("line"), "root")
    lines = rows.mapInArrow(places, "id bigint, number int, line bigint").join(classes, "line", "left").select(
        "id", "number", F.coalesce("root", "line").alias("line"))
    lines = materialize(lines, "line-places")
    first = materialize(lines.groupBy("line").agg(F.min(F.struct("id", "number")).alias("first"), F.count("*").alias("n")).filter(
        "n > 1").select("line", "first"), "line-firsts")
    copied = lines.join(first, "line", "left").select("id", "number", F.when(
        F.struct("id", "number") != F.col("first"), F.struct(F.col("number").alias("line"), F.col("first.id").alias("first_id"))).alias("copy"))
    found = copied.groupBy("id").agg(F.size(F.collect_set("number")).cast("bigint").alias("n_lines"), F.sort_array(F.collect_set("copy")).alias("duplicates"))
    return rows.select("id").join(found, "id", "left").select(
        "id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce("duplicates", F.array().cast("array<struct<line:int,first_id:bigint>>")).alias("duplicates"))


def without_duplicates(docs: DataFrame, duplicates: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without their duplicate lines; those that lose every line are dropped."""
    found = duplicates.filter(F.size("duplicates") > 0).dropDuplicates(["id"]).select(
        F.col("id").alias(id_col), F.struct(F.col("duplicates.line").alias("lines"), F.size("duplicates").alias("n"), "n_lines").alias("_copies"))
    left = F.array_join(F.filter(F.split(F.col(text_col), "\n"), lambda x, i: ~F.array_contains("_copies.lines", i)), "\n")
    kept = docs.join(found, id_col, "left").filter("_copies is null or _copies.n < _copies.n_lines")
    return kept.withColumn(text_col, F.when(F.col("_copies").isNull(), F.col(text_col)).otherwise(left)).select(docs.columns)
