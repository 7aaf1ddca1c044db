"""Byte-pair encoding of many short pieces at once, and byte-level encoding of whole texts.

Pieces of similar length form a padded matrix.  In each round every row merges its
leftmost pair of least rank; rows without such a pair are finished and leave the matrix.
Pair ranks come from a hashed table and are kept beside the ids, so a round looks up only
the two pairs that a merge has made.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tagweave.llm.codes import PieceCodes
from tagweave.llm.textbatch import (SPACE, byte_values, gather, hash_spans, kind_changes, slices,
                                     texts)

#: How byte-level vocabularies split text: contractions, letters, digits, other marks, white space.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: White space beyond ASCII, and none of the bytes that begin it occur in other white space.
OTHER_SPACE = regex.compile("[\x85\xa0  -     　]")
LONG_PIECE = 256
NONE = np.int32(2**31 - 1)


class Merges:
    """Pairs of ids with their rank; ``result[rank]`` is the id that the pair becomes."""

    def __init__(self, left, right, rank, result):
        keys = (np.asarray(left, np.uint64) << np.uint64(32)) | np.asarray(right, np.uint64)
        self.result = np.asarray(result, np.int32)
        self.bits = max(8, int(len(keys) * 4).bit_length())
        self.keys = np.full(1 << self.bits, 2**64 - 1, np.uint64)
        self.ranks = np.full(1 << self.bits, NONE)
        rank, slot = np.asarray(rank, np.int32), self._slot(keys)
        while len(keys):
            free = np.flatnonzero(self.keys[slot] == np.uint64(2**64 - 1))
            _, one = np.unique(slot[free], return_index=True)
            put = free[one]
            self.keys[slot[put]], self.ranks[slot[put]] = keys[put], rank[put]
            rest = np.ones(len(keys), bool)
            rest[put] = False
            keys, rank, slot = keys[rest], rank[rest], (slot[rest] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; ``NONE`` where the pair does not merge or an id is padding."""
        keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint32).astype(np.uint64)
        found, open_, slot = np.full(len(keys), NONE), np.arange(len(keys)), self._slot(keys)
        while len(open_):
            there = self.keys[slot]
            hit = there == keys[open_]
            found[open_[hit]] = self.ranks[slot[hit]]
            go = ~hit & (there != np.uint64(2**64 - 1))
            open_, slot = open_[go], (slot[go] + 1) & ((1 << self.bits) - 1)
        return found

    def apply(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge all pieces (``ids`` one after another) and return them the same way."""
        starts, left = np.cumsum(sizes) - sizes, sizes.copy()
        ids = ids.astype(np.int32)
        for row in np.flatnonzero(sizes > LONG_PIECE):
            done = self._long(ids[starts[row]:starts[row] + sizes[row]])
            ids[starts[row]:starts[row] + len(done)], left[row] = done, len(done)
        low = 1
        while low < LONG_PIECE:
            rows = np.flatnonzero((sizes > low) & (sizes <= 2 * low))
            for part in range(0, len(rows), 1 << 16):
                self._matrix(ids, starts, left, rows[part:part + (1 << 16)], 2 * low)
            low *= 2
        return ids[gather(starts, left)], left

    def _matrix(self, ids, starts, left, rows, width) -> None:
        column = np.arange(width)
        inside = column < left[rows][:, None]
        m = np.where(inside, ids[np.minimum(starts[rows][:, None] + column, len(ids) - 1)], -1)
        r = self.rank(m[:, :-1].ravel(), m[:, 1:].ravel()).reshape(len(m), -1)
        r[~inside[:, 1:]] = NONE
        while len(rows):
            at = r.argmin(1) if r.shape[1] else np.zeros(len(r), np.int64)
            line = np.arange(len(rows))
            best = r[line, at] if r.shape[1] else np.full(len(r), NONE)
            over = best == NONE
            if over.any():
                held = m[over] >= 0
                sizes = held.sum(1)
                ids[gather(starts[rows[over]], sizes)], left[rows[over]] = m[over][held], sizes
                rows, m, r, at, best = (x[~over] for x in (rows, m, r, at, best))
                line = np.arange(len(rows))
                if not len(rows):
                    return
            m[line, at] = self.result[best]
            keep = np.ones(m.shape, bool)
            keep[line, at + 1] = False
            m = m[keep].reshape(len(m), -1)
            keep = np.ones(r.shape, bool)
            keep[line, at] = False
            r = r[keep].reshape(len(r), -1)
            for pair in (at - 1, at):
                ok = (pair >= 0) & (pair < r.shape[1])
                y, x = line[ok], pair[ok]
                rank = self.rank(m[y, x], m[y, x + 1])
                r[y, x] = np.where(m[y, x + 1] < 0, NONE, rank)

    def _long(self, ids: np.ndarray) -> list[int]:
        """The same merges for one long piece, with a heap instead of a matrix row."""
        ids = ids.tolist()
        after, before = [*range(1, len(ids) + 1)], [*range(-1, len(ids) - 1)]
        first = self.rank(np.array(ids[:-1]), np.array(ids[1:]))
        heap = [(int(k), i) for i, k in enumerate(first) if k != NONE]
        heapq.heapify(heap)
        current = {i: k for k, i in heap}
        while heap:
            rank, i = heapq.heappop(heap)
            if current.get(i) != rank:
                continue
            gone = after[i]
            ids[i], ids[gone] = int(self.result[rank]), -1
            current.pop(gone, None)
            after[i] = after[gone]
            if after[i] < len(ids):
                before[after[i]] = i
            for a in (before[i], i):
                current.pop(a, None)
                if a >= 0 and after[a] < len(ids):
                    k = int(self.rank(np.array([ids[a]]), np.array([ids[after[a]]]))[0])
                    if k != NONE:
                        current[a] = k
                        heapq.heappush(heap, (k, a))
        return [i for i in ids if i >= 0]


def spread(ids: np.ndarray, sizes: np.ndarray, pieces: list[int],
           counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of texts made of ``counts`` pieces each, from the ids of the distinct pieces."""
    pieces = np.array(pieces, np.int64)
    starts, own = np.cumsum(sizes) - sizes, sizes[pieces]
    ends = np.concatenate(([0], np.cumsum(own)))[np.concatenate(([0], np.cumsum(counts)))]
    return ids[gather(starts[pieces], own)], np.diff(ends)


def distinct(parts: list[list]) -> tuple[dict, list[int], np.ndarray]:
    """Number the distinct pieces of all texts: numbers by piece, each text's, and how many."""
    seen: dict = {}
    order = [seen.setdefault(p, len(seen)) for part in parts for p in part]
    return seen, order, np.fromiter(map(len, parts), np.int64, len(parts))


class ByteRanks:
    """A byte-level vocabulary given as ranks: a pair merges if its bytes are a token."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ids = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        pairs = [(self.ids[t[:k]], self.ids[t[k:]], i) for t, i in self.ids.items()
                 for k in range(1, len(t)) if t[:k] in self.ids and t[k:] in self.ids]
        self.merges = Merges(*zip(*((a, b, i) for a, b, i in pairs)), np.arange(max(self.ids.values()) + 1))
        self.bytes = np.array([self.ids[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(SPLIT)
        tokens = [b""] * (max(self.ids.values()) + 1)
        for t, i in self.ids.items():
            tokens[i] = t
        self.sizes = np.array([*map(len, tokens)], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.pool = np.frombuffer(b"".join(tokens), np.uint8)

    def encode(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        seen, order, counts = distinct([[c] if c[c[0] == " ":].isalpha() else self.split.findall(c)
                                         for c in map(bytes.decode, chunks)])
        pieces = [p.encode() for p in seen]
        whole = np.array([self.ids.get(p, -1) for p in pieces], np.int32)
        sizes = np.where(whole < 0, [*map(len, pieces)], 1)
        raw = np.frombuffer(b"".join(p if w < 0 else b"\0" for p, w in zip(pieces, whole.tolist())), np.uint8)
        ids = self.bytes[raw]
        ids[(np.cumsum(sizes) - sizes)[whole >= 0]] = whole[whole >= 0]
        return spread(*self.merges.apply(ids, sizes), order, counts)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        return self.pool[gather(self.starts[ids], self.sizes[ids])]


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the split pattern must break whatever stands around: before a word with the
    space that it takes along, around longer white space and between kinds of characters.  A text with white space
    beyond ASCII stays whole."""
    n = len(data)
    space, edge = SPACE[data], np.zeros(n + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], space[:-1])) & ~edge[:-1]
    after = np.concatenate((~space[1:], [False])) & ~edge[1:]
    blank = np.concatenate(([False], data[:-1] == 32))
    start = (edge[:-1] | (space & ~before) | (space & after) | (~space & before & ~blank)
             | kind_changes(data))
    exotic = np.flatnonzero(np.isin(data, (0xC2, 0xE1, 0xE2, 0xE3)))
    for row in np.unique(np.searchsorted(offsets, exotic, "right") - 1):
        a, b = offsets[row], offsets[row + 1]
        if OTHER_SPACE.search(data[a:b].tobytes().decode()):
            start[a + 1:b] = False
    return np.flatnonzero(start)


ENCODED = "id bigint, n_tokens bigint, ids binary, decoded binary"


def encode_texts(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text",
                 digest: bool = False) -> DataFrame:
    """Encode whole texts with the rank file ``ranks`` and decode the ids again.

    ``ids`` are little-endian unsigned 32-bit integers.  With ``digest`` both results are
    replaced by their SHA-256.  A null or empty text has no ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = ByteRanks(ranks)
        codes = PieceCodes(vocabulary.encode)
        show = (lambda x: hashlib.sha256(x).digest()) if digest else (lambda x: x.tobytes())
        for flat in slices(batches):
            starts = chunk_starts(flat.data, flat.offsets) if len(flat.data) else np.empty(0, np.int64)
            hashes = hash_spans(byte_values(flat.data), starts) if len(starts) else np.empty(0, np.uint64)
            ids, sizes = codes.ids(flat.data, starts, np.append(starts[1:], len(flat.data)), hashes)
            ends = np.concatenate(([0], np.cumsum(sizes)))[np.searchsorted(starts, flat.offsets)]
            own = [ids[a:b].astype("<u4") for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [flat.rows.column("id").cast(pa.int64()), pa.array([*map(len, own)], pa.int64()),
                 pa.array([*map(show, own)], pa.binary()),
                 pa.array([show(vocabulary.decode(x)) for x in own], pa.binary())],
                ["id", "n_tokens", "ids", "decoded"])

    return texts(docs, id_col, text_col).mapInArrow(run, ENCODED)


class WordMerges:
    """A lower-case vocabulary of byte-level pieces whose last token ends the word."""

    SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        ids, end = model["vocab"], model["end_of_word_suffix"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merges = Merges([ids[a] for a, _ in pairs], [ids[b] for _, b in pairs],
                             range(len(pairs)), [ids[a + b] for a, b in pairs])
        # Printable bytes stand for themselves in the file; the others are numbered from 256.
        plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
        other = iter(range(256, 512))
        signs = [chr(b if b in plain else next(other)) for b in range(256)]
        self.inner = np.array([ids[s] for s in signs], np.int32)
        self.last = np.array([ids[s + end] for s in signs], np.int32)
        self.split = regex.compile(self.SPLIT)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        text = unicodedata.normalize("NFC", b"\n".join(words).decode())
        # Each letter is lowered by itself, so a final sigma has no form of its own.
        words = text.replace("Σ", "σ").lower().split("\n")
        seen, order, counts = distinct([[w] if w.isalpha() else self.split.findall(w)
                                         for w in words])
        pieces = [p.encode() for p in seen]
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        raw = np.frombuffer(b"".join(pieces), np.uint8)
        ids = self.inner[raw]
        ends = np.cumsum(sizes) - 1
        ids[ends] = self.last[raw[ends]]
        return spread(*self.merges.apply(ids, sizes), order, counts)
