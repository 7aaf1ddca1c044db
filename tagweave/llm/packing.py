"""Packing of tokenised documents into training sequences of a fixed length.

Each document's ids are cut into full-length pieces and one remainder.  Documents are
dealt into random groups, and each group is packed by itself: pieces, longest first, go
to the first sequence with room.  A tournament tree over the sequences' free room finds
that sequence in logarithmic time.  Only piece lengths and checksums are shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tagweave.llm.bpe import WordMerges
from tagweave.llm.codes import PieceCodes
from tagweave.llm.textbatch import LOWER, hash_words, kind_changes, slices, texts, words

SEQUENCE_TOKENS = 2048
DOCUMENT_END = 1
GROUP_DOCUMENTS = 2048

PIECES = ("id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint")
PACKED = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


def cut_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                  tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise whole texts and describe each piece of at most ``tokens`` ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = PieceCodes(WordMerges(tokenizer).encode)
        for flat in slices(batches):
            data = LOWER[flat.data]
            starts, ends, first = words(flat, kind_changes(data))
            ids, sizes = codes.ids(data, starts, ends, hash_words(data, starts))
            ends = np.concatenate(([0], np.cumsum(sizes)))[first]
            out = []
            for row, doc in enumerate(flat.rows.column("id").to_pylist()):
                own = np.append(ids[ends[row]:ends[row + 1]], np.uint32(DOCUMENT_END)).astype("<u4")
                out += [(doc, at, min(tokens, len(own) - at), zlib.crc32(own[at:at + tokens]), len(own))
                        for at in range(0, len(own), tokens)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)],
                                             ["id", "start", "length", "ids_crc32", "doc_tokens"])

    return texts(docs, id_col, text_col).mapInArrow(run, PIECES)


def first_fit(lengths: list[int], room: int) -> tuple[list[int], list[int]]:
    """First-fit of ``lengths`` in the given order: each one's bin and offset in it."""
    leaves = 1 << max(1, (len(lengths) - 1).bit_length())
    tree = [room] * (2 * leaves)  # each inner node holds the most room below it
    bins, offsets = [], []
    for size in lengths:
        node = 1
        while node < leaves:
            node *= 2
            if tree[node] < size:
                node += 1
        bins.append(node - leaves)
        offsets.append(room - tree[node])
        tree[node] -= size
        while node > 1:
            node //= 2
            most = max(tree[2 * node], tree[2 * node + 1])
            if tree[node] == most:
                break
            tree[node] = most
    return bins, offsets


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
         tokens: int = SEQUENCE_TOKENS, group_documents: int = GROUP_DOCUMENTS) -> DataFrame:
    """Assign every piece of every document to a place in a sequence.

    A null or empty text is a document of its end mark alone.  Repeated rows are packed
    as often as they occur; a null id stays null.  Empty tables give no rows.
    """
    groups = max(1, round(docs.count() / group_documents))
    pieces = cut_documents(docs, tokenizer, id_col, text_col, tokens)

    def run(key: tuple[pa.Scalar], pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by([("length", "descending"), ("id", "ascending"), ("start", "ascending")])
        bins, offsets = first_fit(pieces.column("length").to_pylist(), tokens)
        first = key[0].as_py() << 32
        return pa.table([*pieces.select(["id", "start", "length", "ids_crc32", "doc_tokens"]).columns,
                         pa.array([first + b for b in bins], pa.int64()), pa.array(offsets, pa.int64())],
                        [f.split()[0] for f in PACKED.split(", ")])

    group = F.pmod(F.xxhash64(F.coalesce("id", "ids_crc32"), F.lit(11)), F.lit(groups))  # no id: by their tokens
    return pieces.withColumn("part", group).groupBy("part").applyInArrow(run, PACKED)
