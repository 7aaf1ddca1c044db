"""Language-model scores by prediction by partial matching over byte contexts.

Each byte of a text, and the text's end, is predicted from up to four bytes before it,
across the edges of words and lines.  A byte that a context has not seen pays for an escape
to the next shorter one, and what the longer context could have predicted is excluded
there.  Escapes are as likely as new symbols were in training: distinct symbols /
(occurrences + distinct symbols).  Like the word counts, this looks at the words alone:
white space between two words is one space, and letter case is folded for A-Z.

The probability of a byte depends on itself and its context alone, on its *gram*.  So the
texts are dealt into chunks, the grams of all training texts are counted by a shuffle, each
distinct gram is scored once, and every chunk gets the scores of its own grams by a join.
Word counts travel the same way.  No task holds more than a chunk or the grams that end
alike, and no count is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from tagweave.llm.langid import counted
from tagweave.llm.textbatch import LOWER, SPACE, Flat, Words, hash_words, slices, texts, words
from tagweave.plans.common import materialize

ORDER = 4
#: The end of a text, and what stands before its start; no UTF-8 text holds this byte.
END = 255
CHUNK_BYTES = 32 << 20
FOLDED = np.where(SPACE, np.uint8(32), LOWER)
WORD, GRAM, TEXT = 0, 1, 2


def text_grams(flat: Flat, spans: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The gram of each byte and end of the texts (context and symbol, the oldest byte
    first), where each text's grams begin, and how many it has."""
    rows = len(flat.offsets) - 1
    keep = ~SPACE[flat.data]
    inner = np.ones(len(spans.ends), bool)
    inner[spans.first[1:][np.diff(spans.first) > 0] - 1] = False
    keep[spans.ends[inner]] = True  # one space after each word but a text's last
    offsets = np.concatenate(([0], np.cumsum(keep)))[flat.offsets]
    sizes = np.diff(offsets)
    framed = np.full(offsets[-1] + ORDER * (rows + 1), END, np.uint8)
    framed[np.arange(offsets[-1]) + ORDER * np.repeat(np.arange(1, rows + 1), sizes)] = FOLDED[flat.data[keep]]
    size = len(framed) - ORDER
    grams = np.zeros(size, np.uint64)
    for k in range(ORDER + 1):
        grams <<= np.uint64(8)
        grams |= framed[k:k + size]
    symbol = np.ones(size, bool)
    ends = offsets[1:] + ORDER * np.arange(rows)
    for k in range(1, ORDER):  # the frame beyond a text's end is context only
        symbol[(ends + k)[ends + k < size]] = False
    return grams[symbol], offsets[:-1] + np.arange(rows), sizes + 1


def tally(keys: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and how often each was learned, which may be never."""
    known, n = np.unique(keys[learned], return_counts=True)
    other = np.unique(keys[~learned])
    return counted(np.concatenate((known, other)), np.concatenate((n, np.zeros(len(other), np.int64)))) if len(other) else (known, n)


CHUNKS = "chunk bigint, kind int, id bigint, training boolean, text binary, key bigint, n bigint"


def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts with the number of their chunk, and each chunk's distinct words and grams."""
    chunk, size = TaskContext.get().partitionId() << 32, 0
    found: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {WORD: [], GRAM: []}
    names = [f.split()[0] for f in CHUNKS.split(", ")]

    def rows(kind: int, count: int, **columns: pa.Array) -> pa.RecordBatch:
        columns |= {"chunk": pa.array(np.full(count, chunk)), "kind": pa.array(np.full(count, kind, np.int32))}
        types = {"id": pa.int64(), "training": pa.bool_(), "text": pa.binary(), "key": pa.int64(), "n": pa.int64()}
        return pa.RecordBatch.from_arrays([columns[k] if k in columns else pa.nulls(count, types[k]) for k in names], names)

    def keys() -> Iterator[pa.RecordBatch]:
        for kind, parts in found.items():
            if parts:
                own, n = counted(*(np.concatenate(x) for x in zip(*parts)))
                yield rows(kind, len(own), key=pa.array(own.view(np.int64)), n=pa.array(n))
                parts.clear()

    for flat in slices(batches):
        if size and size + len(flat.data) > CHUNK_BYTES:
            yield from keys()
            chunk, size = chunk + 1, 0
        size += len(flat.data)
        column = {k: flat.rows.column(k) for k in ("id", "training", "text")}
        yield rows(TEXT, flat.rows.num_rows, **column | {"id": column["id"].cast(pa.int64())})
        training = column["training"].fill_null(False).to_numpy(zero_copy_only=False)
        spans = words(flat)
        grams, _, sizes = text_grams(flat, spans)
        found[GRAM].append(tally(grams, np.repeat(training, sizes)))
        if len(spans.starts):
            found[WORD].append(tally(hash_words(LOWER[flat.data], spans.starts), np.repeat(training, np.diff(spans.first))))
    yield from keys()


def shorter(grams: np.ndarray, order: int) -> np.ndarray:
    """Trie nodes: the grams with only ``order`` bytes of context, marked with the order."""
    return (np.uint64(order) << np.uint64(56)) | (grams & np.uint64((1 << 8 * (order + 1)) - 1))


class Trie:
    """Byte contexts with their totals, prepared for lookups of many grams at once."""

    def __init__(self, nodes: np.ndarray, n: np.ndarray):
        order = np.argsort(nodes)
        self.nodes, self.n = nodes[order], n[order].astype(float)
        own = self.nodes >> np.uint64(8)
        self.contexts, first, self.distinct = np.unique(own, return_index=True, return_counts=True)
        self.total = np.add.reduceat(self.n, first) if len(first) else self.n
        # What the next shorter context has counted for the symbols that this one knows.
        level = self.nodes >> np.uint64(56)
        keep = (np.uint64(1) << (np.uint64(8) * level)) - np.uint64(1)  # context and symbol without the oldest byte
        less = ((level - np.uint64(1)) << np.uint64(56)) | (self.nodes & keep)
        at, known = self._find(self.nodes, less)
        self.excluded = np.add.reduceat(np.where(known & (level > 0), self.n[at], 0), first) if len(first) else self.n

    @staticmethod
    def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(keys):
            return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return at, keys[at] == wanted

    def score(self, grams: np.ndarray) -> np.ndarray:
        """Log10 probability of each gram's symbol after its context."""
        out = np.zeros(len(grams))
        open_, gone, gone_kinds = np.ones(len(out), bool), np.zeros(len(out)), np.zeros(len(out))
        for order in range(ORDER, -1, -1) if len(self.nodes) else ():
            at = np.flatnonzero(open_)
            nodes = shorter(grams[at], order)
            context, there = self._find(self.contexts, nodes >> np.uint64(8))
            at, nodes, context = at[there], nodes[there], context[there]
            place, known = self._find(self.nodes, nodes)
            new = np.maximum(self.distinct[context] - gone_kinds[at], 0)
            total = np.maximum(self.total[context] - gone[at], 0) + new
            with np.errstate(divide="ignore", invalid="ignore"):
                out[at] += np.log10(np.where(known, self.n[place], np.where(new > 0, new, 1)) / np.where(known | (new > 0), total, 1))
            open_[at[known]] = False
            gone[at], gone_kinds[at] = self.excluded[context], self.distinct[context]
        out[open_] -= np.log10(np.maximum(256 - gone_kinds[open_], 1))
        return out


def build_trie(grams: np.ndarray, n: np.ndarray, pairs: np.ndarray, pairs_n: np.ndarray) -> Trie:
    """The trie above counted grams.  ``pairs`` are the counted grams of one byte of context
    of all texts; ``grams`` need only be complete for the last two bytes of their contexts."""
    grams, n = grams[n > 0], n[n > 0]
    levels = [counted(shorter(grams, k), n) if len(grams) else (grams, n) for k in range(2, ORDER + 1)]
    levels += [counted(shorter(pairs, k), pairs_n) if len(pairs) else (pairs, pairs_n) for k in (0, 1)]
    return Trie(*(np.concatenate(x) for x in zip(*levels)))


def score_grams(counts: DataFrame) -> DataFrame:
    """``(key, value)``: the log10 probability of each distinct gram.

    Grams meet where the last two bytes of their contexts are equal, which are at most
    ``2 ** 24``; of shorter contexts there are at most ``2 ** 16`` counts in all.
    """
    pairs = counts.filter("n > 0").groupBy(F.col("key").bitwiseAND(0xFFFF).alias("key")).agg(F.sum("n").alias("n")).toPandas()
    pairs_key, pairs_n = pairs.key.to_numpy(np.int64).view(np.uint64), pairs.n.to_numpy(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(b.column("key").to_numpy().view(np.uint64), b.column("n").to_numpy()) for b in batches if b.num_rows]
        if held:
            grams, n = (np.concatenate(x) for x in zip(*held))
            value = build_trie(grams, n, pairs_key, pairs_n).score(grams)
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(value)], ["key", "value"])

    ending = F.shiftright("key", 8).bitwiseAND(0xFFFF)
    return counts.select("key", "n").repartition(ending).mapInArrow(run, "key bigint, value double")


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text; rows for which ``training`` is true are learned from.

    Returns ``id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (word counts
    alone) and ``score`` (byte contexts alone).  A null or empty text is its end alone.
    Repeated rows are scored each.  With nothing to learn from, all bytes are equally likely.
    """
    chunks = materialize(texts(docs, id_col, text_col, training.alias("training")).mapInArrow(deal, CHUNKS), "ppm-chunks")
    keys, own = chunks.filter(F.col("kind") != TEXT), chunks.filter(F.col("kind") == TEXT)
    counts = materialize(keys.groupBy("kind", "key").agg(F.sum("n").alias("n")), "ppm-counts")
    of_words, of_grams = (counts.filter(F.col("kind") == k) for k in (WORD, GRAM))
    size = of_words.filter("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("distinct")).first()
    ends = own.filter("training").count()
    tokens, base_total = size.n + ends, size.n + ends + size.distinct + (ends > 0) + 1
    values = of_words.select("kind", "key", F.col("n").cast("double").alias("value")).unionByName(
        score_grams(of_grams).withColumn("kind", F.lit(GRAM)))

    def run(texts: pa.Table, found: pa.Table) -> pa.Table:
        kind = found.column("kind").to_numpy()
        key, value = found.column("key").to_numpy(), found.column("value").to_numpy()
        gram, gram_value, word, word_n = key[kind == GRAM], value[kind == GRAM], key[kind == WORD], value[kind == WORD]
        look = lambda own, keys, values: values[pc.index_in(pa.array(own.view(np.int64)), pa.array(keys)).to_numpy()]
        out = []
        for flat in slices(iter(texts.to_batches())):
            spans = words(flat)
            grams, first, _ = text_grams(flat, spans)
            score = np.add.reduceat(look(grams, gram, gram_value), first)
            n = look(hash_words(LOWER[flat.data], spans.starts), word, word_n) if len(spans.starts) else np.empty(0)
            row, rows = np.repeat(np.arange(flat.rows.num_rows), np.diff(spans.first)), flat.rows.num_rows
            base = np.bincount(row, np.log10((n + 1) / base_total), rows) + np.log10((ends + 1) / base_total)
            out.append(pa.table({
                "id": flat.rows.column("id"), "n_tokens": np.diff(spans.first) + 1,
                "n_known": np.bincount(row[n > 0], minlength=rows) + int(ends > 0),
                "train_tokens": np.full(rows, tokens), "base_score": base, "score": score}))
        return pa.concat_tables(out)

    found = keys.select("chunk", "kind", "key").join(values, ["kind", "key"]).select(
        F.col("chunk").alias("asker"), "kind", "key", "value")
    return own.select("chunk", "id", "text").groupBy("chunk").cogroup(found.groupBy("asker")).applyInArrow(
        run, "id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
