"""Similarity join of documents on their sets of word n-grams, by a prefix tree.

The join runs in two steps.  First, documents that may be similar are gathered into
families: they share a key, and histograms of their sets leave room for enough overlap.
Then the sets of a family are stored in a prefix tree, most frequent n-grams first.  The
tree is walked once for all sets together: the overlap with a shared beginning is counted
once, and a subtree is left when what remains of its sets cannot reach the needed overlap.

Keys of small sets are their first n-grams in hash order, as many as must hold a common
one.  Larger sets use bands of min-hashes.  24 bands of three miss a pair of 89 n-grams in
about 7 of a hundred million cases at a similarity of 0.85, and in 3 of a million at 0.8;
with ``exact`` they use their first n-grams too, which misses none but takes more keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tagweave.llm.components import components
from tagweave.llm.textbatch import LOWER, Flat, hash_words, mix, shingle, slices, texts, words
from tagweave.plans.common import materialize, stored_result

BANDS, ROWS = 24, 3
SMALL, LARGE = 64, 88       # sets of a size between the two have both kinds of keys
BINS = 128
BLOCK_SETS, BLOCK_GRAMS = 500, 400_000
_random = np.random.RandomState(3)
_POINTS = _random.randint(0, 2**63 - 1, BANDS * ROWS).astype(np.uint64) * np.uint64(2)
_BAND = np.arange(1, BANDS + 1).astype(np.uint64)


def gram_sets(flat: Flat, size: int) -> list[np.ndarray]:
    """Each row's sorted distinct n-gram hashes; a shorter text is one n-gram."""
    data = LOWER[flat.data]
    spans = words(flat)
    hashes, sets = hash_words(data, spans.starts), []
    for a, b in zip(spans.first[:-1].tolist(), spans.first[1:].tolist()):
        own = shingle(hashes[a:b], min(size, b - a)) if b > a else hashes[:0]
        sets.append(np.unique(own + np.uint64(b - a)) if b - a < size else np.unique(own))
    return sets


def keys_of(grams: np.ndarray, percent: int, exact: bool = False) -> np.ndarray:
    """Keys of which two similar sets have one in common."""
    n, keys = len(grams), []
    if 0 < n <= LARGE or n and exact:
        keys.append(grams[:n - -(-percent * n // 100) + 1])
    if n > SMALL and not exact:
        picks = grams[np.searchsorted(grams, _POINTS) % n].reshape(ROWS, BANDS)
        keys.append(mix(picks[0] + np.uint64(3) * mix(picks[1] + np.uint64(5) * mix(picks[2] + _BAND))))
    return np.unique(np.concatenate(keys)) if keys else grams


PROFILE = "id bigint, copy bigint, n bigint, node bigint, keys array<bigint>, bins binary"


def profiles(docs: DataFrame, size: int, percent: int, exact: bool = False) -> DataFrame:
    """Size, hash, keys and histogram of each document's set; ``copy`` tells texts of one id apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for flat in slices(batches):
            sets = gram_sets(flat, size)
            node = np.array([mix(s).sum(dtype=np.uint64) for s in sets]) * np.array([2 * len(s) + 1 for s in sets], np.uint64)
            bins = [np.bincount((s >> np.uint64(20)).astype(np.int64) % BINS, minlength=BINS).astype("<u4").tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [flat.rows.column("id").cast(pa.int64()), flat.rows.column("copy"), pa.array([*map(len, sets)], pa.int64()),
                 pa.array(node.view(np.int64)), pa.array([keys_of(s, percent, exact).astype(np.int64) for s in sets], pa.list_(pa.int64())), pa.array(bins, pa.binary())],
                ["id", "copy", "n", "node", "keys", "bins"])

    return docs.mapInArrow(run, PROFILE)


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup sorted batches so that rows of equal ``key`` stay together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or (held and held[-1].column(key)[-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def possible(n: np.ndarray, m: np.ndarray, most: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of sizes ``n`` and ``m`` with an overlap of at most ``most`` can be similar."""
    return (100 + percent) * most >= percent * (n + m)


def family_links(keyed: DataFrame, percent: int) -> DataFrame:
    """Edges that connect the nodes of each key whose histograms allow similar sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, "key"):
            table = table.combine_chunks()
            key, node, n = (table.column(c).to_numpy() for c in ("key", "node", "n"))
            bins = np.frombuffer(b"".join(table.column("bins").to_pylist()), "<u4").reshape(-1, BINS)
            same = key[1:] == key[:-1]
            near = same & possible(n[1:], n[:-1], np.minimum(bins[1:], bins[:-1]).sum(1), percent)
            a, b = [node[:-1][near]], [node[1:][near]]
            ends = np.flatnonzero(np.concatenate(([True], ~same, [True])))
            broken = np.add.reduceat(np.append(same & ~near, False), ends[:-1]) if len(node) else []
            for first, last in ((ends[k], ends[k + 1]) for k in np.flatnonzero(broken)):
                # Neighbours are not all alike: search from each node among those not yet reached.
                left = np.arange(first, last)
                while len(left):
                    reached, left = [left[0]], left[1:]
                    while reached and len(left):
                        at = reached.pop()
                        hit = possible(n[left], n[at], np.minimum(bins[left], bins[at]).sum(1), percent)
                        a.append(node[left[hit]])
                        b.append(np.full(hit.sum(), node[at]))
                        reached += left[hit].tolist()
                        left = left[~hit]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return keyed.repartition("key").sortWithinPartitions("key", "node").mapInArrow(run, "a bigint, b bigint")


def similar_sets(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of similar sets, each once, found by one walk through their prefix tree."""
    count, size = len(sets), np.array([*map(len, sets)])
    grams, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.lexsort((grams, -times))
    rank = np.empty(len(grams), np.int64)
    rank[order] = np.arange(len(grams))
    shared = int((times > 1).sum())
    paths = [np.sort(r[r < shared]) for r in np.split(rank[place], np.cumsum(size)[:-1])]
    sort = sorted(range(count), key=lambda i: paths[i].astype(">u4").tobytes())
    paths, size = [paths[i] for i in sort], size[sort]
    member = np.zeros((shared, count), bool)
    for i, path in enumerate(paths):
        member[path, i] = True
    length = np.array([*map(len, paths)])
    common = np.zeros(count, np.int64)  # length of the beginning shared with the set before
    for i in range(1, count):
        m = min(length[i - 1], length[i])
        differ = np.flatnonzero(paths[i - 1][:m] != paths[i][:m])
        common[i] = differ[0] if len(differ) else m

    left, right = [], []
    stack = [(0, count, 0, np.arange(count), np.zeros(count, np.int64))]
    while stack:
        low, high, depth, probes, overlap = stack.pop()
        below = int(common[low + 1:high].min()) if high - low > 1 else int(length[low])
        if below > depth:
            overlap = overlap + member[np.ix_(paths[low][depth:below], probes)].sum(0)
        rest = int(length[low:high].max()) - below
        keep = (probes > low) & possible(size[probes], size[low:high].min(), overlap + rest, percent)
        probes, overlap = probes[keep], overlap[keep]
        if not len(probes):
            continue
        first = low
        while first < high and length[first] == below:
            hit = probes[(probes > first) & possible(size[probes], size[first], overlap, percent)]
            left.append(np.full(len(hit), first))
            right.append(hit)
            first += 1
        if first < high:
            cuts = [first, *(first + 1 + np.flatnonzero(common[first + 1:high] == below)).tolist(), high]
            stack += [(a, b, below, probes, overlap) for a, b in zip(cuts, cuts[1:])]
    sort = np.array(sort)
    join = lambda parts: sort[np.concatenate(parts)] if parts else np.empty(0, np.int64)
    return join(left), join(right)


def join_families(members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links within each tile of a family: ``(node, root, links)``.

    A large family is cut into blocks, and each pair of blocks is one tile, so no task
    holds more than two blocks.  ``root`` connects the nodes linked within the tile.
    """

    def run(tile: pa.Table) -> pa.Table:
        node, block, copies = (tile.column(c).to_numpy() for c in ("node", "block", "copies"))
        sets = [s for flat in slices(iter(tile.combine_chunks().to_batches())) for s in gram_sets(flat, size)]
        a, b = similar_sets(sets, percent)
        if len(np.unique(block)) > 1:
            across = block[a] != block[b]
            a, b = a[across], b[across]
        links = np.bincount(a, copies[b], len(node)) + np.bincount(b, copies[a], len(node))
        root = np.arange(len(node))
        while len(a):
            least = root.copy()
            np.minimum.at(least, a, root[b])
            np.minimum.at(least, b, root[a])
            least = least[least]
            if (least == root).all():
                break
            root = least
        return pa.table({"node": node, "root": node[root], "links": links.astype(np.int64)})

    blocks = F.col("blocks")
    own = F.pmod("node", blocks)
    tiles = F.transform(F.sequence(F.lit(0).cast("bigint"), blocks - 1),
                        lambda k: F.struct(F.least(own, k).alias("a"), F.greatest(own, k).alias("b")))
    return members.select("family", "node", "copies", "text", own.alias("block"), F.explode(tiles).alias("tile")).groupBy(
        "family", "tile").applyInArrow(run, "node bigint, root bigint, links bigint")


@stored_result("ngram-join")
def join_documents(docs: DataFrame, size: int, percent: int, id_col: str = "doc_id", text_col: str = "text",
                   exact: bool = False) -> DataFrame:
    """``(id, n_shingles, component_id, n_links)`` of every document.

    Two documents link when their sets' Jaccard similarity is at least ``percent`` per cent;
    a component is named by its smallest id.  Null and empty texts have no n-grams and link
    with nothing.  Equal sets are joined as one, and count as links of each other.  Rows with
    a null id cannot be named and are left out; a repeated id counts as often as it occurs.
    """
    rows = texts(docs, id_col, text_col, F.xxhash64(text_col).alias("copy")).filter("id is not null")
    profile = materialize(profiles(rows, size, percent, exact), "ngram-profiles")
    nodes = materialize(profile.filter("n > 0").groupBy("node").agg(
        F.min("id").alias("id"), F.min(F.struct("id", "copy"))["copy"].alias("copy"), F.count("*").alias("copies"), F.first("n").alias("n"), F.first("keys").alias("keys"),
        F.first("bins").alias("bins")), "ngram-nodes")
    keyed = nodes.select("node", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("times")).filter("times > 1").select("key")
    keyed = keyed.join(shared, "key").join(nodes.select("node", "n", "bins"), "node")
    families = components(family_links(keyed, percent), "ngram-families").withColumnRenamed("root", "family")

    known = families.join(nodes.select("node", "id", "copy", "n", "copies"), "node")
    blocks = known.groupBy("family").agg(F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n") / BLOCK_GRAMS)).alias("blocks"))
    members = known.join(blocks, "family").join(rows, ["id", "copy"]).dropDuplicates(["id", "copy"])
    links = materialize(join_families(members, size, percent), "ngram-links")

    roots = components(links.select(F.col("node").alias("a"), F.col("root").alias("b")), "ngram-components")
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    named = nodes.select("node", "id", "copies").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = named.groupBy("root").agg(F.min("id").alias("component_id"))
    named = named.join(least, "root").join(counted, "node", "left").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return profile.select("id", "n", F.when(F.col("n") > 0, F.col("node")).alias("node")).join(named, "node", "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))
