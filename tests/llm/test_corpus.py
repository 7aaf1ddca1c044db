"""Corpus operators against direct computations on small rows that the tests make up."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tagweave.llm import bpe, fingerprint, langid, lines, ngram_join, packing, ppm, quality, urls, warc
from tagweave.llm.textbatch import Flat, slices, words
from tagweave.plans.common import materialize

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts: near copies, ties, empty, null, very long and oddly spaced ones."""
    pick = random.Random(5)
    word = lambda: "".join(pick.choice(["th", "er", "on", "an", "re", "é", "st"]) for _ in range(pick.randrange(1, 5)))
    base = [[word() for _ in range(pick.randrange(4, 120))] for _ in range(8)]
    rows: list[tuple[int | None, str | None]] = []
    for i in range(60):
        own = [word() if pick.random() < 0.03 else w for w in base[i % 8]]
        rows.append((i * 3, "".join(w + pick.choice("    \n") for w in own)))
    return rows + [(900, None), (901, ""), (902, " \n\t "), (903, "Don't  stop.\r\n\nIt's 12,5 € — “x”"), (904, "x" * 5000),
                   (905, "one two three"), (906, "One TWO three"), (907, rows[0][1]), (908, "the cat sat " * 2000), (None, "no id here")]


@pytest.fixture(scope="module")
def docs(spark):
    """Extra columns have names that the operators use themselves."""
    rows = [(i, t, "en", 1, "k") for i, t in made_texts()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n int, key string").repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.filter("false")


def test_byte_encoding_equals_library(docs, none):
    tiktoken = pytest.importorskip("tiktoken")
    path = file("byte_bpe_multi_50k.tiktoken")
    wanted = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=bpe.ByteRanks(path).ids, special_tokens={})
    texts = dict(made_texts())
    rows = bpe.encode_texts(docs, path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == wanted.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()
    assert bpe.encode_texts(none, path).isEmpty()


def test_packing_places_every_token_once(docs, none):
    tokenizers = pytest.importorskip("tokenizers")
    path = file("word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    library.encode_special_tokens = True
    ids = {i: np.array(library.encode(t or "", add_special_tokens=False).ids + [1], "<u4") for i, t in made_texts()}
    pieces = packing.pack(docs, path, tokens=256, group_documents=20).collect()
    covered, sequences = Counter(), {}
    for p in pieces:
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start:p.start + p.length]) and p.doc_tokens == len(ids[p.doc_id])
        covered[p.doc_id] += p.length
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert covered == {i: len(x) for i, x in ids.items()}
    for parts in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 256
    assert packing.pack(none, path).isEmpty()


@pytest.mark.parametrize("percent", [80, 85])
def test_join_equals_all_pairs(docs, none, percent):
    sets, groups = {}, {}
    for i, t in made_texts():
        w = (t or "").encode().lower().split()
        if i is not None:
            sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
            groups[i] = {i}
    links = Counter()
    for a, b in combinations(sets, 2):
        if sets[a] | sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            links.update((a, b))
            joined = groups[a] | groups[b]
            groups.update(dict.fromkeys(joined, joined))
    got = {r.id: (r.n_shingles, r.component_id, r.n_links) for r in ngram_join.join_documents(docs, 4, percent).collect()}
    assert got == {i: (len(sets[i]), min(groups[i]), links[i]) for i in sets}
    assert ngram_join.join_documents(none, 4, percent).isEmpty()


def distance(a: bytes, b: bytes) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_duplicate_lines_equal_all_pairs(spark, none):
    pick = random.Random(2)
    base = ["".join(pick.choice("abcde  ") for _ in range(pick.randrange(25, 60))).strip() for _ in range(25)]

    def changed(line: str) -> str:
        signs = list(line)
        for _ in range(pick.choice([0, 0, 1, 2, 3, 6])):
            at = pick.randrange(len(signs))
            signs[at:at + pick.randrange(2)] = pick.choice("abcde")
        return "".join(signs)

    rows = [(i, "\n".join(changed(pick.choice(base)) for _ in range(6)) + "\n\n") for i in range(40)] + [(50, None), (51, " ")]
    places = [(i, k, x.encode()) for i, t in rows for k, x in enumerate((t or "").split("\n")) if x.strip()]
    group = {x: {x} for _, _, x in places}
    for a, b in combinations(group, 2):
        if min(len(a), len(b)) >= lines.MIN_CHARS and abs(len(a) - len(b)) <= 2 and distance(a, b) <= 2:
            joined = group[a] | group[b]
            group.update(dict.fromkeys(joined, joined))
    first, wanted = {}, {i: [0, []] for i, _ in rows}
    for i, k, x in places:
        start = first.setdefault(min(group[x]), (i, k))
        wanted[i][0] += 1
        wanted[i][1] += [] if start == (i, k) else [(k, start[0])]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    found = materialize(lines.duplicate_lines(made), "test-lines")
    assert {r.id: [r.n_lines, [tuple(d) for d in r.duplicates]] for r in found.collect()} == wanted
    left = {r.doc_id: r.text for r in lines.without_duplicates(made, found).collect()}
    assert left[50] is None and left[51] == " "
    assert all(wanted[i][0] > len(wanted[i][1]) or not wanted[i][0] for i in left)
    assert lines.duplicate_lines(none).isEmpty()


def test_edits_count_characters_and_repeated_rows_count_once(spark):
    """Made-up lines of Chinese and accented letters, and a document that occurs twice."""
    pick = random.Random(6)
    base = "".join(pick.choices("的一是不了人我在有他这中大来上个国é", k=40))
    near, far = base[:9] + "時" + base[10:30] + base[31:], "時時時" + base[3:]
    rows = [(1, base), (2, near), (3, far), (4, f"{base}\nonly here"), (4, f"{base}\nonly here"), (5, near), (5, near)]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    found = materialize(lines.duplicate_lines(made), "test-characters")
    got = {r.id: (r.n_lines, [tuple(d) for d in r.duplicates]) for r in found.collect()}
    assert got == {1: (1, []), 2: (1, [(0, 1)]), 3: (1, []), 4: (2, [(0, 1)]), 5: (1, [(0, 1)])}
    left = sorted(tuple(r) for r in lines.without_duplicates(made, found).collect())
    assert left == [(1, base), (3, far), (4, "only here"), (4, "only here")]


def test_repeated_ids_join_as_often_as_they_occur(spark):
    """Made-up words; id 1 occurs twice with the same text, id 3 with two different ones."""
    text, other = (" ".join(f"{k}{i}" for i in range(120)) for k in "ab")
    rows = [(1, text), (1, text), (2, text + " end"), (3, other), (3, text + " tail"), (4, other + " end")]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    for exact in (False, True):
        got = sorted(tuple(r) for r in ngram_join.join_documents(made, 4, 85, exact=exact).collect())
        assert got == [(1, 117, 1, 3), (1, 117, 1, 3), (2, 118, 1, 3), (3, 117, 3, 1), (3, 118, 1, 3), (4, 118, 3, 1)]


def test_dividing_large_groups_keeps_near_lines_together():
    pick = np.random.RandomState(5)
    raw = pick.randint(97, 101, (lines.MANY_LINES + 90, 12)).astype(np.uint8)
    starts = np.arange(len(raw)) * 12
    letters = lines.letter_counts(raw.ravel(), starts, starts + 12)
    names = np.arange(len(raw))
    keys, names, counts = lines.divide(np.where(names < 5, 1, 2), names, letters, 2)
    assert len(keys) == 5 + 5 * (len(raw) - 5) and (np.diff(keys) >= 0).all()
    shared = {}
    for key, name in zip(keys.tolist(), names.tolist()):
        shared.setdefault(name, set()).add(key)
    near = [(a, b) for a, b in combinations(range(5, len(raw)), 2) if lines.counts_near(letters[a], letters[b], 2)[0]]
    assert near and all(shared[a] & shared[b] for a, b in near)
    every = lines.close_pairs(keys, counts, 2, lambda i, j: np.ones(len(i), bool))
    found = {tuple(sorted(p)) for i, j in every for p in zip(names[i].tolist(), names[j].tolist())}
    assert found >= set(near)


def test_scores(docs, none):
    got = ppm.score_texts(docs.filter("doc_id is not null"), F.col("doc_id") % 5 != 0).collect()
    words = {i: (t or "").encode().lower().split() + [None] for i, t in made_texts() if i is not None}
    counts = Counter(w for i, own in words.items() if i % 5 for w in own)
    n, v = sum(counts.values()), len(counts)
    assert len(got) == len(words)
    for r in got:
        own = words[r.id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own), rel_tol=1e-9)
        assert r.score < 0
    held = [r for r in got if r.id % 5 == 0]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert ppm.score_texts(none, F.lit(True)).isEmpty()
    assert ppm.score_texts(docs, F.lit(False)).count() == len(made_texts())


def test_words_of_training_texts_count(spark):
    """Made-up texts, all learned from, of as many unique lines: usual words are likelier than noise."""
    usual = ["the cat sat on the mat", "the dog sat on the mat", "the cat and the dog sat"]
    noise = ["qzx jvk wpf xqj zzv kkw", "vvq xkz jjw pqf wzx qkj", "zkq wvx fjp kxz vqw jzq"]
    rows = [(i, f"{line} {i}\nthe mat {i}") for i, line in enumerate(usual * 4)] + [(90, "\n".join(usual)), (91, "\n".join(noise))]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    score = {r.id: r.score for r in ppm.score_texts(made, F.lit(True)).collect()}
    assert score[90] > score[91] + 5


def as_flat(*texts: bytes) -> Flat:
    return next(slices(iter([pa.record_batch({"text": pa.array(texts, pa.binary())})])))


def test_trie_gives_probabilities():
    """What all symbols may follow with sums to at most one, and nearly so."""
    flat = as_flat(b" the then than tea on one ")
    grams, n = np.unique(ppm.text_grams(flat, words(flat))[0], return_counts=True)
    trie = ppm.build_trie(grams, n, *langid.counted(grams & np.uint64(0xFFFF), n))
    for context in (b" th", b"the ", b"xx t", b"xxxx", b"\xff\xff\xff\xff"):
        before = np.uint64(int.from_bytes(context) << 8)
        total = (10 ** trie.score(before + np.arange(256, dtype=np.uint64))).sum()
        assert 0.98 < total < 1 + 1e-9


def framed_text(text: str | None) -> bytes:
    return b"\xff" * 4 + b" ".join((text or "").encode().lower().split()) + b"\xff"


def plain_score(counts: Counter, framed: bytes) -> float:
    """The same prediction, symbol by symbol; ``counts`` holds (context, symbol)."""
    total = 0.0
    for at in range(4, len(framed)):
        gone: set[int] = set()
        for order in range(4, -1, -1):
            seen = {s: n for s in range(256) if (n := counts[framed[at - order:at], s])}
            left = {s: n for s, n in seen.items() if s not in gone}
            whole = sum(left.values()) + len(left)
            if framed[at] in left:
                total += math.log10(left[framed[at]] / whole)
                break
            total += math.log10(len(left) / whole) if left else 0
            gone |= set(seen)
        else:
            total -= math.log10(256 - len(gone))
    return total


def test_scores_come_from_running_text(spark, monkeypatch):
    """Made-up texts: contexts reach across words and lines, in training texts as in others."""
    monkeypatch.setattr(ppm, "CHUNK_BYTES", 60)
    learned = ["the cat sat on the mat\nthe dog sat", " on the mat\n\n the cat\t", "日本語の文 日本語", "qzx jvk wpf\nxqj zzv kkw", ""]
    rows = [(i, t, True) for i, t in enumerate(learned)] + [(10, "the mat sat on the cat", False), (11, "日本 ÿ", False), (12, None, False)]
    counts: Counter = Counter()
    for text in learned:
        framed = framed_text(text)
        counts.update((framed[at - k:at], framed[at]) for at in range(4, len(framed)) for k in range(5))
    made = spark.createDataFrame(rows, "doc_id long, text string, learn boolean").repartition(2)
    got = {r.id: r.score for r in ppm.score_texts(made, F.col("learn")).collect()}
    assert got.keys() == {i for i, _, _ in rows}
    for i, text, _ in rows:
        assert math.isclose(got[i], plain_score(counts, framed_text(text)), rel_tol=1e-9)


def test_archives_round_trip(spark):
    rows = [(1, "http://a/", "x\r\n\r\ny"), (2, None, None), (3, "u v", ""), (4, "http://b/", "x\r\n\r\ny"), (5, "é", "é" * 900_000)]
    from tagweave.session import new_output_path
    folder = new_output_path(spark, "test-archives", "a")
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    manifest = materialize(warc.write_archives(pages, folder), "test-manifest")
    got = {r.id: r for r in warc.read_archives(manifest, folder).collect()}
    for i, _, body in rows:
        body = (body or "").encode()
        assert got[i].payload_bytes == len(body) and got[i].payload_digest == warc.payload_digest(body)
        assert bytes(got[i].payload) == (body if got[i].record_type == "response" else b"")
    assert {i: r.refers_to for i, r in got.items()} == {1: None, 2: None, 3: 2, 4: 1, 5: None}


def test_archives_keep_every_payload_of_repeated_ids(spark):
    from tagweave.session import new_output_path
    folder = new_output_path(spark, "test-archives", "b")
    pages = spark.createDataFrame([(1, "u", "x"), (5, "u", "y"), (5, "u", "y"), (7, "u", "own"), (7, "u", "x"), (8, "u", "y")],
                                  "page_id long, url string, html string")
    manifest = materialize(warc.write_archives(pages, folder), "test-manifest")
    got = sorted((r.id, r.refers_to or 0, bytes(r.payload)) for r in warc.read_archives(manifest, folder).collect())
    assert got == [(1, 0, b"x"), (5, 0, b"y"), (5, 0, b"y"), (7, 0, b"own"), (7, 1, b""), (8, 5, b"")]
    assert warc.write_archives(pages.limit(0), folder).isEmpty()


def test_damaged_payloads_are_noticed():
    """The record is made up, and so is its damage."""
    whole = warc.record(7, "http://a/", b"some payload", None)
    assert warc.parse_record(whole)["payload_digest"] == warc.payload_digest(b"some payload")
    for damaged in (whole.replace(b"some payload", b"sOme payload"), whole[:-8]):
        with pytest.raises(ValueError, match="urn:page:7"):
            warc.parse_record(damaged)


def test_quality_counts(docs, none):
    refs = quality.fit_references(docs)
    for r in quality.rate_quality(docs, refs).filter("id is not null").collect():
        text = dict(made_texts())[r.id] or ""
        words = text.encode().split()
        runs = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
        covered = {k + j for k in range(len(words) - 2) if runs[tuple(words[k:k + 3])] > 1 for j in range(3)}
        full = [x for x in text.split("\n") if x.encode().split()]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(len(w.decode()) for w in words), len(full) - len(set(full)), len(covered))
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words)) and not (r.base_failed and r.kept)
    assert quality.rate_quality(none, quality.fit_references(none)).isEmpty()


def test_references_do_not_depend_on_partitions(spark):
    """Made-up texts, each of which holds the common words once."""
    made = spark.createDataFrame([(i, f"common words of text{i}", "en") for i in range(12)], "doc_id long, text string, lang string")
    one, many = (quality.fit_references(made.repartition(n, "doc_id")) for n in (1, 12))
    assert sorted(one.words[0])[-3:] == [12, 12, 12] and (one.words[0] == many.words[0]).all()
    assert (one.common[0] == many.common[0]).all() and (one.classes == many.classes).all()


def test_languages(spark, none):
    """Made-up sentences in two languages, and texts without a letter."""
    words = {"en": "the and of that with from this have", "de": "der und die das nicht mit von eine"}
    pick = random.Random(1)
    rows = [(i, " ".join(pick.choices(words[k].split(), k=20)), k) for i in range(20) for k in words]
    rows += [(99, None, "en"), (98, "12 — !", None)]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = langid.predict_language(made, langid.fit_profiles(made.filter("doc_id < 15"))).collect()
    assert all(0 <= r.score <= 1 for r in got)
    assert Counter(r.lang_pred for r in got) == {"en": 20, "de": 20, "und": 2}
    assert {r.lang_pred for r in langid.predict_language(made, langid.fit_profiles(none)).collect()} == {"und"}


def test_fingerprints(docs):
    got = fingerprint.with_fingerprint(docs.filter("doc_id is not null"), "text", "own").select("doc_id", "own").collect()
    own, texts = {r.doc_id: r.own for r in got}, dict(made_texts())
    for a, b in combinations(own, 2):
        assert (own[a] == own[b]) == ((texts[a] or "") == (texts[b] or "")) or len(own[a]) < 3 or a == 902
    pair = docs.sparkSession.createDataFrame([(own[0], own[0], own[907], own[3])], "a array<long>, b array<long>, c array<long>, d array<long>")
    r = pair.select(fingerprint.likeness(F.col("a"), F.col("b")), fingerprint.likeness(F.col("a"), F.col("c")),
                    fingerprint.likeness(F.col("a"), F.col("d"))).first()
    assert r[0] == r[1] == 1 and r[2] < 0.3


def test_near_copies_of_any_length_are_alike(spark):
    """Made-up texts that lose two characters at the end, or one in the middle."""
    pick = random.Random(3)
    prose = " ".join("".join(pick.choices("abcdefgh", k=5)) for _ in range(400))
    signs = "".join(chr(pick.randrange(0x4E00, 0x5200)) for _ in range(3000))
    pairs = [(prose[:n], prose[:n - 2]) for n in (30, 200, *range(700, 901, 20), 801, 2000)]
    pairs += [(signs[:n], signs[:n // 2] + signs[n // 2 + 1:n]) for n in (300, 801, 3000)]
    pairs += [(signs + prose[:900], signs), (prose[:801], prose[1000:1801]), (signs[:1000], signs[1000:2000])]
    made = spark.createDataFrame(pairs, "a string, b string").coalesce(1).withColumn("row", F.monotonically_increasing_id())
    made = fingerprint.with_fingerprint(fingerprint.with_fingerprint(made, "a", "own"), "b", "other")
    got = [r[0] for r in made.orderBy("row").select(fingerprint.likeness(F.col("own"), F.col("other"))).collect()]
    assert min(got[1:-3]) > 0.85 and min(got[0], got[-3]) > 0.5 and max(got[-2:]) < 0.1


def test_url_lists(spark):
    entries = spark.createDataFrame(
        [("l", "bad.example", "2024-01-10", True), ("l", "bad.example", "2024-02-01", False), ("l", "x.bad.example", "2024-03-01", True),
         ("m", None, "2024-01-01", True), ("m", "t.example", "2024-01-01", True), ("m", "t.example", "2024-01-01", False)],
        "list_name string, domain string, since string, listed boolean")
    cases = [("http://u:p@X.Bad.example:80/a", "2024-01-09", None), ("http://x.bad.example", "2024-01-10", "bad.example"),
             ("http://x.bad.example./", "2024-02-01", None), ("http://y.x.bad.example/?q", "2024-03-05", "x.bad.example"),
             ("http://notbad.example/", "2024-01-15", None), ("nonsense", "2024-01-15", None), (None, "2024-01-15", None),
             ("http://bad.example/", None, None), ("http://t.example", "2024-05-05", None)]
    made = spark.createDataFrame([(i, u, t) for i, (u, t, _) in enumerate(cases)], "page_id int, url string, fetched string")
    got = {r.id: (r.blocked, r.domain) for r in urls.judge_urls(made, entries).collect()}
    assert got == {i: (d is not None, d) for i, (_, _, d) in enumerate(cases)}


def test_pipeline_stages_keep_columns_and_pack_what_is_left(spark, odd):
    docs = corpus_pipeline.table(spark, odd, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = materialize(stage(spark, docs, odd), "test-stage")
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        docs = kept
    whole, sizes = Counter(), {}
    for row in corpus_pipeline.STAGES[-1][1](spark, docs, odd).collect():
        whole[row.doc_id] += row.length
        sizes[row.doc_id] = row.doc_tokens
    assert whole == sizes and set(sizes) == {r.doc_id for r in docs.select("doc_id").collect()}
    assert min(sizes.values()) > 1  # no document is empty but for its end mark


def test_intermediate_tables_are_removed(spark):
    from pathlib import Path
    from tagweave.session import shared_dir
    work = Path(shared_dir(spark).removeprefix("file:")) / "tagweave/work"
    before = set(work.glob("*"))
    made = spark.createDataFrame([(i, f"{'some words of a line ' * 3}{i % 3}") for i in range(9)], "doc_id long, text string")
    results = [lines.duplicate_lines(made), ngram_join.join_documents(made, 4, 85)]
    assert len(set(work.glob("*")) - before) == 2 and all(r.count() == 9 for r in results)


def test_pipeline_keeps_each_document_once(spark):
    """Made-up sentences; some rows are repeated and some have no id."""
    pick = random.Random(4)
    texts = [" ".join(pick.choices("the and of that with from this have been were".split(), k=40)) for _ in range(8)]
    rows = [*enumerate(texts[:6]), (3, texts[3]), (3, texts[3]), (None, texts[6]), (None, texts[7]), (None, texts[7]), (None, texts[0])]
    kept = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string")
    for stage in (corpus_pipeline.identify_language, corpus_pipeline.drop_duplicate_lines, corpus_pipeline.drop_similar_documents):
        kept = materialize(stage(spark, kept.withColumn("n_chars", F.length("text").cast("bigint")), ""), "test-once")
    got = kept.collect()
    assert sorted(r.text for r in got) == sorted(texts) and len({r.doc_id for r in got}) == len(texts)
    assert {r.doc_id: r.text for r in got if r.doc_id < 6} == dict(enumerate(texts[:6]))
