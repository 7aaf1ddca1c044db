"""Distances and verdicts of corpus operators against plain computations on made-up rows."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tagweave.llm import fingerprint, langid, quality, urls


def js_distance(p: list[float], q: list[float]) -> float:
    p, q = ([x / max(sum(v), 1) for x in v] for v in (p, q))
    half = lambda a, b: sum(x * math.log2(2 * x / (x + y)) for x, y in zip(a, b) if x)
    return math.sqrt(max(0, (half(p, q) + half(q, p)) / 2))


def byte_classes(text: str) -> list[int]:
    kinds = [b"\t\n\v\f\r ", None, b"#*$%&|<>", b"0123456789", bytes(range(65, 91)), bytes(range(97, 123)), bytes(range(128, 256))]
    found = [sum(b in kind for b in text.encode()) if kind else 0 for kind in kinds]
    found[1] = len(text.encode()) - sum(found)
    return found


def test_quality_distances_and_verdicts(spark):
    """Made-up texts in two languages, some of them of symbols, capitals or unusual words."""
    pick = random.Random(9)
    words = {k: [f"{a}{b}{k}" for a in "abcdefg" for b in "äeiou0x9"] for k in "st"}
    text = lambda k, n: " ".join(pick.choices(words[k], [1 / (i + 1) for i in range(len(words[k]))], k=n))
    learned = [(i, text(k, pick.randrange(300, 500)), k) for i in range(30) for k in "st"]
    odd = ["# $ % & * " * 30, text("s", 80).upper(), " ".join(f"w{i}" for i in range(70)), text("t", 49), text("s", 200) + " ### 日本 12", "", None]
    asked = [(i, t) for i, t in enumerate([text("s", 60), text("t", 400), *odd, *(text("s", 40) + " " + " ".join(f"q{i}" for i in range(n)) for n in range(10, 90, 10))])]
    common = {}
    for k in "st":
        counts = Counter(w for _, t, lang in learned if lang == k for w in t.split())
        top = counts.most_common(quality.COMMON_WORDS + 1)
        assert top[-2][1] > top[-1][1]  # no tie decides which words are common
        common[k] = dict(top[:-1]), sum(counts.values()) - sum(n for _, n in top[:-1])
    classes = {k: [sum(c) for c in zip(*(byte_classes(t) for _, t, lang in learned if lang == k))] for k in "st"}
    refs = quality.fit_references(spark.createDataFrame(learned, "doc_id long, text string, lang string").repartition(3))
    got = {r.id: r for r in quality.rate_quality(spark.createDataFrame(asked, "doc_id long, text string"), refs).collect()}
    verdicts = Counter()
    for i, t in asked:
        own, r = [w.lower() if w.isascii() else w for w in (t or "").split()], got[i]
        if len(own) < quality.MIN_WORDS:
            assert r.class_distance is None and r.word_distance is None and not r.kept
            continue
        near = min(js_distance(byte_classes(t), classes[k]) for k in "st")
        far = min(js_distance([*(own.count(w) for w in known), sum(w not in known for w in own)], [*known.values(), rest])
                  for known, rest in common.values())
        assert (r.class_distance, r.word_distance) == (pytest.approx(near), pytest.approx(far))
        assert r.kept == (not r.base_failed and near <= quality.MAX_CLASS_DISTANCE and far <= quality.MAX_WORD_DISTANCE)
        verdicts[r.kept] += 1
    assert min(verdicts[True], verdicts[False]) > 1


def letter_runs(text: str) -> Counter:
    """Runs of up to three letters, an edge of a word being 0; an edge in front adds nothing to a run's code."""
    found: Counter = Counter()
    for letters, word in groupby(text, str.isalpha):
        if letters:
            signs = [0, *(ord(c.lower()[0]) for c in word), 0]
            runs = [(c,) for c in signs[1:-1]] + [*zip(signs, signs[1:])] + [*zip(signs, signs[1:], signs[2:])]
            found.update(sum(c << (21 * k) for k, c in enumerate(reversed(run))) for run in runs)
    return found


def ranks(runs: Counter) -> dict[int, int]:
    first = sorted(runs, key=lambda c: (-runs[c], c))[:langid.PROFILE_LENGTH]
    return {c: place for place, c in enumerate(first)}


def test_language_distances(spark):
    """Made-up words of three alphabets' letters; the nearest profile wins, the first by name if two are equal."""
    pick = random.Random(3)
    signs = {"aa": "abcdeéf", "bb": "cdefghi", "cc": "жзиклab"}
    text = lambda k, n: "".join(pick.choice(signs[k]) + pick.choice(["", "", "", " ", ". 1"]) for _ in range(n))
    learned = [(text(k, 900), k) for k in signs for _ in range(4)]
    learned += [(t, "zz") for t, k in learned if k == "aa"]
    asked = [*enumerate([*(text(k, n) for k in signs for n in (1, 5, 60, 2000)), text("aa", 50) + text("cc", 60), "QÉ", "12", None])]
    profiles = {k: ranks(sum((letter_runs(t) for t, lang in learned if lang == k), Counter())) for k in [*signs, "zz"]}
    fitted = langid.fit_profiles(spark.createDataFrame(learned, "text string, lang string").repartition(3))
    got = {r.id: r for r in langid.predict_language(spark.createDataFrame(asked, "doc_id long, text string"), fitted).collect()}
    most = langid.PROFILE_LENGTH
    for i, t in asked:
        own = ranks(letter_runs(t or ""))
        if not own:
            assert (got[i].lang_pred, got[i].score) == (langid.UNKNOWN, 0)
            continue
        away = {k: sum(abs(known[c] - place) if c in known else most for c, place in own.items()) for k, known in profiles.items()}
        best = min(sorted(away), key=away.get)
        assert (got[i].lang_pred, got[i].score) == (best, pytest.approx(1 - away[best] / (most * len(own))))


def test_url_verdicts_equal_a_replay_of_the_lists(spark):
    """Made-up entries and captures; for each capture the lists are replayed up to its time."""
    pick = random.Random(4)
    names = ["example", "a.example", "b.a.example", "c.example", "other", "x.other"]
    entries = [(pick.choice("lm"), pick.choice(names), pick.randrange(30), pick.random() < 0.6) for _ in range(60)]
    captures = [(i, f"http://{pick.choice(['', 'w.'])}{pick.choice(names)}/{i}", pick.randrange(-2, 33)) for i in range(300)]
    entered = spark.createDataFrame(entries, "list_name string, domain string, since int, listed boolean")
    got = urls.judge_urls(spark.createDataFrame(captures, "page_id int, url string, fetched int"), entered).collect()
    assert len(got) == len(captures)
    state = lambda key, time: min(((-since, listed) for a, b, since, listed in entries if (a, b) == key and since <= time), default=(0, False))[1]
    wanted = {}
    for i, url, time in captures:
        host = url.split("/")[2]
        active = [(-len(d), name, d) for d in names for name in "lm" if (host == d or host.endswith("." + d)) and state((name, d), time)]
        wanted[i] = min(active)[1:] if active else (None, None)
    assert {r.id: (r.list_name, r.domain) for r in got} == wanted and len({r.blocked for r in got}) == 2


def test_likeness_follows_the_share_of_common_text(spark):
    """Made-up texts that share their first words: the likeness is near the similarity of their word runs."""
    pick = random.Random(5)
    word = lambda: "".join(pick.choices("abcdefgh", k=6))
    size, rows = 3000, []
    for share in (0.0, 0.25, 0.5, 0.75, 1.0):
        start = [word() for _ in range(int(size * share))]
        rows.append((share, *(" ".join(start + [word() for _ in range(size - len(start))]) for _ in "ab")))
    made = spark.createDataFrame(rows, "share double, a string, b string")
    made = fingerprint.with_fingerprint(fingerprint.with_fingerprint(made, "a", "own"), "b", "other")
    for share, like in made.select("share", fingerprint.likeness(F.col("own"), F.col("other"))).collect():
        assert like == pytest.approx(share / (2 - share), abs=0.2)
