"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from tagweave.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + (len(a) >= len(b)):] == b[k + (len(b) >= len(a)):]


def expected(texts, min_letters, min_count, ratio):
    lower = str.maketrans({chr(65 + k): chr(97 + k) for k in range(26)})
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= min_letters and n >= min_count}
    near = {w: sorted((-counts[o], o) for o in counts if one_edit(w, o)) for w in counts}
    form = {w: (o[0][1] if o and -o[0][0] >= ratio * counts[w] else None) for w, o in near.items()}
    rows = []
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, n, len(near[word]), form[word] and counts[form[word]]))
    return rows


def made_texts():
    """Made-up texts: words of few letters, so that many are near each other, in a skewed choice."""
    pick = random.Random(3)
    stems = ["".join(pick.choice("abcdé") for _ in range(pick.randrange(1, 9))) for _ in range(40)]
    texts = []
    for _ in range(300):
        line = []
        for _ in range(40):
            word = stems[min(int(pick.expovariate(0.15)), 39)]
            if pick.random() < 0.2:
                k = pick.randrange(len(word))
                word = word[:k] + pick.choice(["", "b", "É", "ab"]) + word[k + 1:]
            line.append(word.capitalize() if pick.random() < 0.1 else word)
        texts.append(pick.choice([" ", "-", "1 ", " ", "漢"]).join(line))
    return texts + [None, "", "123", "x" * 3000, "Ààÿ×÷ " * 9]


def test_variants_equal_all_pairs(spark):
    texts = made_texts()
    docs = spark.createDataFrame([(t, 1, "k") for t in texts], "text string, n int, key string").repartition(3)
    for limits in ((1, 1, 5), (4, 2, 2), (6, 5, 5)):
        got = [tuple(r) for r in spelling.spelling_variants(docs, "text", *limits).collect()]
        wanted = expected(texts, *limits)
        assert Counter(got) == Counter(wanted)
        assert any(r[1] for r in wanted)
    assert any(r[1] and r[1] != r[2] for r in expected(texts, 1, 1, 5))


def test_keys_are_never_broadcast(spark, scratch, capsys):
    """A word has some twenty keys; those of a small word table can fill the driver's memory."""
    counts = [("letter", 50), ("leter", 5), ("lettre", 7)]
    spark.createDataFrame(counts, "word string, n bigint").write.parquet(f"{scratch}/words")
    near = spelling.near_words(spark.read.parquet(f"{scratch}/words"))
    near.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert sorted(map(tuple, near.collect())) == [("leter", "letter", 50), ("letter", "leter", 5)]


def test_no_text_gives_no_words(spark):
    for rows in ([], [(None,), ("",)]):
        assert spelling.spelling_variants(spark.createDataFrame(rows, "text string")).collect() == []
