"""Fill-in-the-middle texts against a direct rearrangement of plain strings."""

from __future__ import annotations

import hashlib

import pytest

from tagweave.llm import infill

ODD = [(1, None), (2, ""), (3, "x"), (4, "größer 漢字 🙂 als"), (5, "has a <M> in it"), (None, "no id here"), (6, "< P>< S>"),
       (7, "ab<"), (8, "S>cd"), (9, "é" * 5000), (1, "the same id again"), (10, "line\none\n\n")]


def made_rows():
    """Made-up texts of many sizes, beside odd ones."""
    return ODD + [(100 + i, "word é 漢 " * (i % 23) + "end"[:i % 4]) for i in range(200)]


def expected(key, text):
    """Form, parts and result for one text, by slicing the string."""
    text = text or ""
    code = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(code[k:k + 8], 16) for k in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", None, None, text
    one, two, three = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return "spm", a, b - a, f"<S>{three}<P>{one}<M>{two}"
    return "psm", a, b - a, f"<P>{one}<S>{three}<M>{two}"


@pytest.mark.parametrize("frame_chars", [3, 7, 1 << 16])
def test_texts_equal_slices_of_strings(spark, frame_chars):
    rows = made_rows()
    docs = spark.createDataFrame([(i, t, 1, "f") for i, t in rows], "doc_id long, text string, n int, frames string").repartition(3)
    made = infill.fill_in_middle(infill.choose_cuts(infill.frame_texts(docs, frame_chars=frame_chars))).cache()
    sha = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    wanted = sorted((str(i), len(t or ""), *expected(i, t)[:3], sha(expected(i, t)[3]), sha(t)) for i, t in rows)
    assert sorted((str(r[0]), *r[1:]) for r in infill.text_digests(made).collect()) == wanted
    texts = sorted((str(r.id), r.text) for r in infill.plain_texts(made).collect())
    assert texts == sorted((str(i), expected(i, t)[3]) for i, t in rows)
    assert {f for _, _, f, *_ in wanted} == {"plain", "psm", "spm"}
    assert all(r.ends == sorted(r.ends) and (r.ends or [0])[-1] == r.n + (0 if r.form == "plain" else 9) for r in made.collect())


def test_frames_without_a_cut_stay_as_they_are(spark):
    docs = spark.createDataFrame([(i, "".join(chr(97 + (i + k) % 26) for k in range(1000))) for i in range(20)], "doc_id long, text string")
    framed = infill.frame_texts(docs, frame_chars=50)
    before = {r.id: set(map(bytes, r.frames)) for r in framed.collect()}
    for row in infill.fill_in_middle(infill.choose_cuts(framed)).collect():
        assert len(before[row.id] - set(map(bytes, row.frames))) <= 2


def test_an_empty_table_gives_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert infill.text_digests(infill.fill_in_middle(infill.choose_cuts(infill.frame_texts(none)))).collect() == []
