"""License notices against a plain search, and with edits that the test makes."""

from __future__ import annotations

import random
import re

from tagweave.llm import licenses

NAMES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

ODD = [None, "", " \n", "MIT license", "MIT\nLicense-MIT license", "emit license", "mit licenses", "CC BY", "cc, by; cc by cc by",
       "Permit licence", "é MIT License é", "the GNU General\n * Public License", "漢mit license", "mit license漢", "gnu general public",
       "public license. gnu general", "cc", "by cc", "KMIT license"]


def made_texts():
    """Made-up texts with license names among other words and marks."""
    pick = random.Random(2)
    parts = ["gnu", "general", "public", "License", "apache", "cc", "by", "MIT", "the", "words", "漢字", "1", "é"]
    named = [n.upper() if k % 2 else n for k, n in enumerate(NAMES)]
    return ODD + ["".join(pick.choice(parts + named) + pick.choice([" ", "\n", "-", ", "]) for _ in range(pick.randrange(80)))
                  for _ in range(200)]


def expected(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = [(k, label) for name, label in NAMES.items() for k in range(len(found))
              if found[k:k + len(name.split())] == name.split()]
    starts = [k for k, _ in places]
    return len(found), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


def test_names_equal_a_plain_search(spark):
    rows = [*enumerate(made_texts())]
    docs = spark.createDataFrame([(i, t, 1, "s") for i, t in rows], "doc_id long, text string, n_words int, spans string").repartition(3)
    got = {r[0]: r for r in licenses.license_labels(licenses.scan_licenses(docs)).collect()}
    for key, text in rows:
        assert tuple(got[key][1:6]) == expected(text), text
        assert set(expected(text)[4].split(",")) <= set(got[key].labels.split(",")) | {""}
        assert (got[key].score == 1) == any(s.edits == 0 for s in got[key].spans) and 0 <= got[key].score <= 1


def edited(text: str, edits: int, pick: random.Random) -> str:
    """The text with changed characters, its first and last excepted."""
    for _ in range(edits):
        k = pick.randrange(1, len(text) - 1)
        text = text[:k] + pick.choice(["", "é", "漢" + text[k]]) + text[k + 1:]
    return text


def test_notices_with_few_edits_are_found_where_they_are():
    from tagweave.llm.textbatch import Flat
    import numpy as np
    import pyarrow as pa
    pick, scanner = random.Random(4), licenses.Scanner(licenses.NOTICES)
    for k, notice in enumerate(licenses.NOTICES):
        for edits in [*range(notice.edits + 1)] * 4:
            changed = edited(notice.text, edits, pick)
            texts = ["words before", f"é 漢 {changed} more", changed, "after"]
            raw = [t.encode() for t in texts]
            flat = Flat(pa.record_batch({"id": [*range(4)]}), np.frombuffer(b"".join(raw), np.uint8),
                        np.concatenate(([0], np.cumsum([*map(len, raw)]))))
            spaced = licenses.spaced_words(flat)
            found = [s for s in scanner.scan(spaced) if s[0] == k]
            rows = np.searchsorted(spaced.rows, [s[1] for s in found], "right") - 1
            assert sorted(rows.tolist()) == [1, 2], (notice, changed)
            assert all(s[3] <= edits for s in found)


def test_an_empty_table_gives_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert licenses.license_labels(licenses.scan_licenses(none)).collect() == []
