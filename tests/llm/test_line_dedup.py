"""Line de-duplication against a plain-Python rule."""

import random

import pytest

from camwatch.llm.line_dedup import drop_repeated_lines
from tests.llm.odd import ODD_TEXTS

WHITE = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE))


def expected(rows):
    first = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            first[key(line)] = min(doc_id, first.get(key(line), doc_id))
    out = {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or first[key(x)] == doc_id]
        out[doc_id] = (None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept))
    return out


@pytest.mark.parametrize("batches", [1, 3, 7])
def test_matches_rule(documents, batches):
    r = random.Random(batches)
    pool = ["short", "exactly 10", "A longer line of text", "  a LONGER line of text\t", "", "ünïcödé", "äöüäöüäöüä", "x" * 5000]
    texts = [*ODD_TEXTS] + ["\n".join(r.choice([*pool, f"own line {i} {r.random()}"]) for _ in range(r.randrange(1, 9)))
                            for i in range(80)]
    rows = list(zip(r.sample(range(1000), len(texts)), texts))
    found = drop_repeated_lines(documents(rows), batches)
    assert {x.doc_id: (x.text, x.n_lines, x.n_dropped) for x in found.collect()} == expected(rows)


def test_missing_ids_repeats_and_clashing_columns(spark):
    line = "a line that repeats"
    rows = [(None, line, 7), (3, line, 7), (3, line, 7), (4, line, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines int")
    found = sorted(map(tuple, drop_repeated_lines(docs).select("doc_id", "text", "n_dropped").collect()), key=str)
    assert found == [(3, line, 0), (3, line, 0), (4, "", 1), (None, line, 0)]
    assert drop_repeated_lines(docs.limit(0)).count() == 0
