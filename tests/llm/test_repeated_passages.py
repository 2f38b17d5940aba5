import random
import re
from collections import Counter

import pytest

from camwatch.llm.repeated_passages import remove_repeated_passages

# Made up for the test: a small vocabulary, so that short windows repeat by chance.
WORDS = ["camera", "gate", "north", "Gate", "alarm", "é", " ", "a"]


def by_hand(texts, words):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(s[i:i + words]) for s in split for i in range(len(s) - words + 1))
    for s in split:
        gone = set()
        for i in range(len(s) - words + 1):
            if seen[tuple(s[i:i + words])] > 1:
                gone.update(range(i, i + words))
        yield len(s), len(gone), " ".join(w for i, w in enumerate(s) if i not in gone)


def check(spark, rows, words, shortest=8):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, covered int")
    got = remove_repeated_passages(docs, words, shortest)
    assert got.columns == ["doc_id", "n_words", "n_removed", "text"]
    expected = [(r[0], *e) for r, e in zip(rows, by_hand([r[1] for r in rows], words))]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)
    return expected


@pytest.mark.parametrize("words, shortest", [(3, 8), (5, 1), (12, 2), (35, 8)])
def test_equals_a_search_of_all_windows(spark, words, shortest):
    draw = random.Random(words)
    passages = [draw.choices(WORDS, k=draw.randint(words - 1, 3 * words)) for _ in range(4)]
    rows = []
    for i in range(60):
        parts = [draw.choices(WORDS, k=draw.randint(0, 2 * words)) + draw.choice(passages) for _ in range(draw.randint(0, 3))]
        rows.append((i, draw.choice([" ", "\n", " \t"]).join(w for p in parts for w in p)))
    expected = check(spark, rows, words, shortest)
    assert any(removed for _, _, removed, _ in expected)


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(200_000))
    rows = [(1, None), (2, ""), (3, " \n"), (4, "a " * 50), (None, "x y z " * 30), (None, "x y z " * 30), (5, "one"),
            (6, long), (7, "w5 " + long[-600:]), (7, "p q r s"), (7, "p q r s"), (8, " ".join(f"v{i}" for i in range(35)))]
    check(spark, rows, 35)


def test_no_rows(spark):
    check(spark, [], 35)
