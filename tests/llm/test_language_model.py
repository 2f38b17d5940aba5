"""Language-model scores: word base line against a plain count, chances that sum to one, held-out gain."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from camwatch.llm.language_model import ORDER, _whole_roots, byte_logs, build_trie, score_texts
from tests.llm.odd import ODD_TEXTS


def tokens(text):
    for c in "\t\n\x0b\x0c\r":
        text = (text or "").replace(c, " ")
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in text.split(" ") if w] + [None]


def sample():
    """Texts in which most words follow from the one before, which word frequencies cannot tell."""
    r = random.Random(9)
    words = ["".join(r.choice("etaoinsh") for _ in range(r.randrange(2, 8))) for _ in range(60)]
    texts = []
    for _ in range(150):
        at, text = r.randrange(60), []
        for _ in range(60):
            at = (7 * at + 3) % 60 if r.random() < 0.9 else r.randrange(60)
            text.append(words[at] if r.random() < 0.98 else f"new{r.random()}")
        texts.append(" ".join(text))
    return [(i, t, i % 5 == 1) for i, t in enumerate([*ODD_TEXTS, *texts])]


@pytest.mark.parametrize("frequent", [1 << 19, 10])
def test_base_score_and_held_out_gain(spark, monkeypatch, frequent):
    monkeypatch.setattr("camwatch.llm.language_model.FREQUENT", frequent)
    rows = sample()
    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").repartition(4)).collect()
    count = Counter(w for _, t, held in rows if not held for w in tokens(t))
    n, v = sum(count.values()), len(count)
    assert len(found) == len(rows)
    for x in found:
        own = tokens(rows[x.doc_id][1])
        assert (x.n_tokens, x.n_known, x.train_tokens) == (len(own), sum(count[w] > 0 for w in own), n)
        base = sum(math.log10((count[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own)
        assert x.base_score == pytest.approx(base, rel=1e-9)
    held = [x for x in found if x.held_out and x.doc_id >= len(ODD_TEXTS)]
    assert sum(x.score for x in held) > sum(x.base_score for x in held)


def test_rare_contexts_count_in_full(spark, monkeypatch):
    rows = sample()
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").repartition(4)
    wanted = {x.doc_id: x.score for x in score_texts(docs).collect()}
    monkeypatch.setattr("camwatch.llm.language_model.NODES", 500)
    assert {x.doc_id: x.score for x in score_texts(docs).collect()} == pytest.approx(wanted, rel=1e-9)


def test_roots_are_never_cut(monkeypatch):
    monkeypatch.setattr("camwatch.llm.language_model._ROOTED", 20)
    roots = np.repeat([1, 2, 3, 4, 5], [3, 50, 1, 30, 7])
    table = pa.table({"root": roots, "item": np.arange(len(roots)), "n": np.ones(len(roots), np.int64)})
    parts = [items for items, _ in _whole_roots(table.to_batches(max_chunksize=8))]
    assert np.concatenate(parts).tolist() == list(range(len(roots)))
    assert len(parts) > 1 and all(roots[a[-1]] != roots[b[0]] for a, b in zip(parts, parts[1:]))


def test_chances_after_any_context_sum_to_one(spark):
    grams = [(int.from_bytes(bytes(c), "big"), n) for c, n in [
        ([255] * ORDER + [97], 5), ([255] * (ORDER - 1) + [97, 98], 3), ([255] * (ORDER - 1) + [97, 99], 2),
        ([97] * (ORDER + 1), 7)]]
    trie = build_trie(spark.createDataFrame(grams, "item long, n long"))
    for context in ([255] * ORDER, [255] * (ORDER - 1) + [97], [97] * ORDER, [1] * ORDER, [1] * (ORDER - 1) + [97]):
        start = int.from_bytes(bytes(context), "big") << 8
        assert (10 ** byte_logs(start + np.arange(256), trie)).sum() == pytest.approx(1)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "ab", None), (2, None, True)], "doc_id long, text string, held_out boolean")
    found = {x.doc_id: x.score for x in score_texts(docs).collect()}
    assert found == {1: pytest.approx(-3 * math.log10(256)), 2: pytest.approx(-math.log10(256))}
    assert score_texts(docs.limit(0)).count() == 0
