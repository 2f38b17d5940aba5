"""Near-copy groups against a brute-force join over all pairs."""

import random

import numpy as np
import pytest

from camwatch.llm.ngram_jaccard import keep_one_of_each_group, near_copy_groups, spanning_links
from camwatch.llm.tiles import key_members, pivot_tiles, remaining_tiles
from tests.llm.odd import ODD_TEXTS


def shingles(text, words):
    w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        w = w.replace(c, " ")
    w = [x for x in w.split(" ") if x]
    return {tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()


def brute(rows, words, percent):
    sets = {d: shingles(t, words) for d, t in rows}
    group = {d: d for d in sets}
    changed = True
    ids = sorted(sets)
    pairs = [(a, b) for a in ids for b in ids if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in pairs:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return {d: (len(sets[d]), group[d]) for d in ids}


def family(seed, copies, length, edits):
    r = random.Random(seed)
    base = [f"w{r.randrange(400)}" for _ in range(length)]
    out = []
    for _ in range(copies):
        text = list(base)
        for _ in range(r.randrange(edits)):
            text[r.randrange(length)] = f"x{r.randrange(10**6)}"
        out.append(" ".join(text))
    return out


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80)])
def test_groups_match_brute_force(documents, words, percent):
    texts = [*ODD_TEXTS, *ODD_TEXTS[3:6], "ONE two\tTHREE"]
    for seed in range(12):
        texts += family(seed, 8, 30 + 25 * seed, 9)
    rows = list(enumerate(texts, start=5))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copy_groups(documents(rows), words, percent).collect()}
    assert found == brute(rows, words, percent)


def test_large_group_is_cut_into_tiles(documents, monkeypatch):
    monkeypatch.setattr("camwatch.llm.ngram_jaccard.TILE_ROWS", 6)
    rows = list(enumerate(family(3, 60, 90, 8)))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copy_groups(documents(rows), 4, 85).collect()}
    assert found == brute(rows, 4, 85)


def test_groups_that_pivots_leave_apart_still_meet(documents, monkeypatch):
    monkeypatch.setattr("camwatch.llm.ngram_jaccard.TILE_SHINGLES", 400)
    base = [f"w{i}" for i in range(90)]
    rows = list(enumerate(" ".join(f"y{i}" if i < changed else w for i, w in enumerate(base)) for changed in range(60)))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copy_groups(documents(rows), 4, 85).collect()}
    assert found == brute(rows, 4, 85)


def test_tiles_of_a_large_group_grow_with_its_size(spark):
    def tiles(near):
        nodes = spark.range(5000).selectExpr("id as node", "array(1L) as keys", "1L as weight")
        members = key_members(nodes, 50, 10**6)
        linked = nodes.where(f"node < {near}").selectExpr("node", "0L as component")
        return members, pivot_tiles(members), remaining_tiles(members, linked)

    members, first, rest = tiles(5000)
    assert first.count() <= 5000 + 100 * 4 and rest.count() == 0
    met = tiles(4990)[2].collect()
    assert len(met) < 2 * 5000
    by_tile = {}
    for r in met:
        by_tile.setdefault((r.a, r.b), []).append(r)
    pairs = {frozenset((x.node, y.node)) for rows in by_tile.values() for x in rows for y in rows
             if x.node < y.node and (x.a == x.b or x.side != y.side)}
    assert all(frozenset((lone, other)) in pairs for lone in range(4990, 5000) for other in range(5000) if lone != other)


def test_missing_ids_repeats_and_extra_columns(spark):
    rows = [(None, "a b c d e f", 1), (2, "a b c d e f", 1), (2, "a b c d e f", 1), (1, "q r s t u v", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id long")
    found = near_copy_groups(docs).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, found), key=str) == [(1, 1), (2, 2), (2, 2), (None, None)]
    assert keep_one_of_each_group(docs).count() == 4
    assert near_copy_groups(docs.limit(0)).count() == 0


def test_bitmap_bound_drops_no_link():
    r = np.random.default_rng(1)
    base = np.sort(r.integers(0, 2**63, 200).astype(np.uint64))
    sets = [np.sort(np.concatenate([base[k:], r.integers(0, 2**63, k // 2).astype(np.uint64)])) for k in range(0, 60, 2)]
    joined = {0}
    for i, j in spanning_links(sets, 85):
        joined |= {i, j}
    near = {i for i, s in enumerate(sets) if 100 * len(np.intersect1d(base, s)) >= 85 * len(np.union1d(base, s))}
    assert near <= joined
