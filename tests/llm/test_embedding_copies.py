"""Near-duplicate vectors against all pairs."""

import numpy as np

from camwatch.llm.embedding_copies import most_different_signs, near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("camwatch.llm.tiles.tile_members.__defaults__", (20,))
    r = np.random.default_rng(2)
    centres = r.standard_normal((12, 32))
    vectors = np.concatenate([c + 0.12 * r.standard_normal((15, 32)) for c in centres] + [centres[:3]] * 30).astype(np.float32)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors, 10)]
    odd = [None, [], [0.0] * 32, [1.0, None] * 16, [float("nan")] * 32, [float("inf")] * 32, [1.0, 2.0]]
    rows += [(1000 + i, v, None) for i, v in enumerate(odd)]
    found = {x.vec_id: (x.n_links, x.component_id, x.kept) for x in near_duplicate_vectors(
        spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    group = np.arange(len(vectors))
    for _ in group:
        group = np.minimum(group, np.where(near, group[None, :], len(group)).min(axis=1))
    wanted = {i + 10: (int(near[i].sum()), int(group[i]) + 10, group[i] == i) for i in range(len(vectors))}
    assert found == wanted | {1000 + i: (0, 1000 + i, True) for i in range(len(odd))}


def test_missing_ids_and_empty_table(spark):
    vectors = spark.createDataFrame([(None, [1.0, 0.0], 1), (2, [1.0, 0.0], 1), (2, [1.0, 0.0], 1)], SCHEMA)
    found = sorted(map(tuple, near_duplicate_vectors(vectors).collect()), key=str)
    assert found == [(2, 1, 2, True), (2, 1, 2, True), (None, 0, None, None)]
    assert near_duplicate_vectors(vectors.limit(0)).count() == 0


def test_sketches_keep_pairs_at_the_threshold_and_drop_unrelated_ones():
    r = np.random.default_rng(3)
    a, other = r.standard_normal((2, 2000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    other -= (other * a).sum(axis=1, keepdims=True) * a
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    near = 0.95 * a + np.sqrt(1 - 0.95 ** 2) * other
    directions = r.standard_normal((64, 512))
    signs = lambda m: m @ directions >= 0
    most = most_different_signs(512, 0.95)
    assert ((signs(a) != signs(near)).sum(axis=1) <= most).all()
    assert ((signs(a) != signs(other)).sum(axis=1) > most).all()
