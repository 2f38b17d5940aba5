import hashlib
import random

import pytest
from pyspark.sql import functions as F

from camwatch.llm import merkle


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """Root over ``nodes`` and, for each, its siblings level by level."""
    proofs, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    proofs[leaf] += [nodes[j] for j in run if j != i]
        nodes, under = [digest(*(nodes[i] for i in r)) for r in runs], [sum((under[i] for i in r), []) for r in runs]
    return nodes[0], proofs


def by_hand(rows):
    """(id, leaf, subroot, root, digest of the proof) of rows (id, tree, text)."""
    trees = {}
    for id_, name, text in rows:
        leaf = digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (id_, text)))
        trees.setdefault(name, []).append((id_ is not None, id_ or 0, leaf))
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    lower = [tree([leaf for *_, leaf in sorted(trees[n])]) for n in names]
    root, upper = tree([subroot for subroot, _ in lower])
    for name, (subroot, proofs), top in zip(names, lower, upper):
        for (known, id_, leaf), proof in zip(sorted(trees[name]), proofs):
            yield id_ if known else None, leaf, subroot, root, digest(*proof, *top)


def manifest(spark, rows):
    df = spark.createDataFrame(rows, "id long, tree string, text string")
    # Columns with names that the operator uses itself.
    df = df.withColumn("node", F.lower("text")).withColumn("part", F.lit(1)).withColumn("kept", F.lit(2))
    return merkle.dataset_manifest(df.withColumn("leaf", merkle.row_digest("id", "text")))


@pytest.mark.parametrize("part_levels", [1, 3])
def test_equals_a_tree_built_by_hand(spark, monkeypatch, part_levels):
    monkeypatch.setattr(merkle, "PART_LEVELS", part_levels)
    sizes = {None: 1, "": 8, "de": 9, "en": 700, "é": 513, "fr": 64, "nl": 65, "=": 2, "a": 72, "b": 16, "zh": 129}
    rows = [(i * 3, name, f"Text {i}") for name, n in sizes.items() for i in range(n)]
    random.Random(1).shuffle(rows)
    got = manifest(spark, rows)
    checked = got.select("id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")),
                         merkle.folded_root(F.col("leaf"), F.col("proof")), "kept.kept").collect()
    assert sorted(r[:5] for r in checked) == sorted(by_hand(rows))
    assert all(r[5] == r.root and r[6] == 2 for r in checked)


def test_changed_rows_lead_elsewhere(spark):
    got = manifest(spark, [(i, "en", t) for i, t in enumerate(["A", "b", "C", None, "", "x" * 100_000])])
    changed = merkle.folded_root(merkle.row_digest("id", "kept.node"), F.col("proof")) != F.col("root")
    assert [r[0] for r in got.where(changed).orderBy("id").select("id").collect()] == [0, 2]


def test_odd_rows(spark):
    for rows in ([(None, None, None)], [(1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (None, "a", "z"), (None, None, "z")]):
        got = manifest(spark, rows).select("id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")))
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(by_hand(rows), key=repr)
    assert manifest(spark, []).count() == 0
