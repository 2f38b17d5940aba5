"""The corpus pipeline and the registered jobs on a small folder of made-up tables."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from camwatch.llm import queries
from camwatch.llm.secrets import find_secrets
from tests.llm.conftest import DOCUMENTS
from tests.llm.odd import ODD_TEXTS

CLASHING = ["kept", "row", "loser", "lost_lines", "kept_lines", "is_good", "named", "steps", "chances", "copies", "size"]


def made_up_tables():
    draw = random.Random(12)
    words = ["".join(draw.choice("etaoinshrdlu") for _ in range(draw.randrange(2, 9))) for _ in range(900)]
    say = lambda n: " ".join(draw.choice(words) for _ in range(n)) + "."
    items = [(i, say(30)) for i in range(5)] + [(None, say(20)), (9, None)]
    rows = [(i, say(draw.randrange(60, 200))) for i in range(300)]
    labels = [(i, 1, 0) for i in range(0, 200)]
    for i in range(300, 420):  # junk
        rows.append((i, " ".join(draw.choice(["$$$", "###", "%%%%"]) for _ in range(80))))
        labels.append((i, 0, 0))
    rows += [(500 + i, rows[i][1].replace(" ", "  ", 1)) for i in range(10)]  # copies but for white space
    rows += [(520 + i, say(50) + "\n" + rows[20 + i][1] + "\n" + say(50)) for i in range(5)]  # a line of an earlier document
    rows += [(540 + i, say(40) + " " + items[i][1] + " " + say(40)) for i in range(5)]
    rows += [(600 + i, text) for i, text in enumerate(ODD_TEXTS)] + [(None, say(80)), (601, "")]
    return rows, labels, items


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows, labels, items = made_up_tables()
    docs = spark.createDataFrame([(i, t, "en", f"src{(i or 0) % 3}", None if t is None else len(t)) for i, t in rows], DOCUMENTS)
    docs.select("*", *[F.lit(n).alias(c) for n, c in enumerate(CLASHING)]).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_every_stage_takes_effect(spark, folder):
    docs = queries.table(spark, folder, "documents")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        kept[name] = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
        assert docs.columns[:len(columns)] == columns
        assert docs.where(" or ".join(f"`{c}` <> {n}" for n, c in enumerate(CLASHING))).isEmpty()
    text = dict(made_up_tables()[0])
    good = set(range(300)) | set(range(500, 510)) | set(range(520, 525)) | set(range(540, 545))
    quality, lines, copies, clean, mixed = kept.values()
    assert len(good & set(quality)) > 0.97 * len(good) and not set(range(300, 420)) & set(quality)
    assert all(text[20 + i] not in lines[520 + i] for i in range(5)) and lines[7] == text[7]
    assert not set(range(500, 510)) & set(copies) and set(range(300)) & set(lines) <= set(copies)
    assert set(copies) - set(clean) == set(range(540, 545)) & set(copies)
    assert 0.4 * len(clean) < len(mixed) < len(clean)


def test_whole_run_and_empty_tables(spark, folder, tmp_path):
    assert corpus_pipeline.run(spark, folder).count() > 100
    for name in ("documents", "labels", "benchmark"):
        queries.table(spark, folder, name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def digest(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def part(doc_id):
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % 5


def test_registered_jobs(spark, folder):
    rows = made_up_tables()[0]

    def run(job):
        found = job(spark, folder)
        return found.columns, [r for r in found.collect()]

    columns, found = run(queries.deduplicated_lines)
    assert columns == ["doc_id", "n_lines", "n_dropped", "kept_sha256"] and len(found) == len(rows)
    assert {r.kept_sha256 for r in found if r.doc_id == 7} == {digest(rows[7][1])}
    assert {r.n_dropped for r in found if r.doc_id == 520} == {1}

    columns, found = run(queries.document_quality)
    assert columns == ["doc_id", "held_out", "score", "predicted"] and len(found) == len(rows)
    assert all(r.held_out == (part(r.doc_id) == 0) for r in found if r.doc_id is not None)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)

    columns, found = run(queries.secrets_in_documents)
    assert columns == ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    expected = sorted(",".join(f"{k}:{a}:{b}" for a, b, k in find_secrets(t or "")) for _, t in rows)
    assert sorted(r.spans for r in found) == expected

    columns, found = run(queries.documents_without_repeated_passages)
    assert columns == ["doc_id", "n_words", "n_removed", "kept_sha256"] and len(found) == len(rows)
    assert {(r.n_removed, r.kept_sha256) for r in found if r.doc_id == 500} == {(len(rows[0][1].split()), digest(""))}

    columns, found = run(queries.text_probabilities)
    assert columns[:2] == ["doc_id", "held_out"] and len(found) == len(rows)
    assert all(r.held_out == (part(r.doc_id) == 1) for r in found if r.doc_id is not None)
    assert len({r.train_tokens for r in found}) == 1 and all(r.n_known <= r.n_tokens for r in found)
