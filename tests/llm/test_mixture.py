"""Source mixing: expected sizes, whole and repeatable results, odd sources."""

import pytest

from camwatch.llm.mixture import mix_sources


def docs_of(documents, sizes):
    rows, i = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            rows.append((i, f"text {i:06}", source))
            i += 1
    return documents(rows)


def test_shares_meet_weights(spark, documents):
    docs = docs_of(documents, {"big": 6000, "mid": 1500, "tiny": 100, None: 400})
    weights = spark.createDataFrame([("big", 1.0), ("mid", 1.0), ("tiny", 1.0), (None, 1.0), ("absent", 9.0)],
                                    "source string, weight double")
    mixed = mix_sources(docs, weights)
    count = {x.source: x["count"] for x in mixed.groupBy("source").count().collect()}
    for source in ("big", "mid", "tiny", None):  # each aims at 2,000; its deviation grows with the rate
        assert count[source] == pytest.approx(2000, abs=4 * (2000 ** 0.5) * 1.3)
    assert mixed.groupBy("doc_id", "copy").count().where("count > 1").count() == 0
    again = mix_sources(docs, weights).select("doc_id", "copy")
    assert again.exceptAll(mixed.select("doc_id", "copy")).count() == 0
    few = mixed.where("source = 'big'").groupBy("doc_id").count()
    assert few.count() == pytest.approx(6000 * (1 - 2.718281828 ** (-1 / 3)), rel=0.08)


def test_odd_rows(spark, documents):
    rows = [(1, None, "a"), (2, "", "a"), (None, "x", "b"), (4, "y", "b"), (4, "y", "b")]
    mixed = mix_sources(documents(rows), epochs=30.0)
    assert mixed.columns == ["doc_id", "text", "lang", "source", "n_chars", "copy"]
    assert mixed.select("doc_id").distinct().count() == 4
    assert mix_sources(documents(rows).limit(0)).count() == 0
    only = spark.createDataFrame([("a", 1.0), ("b", None)], "source string, weight double")
    assert {x.source for x in mix_sources(documents(rows), only, epochs=30.0).collect()} == {"a"}
    clash = documents(rows).withColumnRenamed("lang", "copy")
    assert mix_sources(clash, epochs=30.0).columns == ["doc_id", "text", "source", "n_chars", "copy"]
