"""Benchmark items planted in made-up documents are found, and nothing else is."""

import random
from collections import Counter

from camwatch.llm.decontamination import find_benchmark_items, without_benchmark_items
from tests.llm.odd import ODD_TEXTS


def test_planted_items_are_found(spark, documents):
    r = random.Random(8)
    say = lambda n: [f"w{r.randrange(3000)}" for _ in range(n)]
    items = [(i, " ".join(say(r.randrange(9, 70)))) for i in range(40)] + [(90, "is too short w1"), (91, None), (None, "a " * 20)]
    rows, wanted = [], set()
    for doc_id in range(200):
        words = say(r.randrange(0, 300))
        if doc_id % 3 == 0:
            item, text = items[r.randrange(40)]
            at = r.randrange(len(words) + 1)
            words[at:at] = [w.upper() for w in text.split()]
            wanted.add((doc_id, item))
        rows.append((doc_id, ("\n" if doc_id % 2 else "  ").join(words)))
    long = items[:40]
    long.sort(key=lambda x: -len(x[1]))
    edited = long[0][1].split()
    edited[20] = "changed"  # one word in about 60
    rows += [(500, " ".join(edited)), (501, " ".join(edited[:len(edited) // 2])), (None, long[0][1])]
    rows += list(enumerate(ODD_TEXTS, 600))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_benchmark_items(documents(rows), benchmark).collect()
    assert {(x.doc_id, x.item_id) for x in found} == wanted | {(500, long[0][0])}
    assert len(found) == len(wanted) + 1
    clean = {x.doc_id for x in without_benchmark_items(documents(rows), benchmark).collect()}
    assert clean == {d for d, _ in rows} - {d for d, _ in wanted} - {500}


def test_edited_copies_of_long_items_are_found(spark, documents):
    r = random.Random(3)
    say = lambda n: [f"w{r.randrange(3000)}" for _ in range(n)]
    items = [(i, say(r.randrange(50, 70))) for i in range(20)]
    rows, wanted = [], set()
    for doc_id in range(200):
        item, words = items[doc_id % 20]
        copy = list(words)
        copy[r.randrange(len(copy))] = "changed"
        rows.append((doc_id, " ".join(say(r.randrange(60)) + copy + say(r.randrange(60)))))
        wanted.add((doc_id, item))
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in items], "item_id long, text string")
    assert {(x.doc_id, x.item_id) for x in find_benchmark_items(documents(rows), benchmark).collect()} == wanted


def test_equals_a_search_of_all_windows(spark, documents):
    """Every window of an item's length is compared with it; copies have words changed, missing or added."""
    r = random.Random(11)
    say = lambda n: [f"w{r.randrange(400)}" for _ in range(n)]
    items = {i: say(r.randrange(9, 50)) for i in range(15)} | {20: say(5), 21: say(7), 22: say(8), 23: say(4)}
    docs = {}
    for doc_id in range(150):
        copy = list(r.choice(list(items.values())))
        for _ in range(r.choice([0, 0, 1, 2])):
            at = r.randrange(len(copy))
            copy[at:at + r.choice([0, 1, 1])] = r.choice([[], ["new"], ["new"]])
        docs[doc_id] = say(r.randrange(30)) + copy + say(r.randrange(30))

    def shingles(words):
        return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))

    holders = Counter(s for words in items.values() if len(words) >= 9 for s in shingles(words))
    weigh = lambda bag: sum(n / max(1, holders[s]) for s, n in bag.items())
    best = {}
    for doc_id, text in docs.items():
        for item, words in items.items():
            for start in range(-len(words), len(text)):
                part = text[max(start, 0):start + len(words)]
                if 5 <= len(words) < 9:
                    score = float(part == words)
                else:
                    a, b = shingles(words), shingles(part)
                    score = weigh(a & b) / max(weigh(a | b), 1e-9)
                best[doc_id, item] = max(best.get((doc_id, item), 0), score)
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    found = find_benchmark_items(documents([(d, " ".join(w)) for d, w in docs.items()]), benchmark).collect()
    wanted = {pair: score for pair, score in best.items() if score >= 0.8}
    assert {(x.doc_id, x.item_id) for x in found} == set(wanted)
    assert all(0.8 <= x.similarity + 1e-9 <= wanted[x.doc_id, x.item_id] + 2e-9 for x in found)
    assert {item for _, item in wanted} >= {20, 21, 22} and min(wanted.values()) < 1


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = documents([(1, "a b c d e f g h i j k")])
    assert find_benchmark_items(docs, none).count() == 0
    assert without_benchmark_items(docs, none).count() == 1
    assert find_benchmark_items(docs.limit(0), none).count() == 0
