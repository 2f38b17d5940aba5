"""Removal of repeated passages against a count of all windows."""

import random
from collections import Counter

from camwatch.llm.repeated_text import remove_repeated_text, repeated_starts
from tests.llm.odd import ODD_TEXTS


def expected(texts, length):
    bodies = [(t or "").encode() for t in texts]
    seen = Counter(b[i:i + length] for b in bodies for i in range(len(b) - length + 1))
    out = []
    for b in bodies:
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = b"\x01" * length
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((len(b), sum(gone), spans, bytes(x for x, g in zip(b, gone) if not g)))
    return out


def texts():
    r = random.Random(4)
    words = ["".join(r.choice("abcdeé") for _ in range(r.randrange(1, 7))) for _ in range(500)]
    say = lambda n: " ".join(r.choice(words) for _ in range(n))
    shared = [say(n) for n in (30, 60, 90)]
    out = [*[t if t is None else t[:3000] for t in ODD_TEXTS], "The " * 200, "ab" * 500]
    for i in range(60):
        parts = [say(r.randrange(40)), r.choice(shared), say(r.randrange(40)), r.choice([*shared, ""])]
        out.append(" ".join(parts))
    return out + out[-6:]


def test_matches_window_counts(documents, monkeypatch):
    rows = list(enumerate(texts()))
    wanted = {i: w for (i, _), w in zip(rows, expected([t for _, t in rows], 200))}
    for tile_rows in (512, 7):
        monkeypatch.setattr("camwatch.llm.tiles.tile_members.__defaults__", (tile_rows,))
        found = remove_repeated_text(documents(rows)).collect()
        assert {x.doc_id: (x.n_bytes, x.n_removed, x.n_spans, bytes(x.kept)) for x in found} == wanted


def test_many_anchors_are_joined_instead_of_broadcast(documents, monkeypatch):
    rows = list(enumerate(texts()))
    usual = sorted(map(tuple, remove_repeated_text(documents(rows)).collect()))
    monkeypatch.setattr("camwatch.llm.repeated_text.BROADCAST_ANCHORS", 0)
    assert sorted(map(tuple, remove_repeated_text(documents(rows)).collect())) == usual
    assert remove_repeated_text(documents(rows).limit(0)).count() == 0


def test_suffix_search_finds_exactly_the_repeats():
    bodies = [b"xxabcdefgh", b"abcdefzz", b"", b"q", b"aaaaaaaa"]
    joined, found = b"".join(bodies), set(repeated_starts(bodies, 4).tolist())
    starts = [(sum(map(len, bodies[:k])) + i, b[i:i + 4]) for k, b in enumerate(bodies) for i in range(len(b) - 3)]
    seen = Counter(s for _, s in starts)
    assert joined and found == {p for p, s in starts if seen[s] > 1}
