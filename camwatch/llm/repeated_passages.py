"""Remove passages of many words that occur more than once, found by windows of doubling length."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from camwatch.llm.common import flat_text, map_arrow, row_slices, stored
from camwatch.llm.words import SLICE_BYTES, SPACE, mix, powers, prefix_sums

_U = np.uint64


def remove_repeated_passages(docs: DataFrame, words: int = 35, shortest: int = 8) -> DataFrame:
    """Drop every word covered by a window of ``words`` words that also starts anywhere else.

    ``docs`` has doc_id and text; words are runs of characters other than ASCII white space, taken
    as they are. Returns one row per input row: doc_id, n_words, n_removed and text (the words left,
    joined by one space). Windows are judged on the input, overlapping ones count, and none crosses
    a text.

    - Levels: window lengths double from about ``shortest`` up to ``words``. Each window is stood for
      by the window of the level below with the smallest hash inside it. Equal windows have equal
      stand-ins, so only windows whose stand-in repeats are looked at on the next level.
    - Last level: successive windows with one stand-in form a fragment. Fragments that are equal as a
      whole repeat throughout. One fragment of each kind then gives its windows, one by one, to be
      compared with those of other kinds.

    Windows are told apart by two 64-bit hashes. Null texts count as empty. Rows that repeat a doc_id,
    and rows without one, count as texts of their own. Other columns are ignored.
    """
    lengths = [-(-words // 2), words]
    while lengths[0] >= 2 * shortest:
        lengths.insert(0, -(-lengths[0] // 2))
    # Rows are told apart by id and text, so equal rows share their fragments and no others do.
    texts = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(0)).alias("row"), F.xxhash64("doc_id", "text").alias("mark"))
    repeated = None
    for level in range(len(lengths) - 1):
        found = map_arrow(texts.select("text"), lambda b, level=level: _stand_ins(b, lengths, level),
                          "below long, window long, n long")
        if repeated is not None:
            found = found.join(repeated.withColumnRenamed("window", "below"), "below", "left_semi")
        repeated = stored(found.groupBy("window").agg(F.sum("n").alias("n")).where("n > 1").select("window"), "repeated-windows")

    fragments = map_arrow(texts.select("row", "mark", "text"), lambda b: _fragments(b, lengths),
                          "window long, body long, row long, mark long, start int, n int")
    fragments = stored(fragments.join(repeated, "window", "left_semi"), "passage-fragments")
    kinds = stored(fragments.groupBy("window", "body").agg(
        F.count("*").alias("copies"), F.min(F.struct("row", "mark", "start", "n")).alias("one")), "passage-kinds")

    # Both joins below need the texts dealt by row and mark; with equal columns Spark deals them once.
    wanted = kinds.groupBy("one.row", "one.mark").agg(
        F.collect_list(F.struct("window", "body", "one.start", "one.n")).alias("wanted"))
    inner = map_arrow(texts.join(wanted, ["row", "mark"]), lambda b: _inner_windows(b, words),
                      "window long, inner long, body long, at int")
    shared = inner.groupBy("window", "inner").agg(F.count("*").alias("n")).where("n > 1")
    partly = (inner.join(shared, ["window", "inner"], "left_semi")
              .groupBy("window", "body").agg(F.collect_set("at").alias("at")))
    hits = (kinds.join(partly, ["window", "body"], "left").where("copies > 1 or at is not null")
            .select("window", "body", F.when(F.col("copies") == 1, F.col("at")).alias("at")))
    covered = (fragments.join(hits, ["window", "body"]).groupBy("row", "mark")
               .agg(F.collect_set(F.struct("start", "n", "at")).alias("covered")))
    return map_arrow(texts.join(covered, ["row", "mark"], "left"), lambda b: _cut(b, words),
                     "doc_id long, n_words long, n_removed long, text string")


def _word_sums(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of rows: the first row's number, prefix sums of word hashes, and the rows' bounds in words."""
    body, bounds = flat_text(column)
    for first, end in row_slices(bounds, SLICE_BYTES):
        text, cuts = body[bounds[first]:bounds[end]], bounds[first:end + 1] - bounds[first]
        # A row's end ends its last word, so texts are set apart by one blank each.
        apart = np.full(len(text) + len(cuts), 32, np.uint8)
        apart[np.arange(len(text)) + np.repeat(np.arange(1, len(cuts)), np.diff(cuts))] = text
        edges = np.flatnonzero(np.diff(SPACE[apart].astype(np.int8)))
        starts, ends = edges[::2] + 1, edges[1::2] + 1
        sums = prefix_sums(apart)
        hashes = mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])
        totals = np.zeros(len(hashes) + 1, _U)
        np.cumsum(hashes * powers(len(hashes) + 1)[0][:-1], out=totals[1:])
        yield first, totals, np.searchsorted(starts, cuts + np.arange(len(cuts)))


def _hashes(sums: np.ndarray, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """Hashes of the windows of ``length`` words at ``starts``."""
    return mix((sums[starts + length] - sums[starts]) * powers(len(sums))[1][starts] + np.asarray(length, _U))


def _places(sums: np.ndarray, short: int, long: int) -> np.ndarray:
    """For each window of ``long`` words, where the ``short`` window with the smallest hash in it starts."""
    places = np.arange(len(sums) - short)
    hashes = _hashes(sums, places, short)
    size, span = 1, long - short + 1
    while size < span:
        step = min(size, span - size)
        left, right = hashes[:-step], hashes[step:]
        # Ties go to the left, so equal windows choose alike.
        places = np.where(right < left, places[step:], places[:-step])
        hashes = np.minimum(left, right)
        size += step
    return places


def _whole_windows(cuts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all windows of ``length`` words that lie within one row, and their rows."""
    number = np.maximum(np.diff(cuts) - length + 1, 0)
    rows = np.repeat(np.arange(len(number)), number)
    before = np.cumsum(number) - number
    return np.arange(len(rows)) - before[rows] + cuts[rows], rows


def _stand_ins(batch: pa.RecordBatch, lengths: list[int], level: int) -> dict | None:
    """Distinct stand-ins of ``level`` with those of the level below and how often they occur."""
    found = []
    for _, sums, cuts in _word_sums(batch["text"]):
        places, _ = _whole_windows(cuts, lengths[-1])
        if not len(places):
            continue
        for upper in range(len(lengths) - 1, level, -1):
            places = np.unique(_places(sums, lengths[upper - 1], lengths[upper])[places])
        below = _places(sums, lengths[level - 1], lengths[level])[places] if level else places
        found.append(np.stack([_hashes(sums, below, lengths[max(level - 1, 0)]), _hashes(sums, places, lengths[level])]))
    if not found:
        return None
    (below, window), n = np.unique(np.concatenate(found, axis=1), axis=1, return_counts=True)
    return {"below": below.view(np.int64), "window": window.view(np.int64), "n": n}


def _fragments(batch: pa.RecordBatch, lengths: list[int]) -> dict | None:
    """Runs of successive windows with one stand-in: its hash, that of all their words, and their place."""
    names = ["window", "body", "row", "mark", "start", "n"]
    found = []
    marks = np.stack([batch["row"].to_numpy(), batch["mark"].to_numpy()])
    for first, sums, cuts in _word_sums(batch["text"]):
        starts, rows = _whole_windows(cuts, lengths[-1])
        if not len(starts):
            continue
        places = _places(sums, *lengths[-2:])[starts]
        change = np.flatnonzero(np.concatenate(([True], (places[1:] != places[:-1]) | (rows[1:] != rows[:-1]))))
        n = np.diff(np.append(change, len(starts)))
        start, row = starts[change], rows[change]
        found.append([_hashes(sums, places[change], lengths[-2]).view(np.int64),
                      _hashes(sums, start, n + lengths[-1] - 1).view(np.int64), *marks[:, first + row], start - cuts[row], n])
    return dict(zip(names, map(np.concatenate, zip(*found)))) if found else None


def _inner_windows(batch: pa.RecordBatch, words: int) -> dict | None:
    """Every window of the fragments wanted of each row, numbered within its fragment."""
    out: dict[str, list] = {"window": [], "inner": [], "body": [], "at": []}
    lists = batch["wanted"]
    ends, fields = lists.offsets.to_numpy(), lists.values
    window, body, start, n = (fields.field(i).to_numpy() for i in range(4))
    for first, sums, cuts in _word_sums(batch["text"]):
        own = slice(ends[first], ends[first + len(cuts) - 1])
        rows = np.repeat(np.arange(len(cuts) - 1), np.diff(ends[first:first + len(cuts)]))
        each = np.repeat(np.arange(len(rows)), n[own])
        at = np.arange(len(each)) - (np.cumsum(n[own]) - n[own])[each]
        out["inner"].append(_hashes(sums, (cuts[rows] + start[own])[each] + at, words).view(np.int64))
        out["window"].append(window[own][each])
        out["body"].append(body[own][each])
        out["at"].append(at)
    return {k: np.concatenate(v) for k, v in out.items()} if out["at"] else None


def _cut(batch: pa.RecordBatch, words: int) -> dict:
    """The rows' texts without covered words."""
    n_words, n_removed, texts = [], [], []
    for text, covered in zip(batch["text"], batch["covered"]):
        # Bytes are split at ASCII white space alone.
        parts = (text.as_py() or "").encode().split()
        keep = np.ones(len(parts), bool)
        for place in covered.as_py() or []:
            if place["at"] is None:
                keep[place["start"]:place["start"] + place["n"] + words - 1] = False
            else:
                for at in place["at"]:
                    keep[place["start"] + at:place["start"] + at + words] = False
        n_words.append(len(parts))
        n_removed.append(len(parts) - int(keep.sum()))
        texts.append(b" ".join(parts if keep.all() else compress(parts, keep)).decode())
    return {"doc_id": batch["doc_id"], "n_words": n_words, "n_removed": n_removed, "text": texts}
