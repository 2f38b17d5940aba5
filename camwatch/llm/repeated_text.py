"""Remove passages that occur more than once, found by common prefixes of sorted suffixes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from camwatch.llm.common import flat_text, groups, map_arrow, map_stream, row_slices, stored
from camwatch.llm.tiles import tile_members
from camwatch.llm.words import SLICE_BYTES, mix, powers, prefix_sums

_U = np.uint64
# Repeated anchors are handed to the tasks up to this many (64 MB); more are joined by shuffle.
BROADCAST_ANCHORS = 8_000_000
# Names of fragments that a task remembers, to give their bytes once; about 100 MB.
REMEMBERED = 1_000_000
# Fragments are sorted together in blocks of about this many bytes.
BLOCK_BYTES = 1 << 19


def remove_repeated_text(docs: DataFrame, length: int = 200) -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also starts anywhere else.

    ``docs`` has doc_id and text. Returns one row per input row: doc_id, n_bytes, n_removed, n_spans
    (maximal removed runs) and kept (the remaining bytes, as binary since a cut may split a
    character). Strings are judged on the input; overlapping ones count, and none crosses a text.

    - Anchors: each window of ``length`` bytes is assigned to the substring of half that length with
      the smallest hash in it. Equal windows have equal anchors, so only texts around repeated
      anchors can hold repeats. Successive windows with one anchor form a fragment.
    - Fragments that are equal as a whole are repeats throughout, and one of them stands for all.
    - The other fragments of an anchor meet in bounded tiles. Their Burrows-Wheeler transform is
      searched breadth-first: extending intervals of suffixes backwards yields common prefixes by
      increasing length, and the search stops at ``length``. Neighbouring suffixes not told apart
      by then start a repeated string.

    Null texts count as empty. Rows that repeat a doc_id, and rows without one, count as texts of
    their own.
    """
    # Rows are told apart by id and text, so equal rows share their spans and no others do.
    texts = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(0)).alias("row"), F.xxhash64("doc_id", "text").alias("mark"))
    anchors = stored(map_arrow(texts.select("text"), lambda b: _anchors(b, length), "anchor long, n long")
                     .groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor"), "anchors")
    known = None
    if anchors.count() <= BROADCAST_ANCHORS:
        known = np.sort(anchors.toArrow()["anchor"].to_numpy())
    found = map_stream(texts.select("row", "mark", "text"), lambda batches: _fragments(batches, length, known),
                       "anchor long, fragment binary, row long, mark long, start long, size long, body binary")
    if known is None:
        found = found.join(anchors, "anchor", "left_semi")
    found = stored(found, "fragments")

    kinds = stored(found.groupBy("anchor", "fragment").agg(F.count("*").alias("n")), "fragment-kinds")
    nodes = kinds.select(F.col("fragment").alias("node"), F.array("anchor").alias("keys"))
    members = stored(tile_members(nodes), "fragment-tiles")
    wanted = members.select("node").distinct()
    bodies = (found.where("body is not null").select(F.col("fragment").alias("node"), "body")
              .join(wanted, "node", "left_semi").dropDuplicates(["node"]))
    tiles = members.join(bodies, "node").repartition("key", "a", "b").sortWithinPartitions("key", "a", "b")
    partial = map_stream(tiles, lambda batches: _repeats(batches, length), "fragment binary, first long, last long")
    whole = kinds.where("n > 1").select("fragment", F.lit(0).cast("long").alias("first"), F.lit(-1).cast("long").alias("last"))
    spans = (found.select("fragment", "row", "mark", "start", "size")
             .join(whole.unionByName(partial), "fragment")
             .select("row", "mark", F.struct((F.col("start") + F.col("first")).alias("a"),
                                     (F.col("start") + F.when(F.col("last") < 0, F.col("size")).otherwise(F.col("last")))
                                     .alias("b")).alias("span"))
             .groupBy("row", "mark").agg(F.collect_set("span").alias("spans")))
    return map_arrow(texts.join(spans, ["row", "mark"], "left").select("doc_id", "text", "spans"), _cut,
                     "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _runs(column: pa.Array, length: int):
    """(row, its bytes, anchors, first and last window) for each run of windows with one anchor."""
    part = length // 2
    span = length - part + 1  # places of an anchor in a window
    body, bounds = flat_text(column)
    for first, end in row_slices(bounds, SLICE_BYTES):
        text, cuts = body[bounds[first]:bounds[end]], bounds[first:end + 1] - bounds[first]
        if len(text) < length:
            continue
        sums = prefix_sums(text)
        hashes = mix((sums[part:] - sums[:-part]) * powers(len(text) + 1)[1][:len(sums) - part])
        # The place breaks ties towards the left; equal windows break them alike.
        bits = _U(max(SLICE_BYTES, len(hashes)).bit_length())
        ranked = (hashes >> bits << bits) | np.arange(len(hashes), dtype=_U)
        blocks = np.full(-(-len(ranked) // span) * span, 2**64 - 1, _U)
        blocks[:len(ranked)] = ranked
        blocks = blocks.reshape(-1, span)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        windows = len(text) - length + 1
        least = np.minimum(behind[:windows], ahead[span - 1:span - 1 + windows]) & ((_U(1) << bits) - _U(1))
        change = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1, [windows]))
        for i in np.flatnonzero(np.diff(cuts) >= length).tolist():
            low, high = cuts[i], cuts[i + 1] - length + 1
            a, b = np.searchsorted(change, low, side="right"), np.searchsorted(change, high)
            starts = np.concatenate(([low], change[a:b]))
            yield (first + i, text[low:cuts[i + 1]], hashes[least[starts].astype(np.int64)].view(np.int64),
                   starts - low, np.concatenate((starts[1:], [high])) - 1 - low)


def _anchors(batch: pa.RecordBatch, length: int) -> dict | None:
    found = [anchors for _, _, anchors, _, _ in _runs(batch["text"], length)]
    if not found:
        return None
    anchors, n = np.unique(np.concatenate(found), return_counts=True)
    return {"anchor": anchors, "n": n}


def _fragments(batches, length: int, known: np.ndarray | None):
    """Fragments of each batch; a task gives the bytes of equal ones once, as long as it remembers them."""
    seen: set[bytes] = set()
    for batch in batches:
        if len(seen) > REMEMBERED:
            seen.clear()
        if found := _batch_fragments(batch, length, known, seen):
            yield found


def _batch_fragments(batch: pa.RecordBatch, length: int, known: np.ndarray | None, seen: set[bytes]) -> dict | None:
    out = {"anchor": [], "fragment": [], "row": [], "mark": [], "start": [], "size": [], "body": []}
    rows, marks = batch["row"].to_pylist(), batch["mark"].to_pylist()
    for i, text, anchors, starts, ends in _runs(batch["text"], length):
        if known is not None:
            hit = known[np.minimum(np.searchsorted(known, anchors), len(known) - 1)] == anchors if len(known) else []
            anchors, starts, ends = anchors[hit], starts[hit], ends[hit]
        text = text.tobytes()
        for anchor, start, end in zip(anchors.tolist(), starts.tolist(), ends.tolist()):
            body = text[start:end + length]
            out["anchor"].append(anchor)
            name = xxhash.xxh3_128_digest(body)
            out["fragment"].append(name)
            out["row"].append(rows[i])
            out["mark"].append(marks[i])
            out["start"].append(start)
            out["size"].append(len(body))
            out["body"].append(None if name in seen else body)
            seen.add(name)
    return out if out["row"] else None


def _repeats(batches, length: int):
    """Ranges of bytes, in their fragments, that repeated strings cover."""
    held: dict[bytes, bytes] = {}
    size = 0

    def search():
        names, bodies = list(held), list(held.values())
        starts = repeated_starts(bodies, length)
        bounds = np.cumsum([0] + [len(b) for b in bodies])
        own = np.searchsorted(bounds, starts, side="right") - 1
        first = np.flatnonzero(np.concatenate(([True], (starts[1:] != starts[:-1] + 1) | (own[1:] != own[:-1]))))
        last = np.concatenate((first[1:], [len(starts)])) - 1
        return {"fragment": [names[i] for i in own[first]], "first": starts[first] - bounds[own[first]],
                "last": starts[last] - bounds[own[first]] + length} if len(starts) else None

    for tile in groups(batches, ["key", "a", "b"]):
        for name, body in zip(tile["node"].to_pylist(), tile["body"].to_pylist()):
            size += 0 if name in held else len(body)
            held[name] = body
        if size >= BLOCK_BYTES:
            if out := search():
                yield out
            held, size = {}, 0
    if held and (out := search()):
        yield out


def repeated_starts(bodies: list[bytes], length: int) -> np.ndarray:
    """Places, in all bodies end to end, where a string of ``length`` bytes starts that starts elsewhere too."""
    sizes = np.array([len(b) for b in bodies])
    total = int(sizes.sum()) + len(bodies)
    ends = np.cumsum(sizes + 1) - 1
    text = np.zeros(total, np.int64)  # 0 ends a body, bytes count from 1
    inside = np.ones(total, bool)
    inside[ends] = False
    text[inside] = np.frombuffer(b"".join(bodies), np.uint8).astype(np.int64) + 1
    suffixes = _sorted_suffixes(text, ends)
    before = text[suffixes - 1]
    steps = np.empty(total, np.int64)  # from each suffix to the one a byte longer
    order = np.argsort(before, kind="stable")
    steps[order] = np.arange(total)
    if len(bodies):  # a body's end is no continuation of another body
        steps[before == 0] = -1
    heads = text[suffixes]

    told_apart = np.zeros(total + 1, bool)
    told_apart[:len(bodies) + 1] = True
    told_apart[total] = True
    edges = np.flatnonzero(heads[1:] != heads[:-1]) + 1
    told_apart[edges] = True
    cuts = np.concatenate((np.arange(len(bodies)), edges[edges >= len(bodies)], [total]))
    low, high = cuts[:-1], cuts[1:]
    origin = np.empty(total, np.int64)
    for _ in range(1, length):
        if not len(low):
            break
        counts = high - low
        number = np.repeat(np.arange(len(low)), counts)
        inner = np.arange(len(number)) - np.repeat(np.cumsum(counts) - counts, counts) + low[number]
        there = steps[inner]
        origin[there[there >= 0]] = number[there >= 0]
        there = np.sort(there[there >= 0])
        if not len(there):
            break
        source = origin[there]
        new = np.flatnonzero((there[1:] != there[:-1] + 1) | (source[1:] != source[:-1])
                             | (heads[there[1:]] != heads[there[:-1]])) + 1
        low = there[np.concatenate(([0], new))]
        high = there[np.concatenate((new - 1, [len(there) - 1]))] + 1
        fresh = ~told_apart[high]
        low, high = low[fresh], high[fresh]
        told_apart[high] = True
    alike = np.flatnonzero(~told_apart)
    starts = np.unique(np.concatenate((suffixes[alike - 1], suffixes[alike])))
    return starts - np.searchsorted(ends, starts)


def _sorted_suffixes(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Suffix array by prefix doubling; ends of bodies differ from each other and sort first."""
    rank = text + len(ends)
    rank[ends] = np.arange(len(ends))
    width, n = 1, len(text)
    while True:
        after = np.zeros(n, np.int64)
        after[:n - width] = rank[width:] + 1
        key = (rank << 32) | after
        order = np.argsort(key)
        fresh = np.concatenate(([0], np.cumsum(key[order][1:] != key[order][:-1])))
        rank = np.empty(n, np.int64)
        rank[order] = fresh
        if fresh[-1] == n - 1:
            return order
        width *= 2


def _cut(batch: pa.RecordBatch) -> dict:
    out = {"doc_id": batch["doc_id"], "n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
    for text, spans in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["spans"].to_pylist()):
        text, kept, at, runs = text or b"", [], 0, 0
        for a, b in sorted((s["a"], s["b"]) for s in spans or ()):
            if a > at or not runs:
                kept.append(text[at:a])
                runs += 1
            at = max(at, b)
        kept = b"".join([*kept, text[at:]])
        out["n_bytes"].append(len(text))
        out["n_removed"].append(len(text) - len(kept))
        out["n_spans"].append(runs)
        out["kept"].append(kept)
    return out
