"""Score texts by prediction by partial matching over bytes, beside a word-frequency base line."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from camwatch.llm.common import flat_text, map_arrow, map_stream, row_slices, stored
from camwatch.llm.words import SLICE_BYTES, word_hashes

ORDER = 5
END = 255  # never a byte of UTF-8: it stands before and after each text
# A context that stands before at least this share of all bytes is looked up in the tasks; each length has at most
# as many. The chances after rarer ones are worked out apart, and joined to the texts.
NODES = 1 << 20
# A word with at least this share of all tokens is looked up in the tasks; there are at most as many such words.
FREQUENT = 1 << 19
WORD, GRAM = 0, 1
KINDS = 257 * 128  # of contexts, by their total and their different followers
_ROOTED = 1_000_000  # rows of rare contexts that a task works out at a time
_HELD = 6_000_000  # items, and counts, that a task gathers before it goes on to add them up or pass them on


def score_texts(docs: DataFrame) -> DataFrame:
    """Score all ``docs`` (doc_id, text, held_out) by models learnt from those that are not held out.

    Returns one row per input row: doc_id, held_out, n_tokens, n_known (tokens that occur in the
    learnt texts), train_tokens, base_score and score, both log10 probabilities of the whole text.

    - score: a trie of byte contexts predicts each byte after the five before it, and the text's
      end. A context that has seen the byte gives its share; otherwise it pays an escape, as likely
      as its number of different followers, and the next shorter context predicts among the bytes
      not yet excluded.
    - base_score: words (runs without white space, A-Z lower-cased) and one end token, each with
      probability (c + 0.5) / (N + 0.5 * (V + 1)) for its count c, all N tokens and V different ones.

    Null texts count as empty: only their end is scored. A null held_out counts as held out. With
    nothing to learn from, bytes are equally likely.
    """
    docs = docs.select("doc_id", "text", F.coalesce("held_out", F.lit(True)).alias("held_out"))
    learnt = docs.where(~F.col("held_out"))
    counts = stored(map_stream(learnt.select("text"), _count, "kind int, item long, n long")
                    .groupBy("kind", "item").agg(F.sum("n").alias("n")), "model-counts")
    words = counts.where(F.col("kind") == WORD).select(F.col("item").alias("word"), "n")
    texts, total = learnt.count(), words.agg(F.count("*").alias("v"), F.sum("n").alias("n")).first()
    n, v = (total.n or 0) + texts, total.v + (texts > 0)
    frequent = words.where(F.col("n") * FREQUENT >= n).orderBy("word").toArrow() if n else None
    known = (frequent["word"].to_numpy(), frequent["n"].to_numpy()) if n else (np.zeros(0, np.int64),) * 2
    grams = counts.where(F.col("kind") == GRAM).select("item", "n")
    trie = build_trie(grams)

    scored = stored(map_arrow(docs, lambda batch: _score(batch, trie, known, texts),
                              "doc_id long, held_out boolean, n_tokens long, n_known long, known_log double, "
                              "score double, rare array<long>, rare_grams array<long>")
                    .withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = (scored.select("row", F.explode("rare").alias("word")).join(words, "word")
            .select("row", F.lit(1).alias("found"), F.log10(F.col("n") + 0.5).alias("found_log"), F.lit(0.0).alias("gram_log")))
    if not trie[ORDER].whole:
        chances = _rare_chances(grams, scored.where("held_out").select(F.explode("rare_grams").alias("item")).distinct(), trie)
        rare = rare.union(scored.select("row", F.explode("rare_grams").alias("item")).join(chances, "item")
                          .select("row", F.lit(0), F.lit(0.0), "log"))
    rare = rare.groupBy("row").agg(*[F.sum(c).alias(c) for c in ("found", "found_log", "gram_log")])
    missing = F.size("rare") - F.coalesce("found", F.lit(0))
    return (scored.join(rare, "row", "left")
            .select("doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
                    F.lit(n).cast("long").alias("train_tokens"),
                    (F.col("known_log") + F.coalesce("found_log", F.lit(0.0)) + missing * F.log10(F.lit(0.5))
                     - F.col("n_tokens") * F.log10(F.lit(n + 0.5 * (v + 1)))).alias("base_score"),
                    (F.col("score") + F.coalesce("gram_log", F.lit(0.0))).alias("score")))


def _padded(body: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts with ORDER end marks before and one after each, and where each text's first byte lies."""
    rows = len(bounds) - 1
    out = np.full(len(body) + (ORDER + 1) * rows, END, np.uint8)
    shift = np.repeat(np.arange(rows) * (ORDER + 1) + ORDER, np.diff(bounds))
    out[np.arange(len(body)) + shift] = body
    return out, bounds[:-1] + np.arange(rows) * (ORDER + 1) + ORDER


def _grams(text: np.ndarray) -> np.ndarray:
    """For each byte from the ORDER-th on, the number made of the ORDER bytes before it and itself."""
    out = np.zeros(len(text) - ORDER, np.int64)
    for k in range(ORDER + 1):
        out = (out << 8) | text[k:len(text) - ORDER + k]
    return out


def _count(batches):
    """Counts of words and of contexts with their next byte, added up in the task."""
    raw: list[list[np.ndarray]] = [[], []]
    counted: list[list[tuple[np.ndarray, np.ndarray]]] = [[], []]

    def take_in(kind: int, items: np.ndarray):
        raw[kind].append(items)
        if sum(map(len, raw[kind])) > _HELD:
            yield from count_raw(kind)

    def count_raw(kind: int):
        if raw[kind]:
            counted[kind].append(np.unique(np.concatenate(raw[kind]), return_counts=True))
            raw[kind].clear()
        if sum(len(items) for items, _ in counted[kind]) > _HELD:
            yield from pass_on(kind)

    def pass_on(kind: int):
        if counted[kind]:
            items, place = np.unique(np.concatenate([c[0] for c in counted[kind]]), return_inverse=True)
            n = np.bincount(place, np.concatenate([c[1] for c in counted[kind]])).astype(np.int64)
            counted[kind].clear()
            yield {"kind": np.full(len(items), kind, np.int32), "item": items, "n": n}

    for batch in batches:
        body, bounds = flat_text(batch["text"])
        for first, end in row_slices(bounds, SLICE_BYTES):
            text, starts = _padded(body[bounds[first]:bounds[end]], bounds[first:end + 1] - bounds[first])
            grams = _grams(text)
            real = np.ones(len(grams), bool)
            for k in range(1, ORDER + 1):  # the marks before a text aren't predicted
                before = starts - k - ORDER
                real[before[before >= 0]] = False
            yield from take_in(GRAM, grams[real])
        for _, hashes, _ in word_hashes(batch["text"]):
            yield from take_in(WORD, hashes.view(np.int64))
    for kind in (WORD, GRAM):
        yield from count_raw(kind)
        yield from pass_on(kind)


@dataclass
class Level:
    """Contexts of one length: what an escape costs in each, and the log10 chance of each byte seen there."""

    contexts: np.ndarray
    escapes: np.ndarray
    grams: np.ndarray  # context * 256 + byte
    chances: np.ndarray
    tally: np.ndarray  # how often a byte was new, and was not, after all contexts of a kind
    whole: bool  # whether all contexts of this length are here


def build_trie(grams: DataFrame) -> list[Level]:
    """Levels for frequent contexts of 0 to ORDER bytes, from counted (item, n): ORDER bytes and the next as one number."""
    total = grams.agg(F.sum("n")).first()[0] or 0
    levels: list[Level] = []
    for length in range(ORDER + 1):
        own = grams.groupBy(F.col("item").bitwiseAND(F.lit(256 ** (length + 1) - 1)).alias("item")).agg(F.sum("n").alias("n"))
        contexts = stored(own.groupBy(F.shiftright("item", 8).alias("context"))
                          .agg(F.sum("n").alias("total"), F.count("*").alias("different"),
                               F.count_if(F.col("n") == 1).alias("once")), "model-contexts")
        tallied = (map_stream(contexts.drop("context"), _tally, "kind int, new double, seen double")
                   .groupBy("kind").agg(F.sum("new").alias("new"), F.sum("seen").alias("seen")).toArrow())
        tally = np.zeros((2, KINDS))
        tally[:, tallied["kind"].to_numpy()] = tallied["new"].to_numpy(), tallied["seen"].to_numpy()
        nodes = contexts.where(F.col("total") * NODES >= total).select("context")
        kept = own.join(nodes, F.shiftright("item", 8) == F.col("context")).select("item", "n").toArrow()
        items, counts = kept["item"].to_numpy(), kept["n"].to_numpy().astype(float)
        order = np.argsort(items)
        levels.append(_level(items[order], counts[order], levels[-1:], length, tally, total <= NODES))
    return levels


def _level(grams: np.ndarray, counts: np.ndarray, lower: list[Level], length: int, tally: np.ndarray, whole: bool) -> Level:
    """Chances of the bytes seen in each context, and of escaping from it to the bytes not seen.

    ``lower`` levels hold the contexts one byte shorter.
    """
    contexts, place = np.unique(grams >> 8, return_inverse=True)
    different, total = np.bincount(place, minlength=len(contexts)), np.bincount(place, counts, len(contexts))
    # What is seen here is seen in the next shorter context too; its chance there is excluded from the escape's share.
    below = np.full(len(grams), 1 / 256)
    for level in lower:
        hit, at = _lookup(level.grams, grams & (256 ** length - 1))
        below[hit] = 10 ** level.chances[at[hit]]
    left = 1 - np.bincount(place, below, len(contexts))
    new = np.where(left > 1e-9, _new_byte_chance(total, different, tally), 0)
    escapes = np.where(new > 0, new / np.maximum(left, 1e-9), 1e-12)
    shares = (counts - 0.5) / (total - 0.5 * different)[place]
    return Level(contexts, np.log10(escapes), grams, np.log10(shares * (1 - new[place])), tally, whole)


def _kind(total: np.ndarray, different: np.ndarray) -> np.ndarray:
    """Number shared by contexts alike in total and in different followers."""
    return (different * 128 + 2 * np.log2(np.maximum(total, 1))).astype(np.int64)


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """How often a byte was new, and was not, after contexts of each kind.

    Each byte counted is taken out in turn: it would have been new if it was seen ``once``.
    """
    tally = np.zeros((2, KINDS))
    for batch in batches:
        total, different, once = (batch[c].to_numpy() for c in ("total", "different", "once"))
        tally[0] += np.bincount(_kind(total - 1, different - 1), once, KINDS)
        tally[1] += np.bincount(_kind(total - 1, different), total - once, KINDS)
    kinds = np.flatnonzero(tally.any(axis=0))
    yield {"kind": kinds.astype(np.int32), "new": tally[0, kinds], "seen": tally[1, kinds]}


def _new_byte_chance(total: np.ndarray, different: np.ndarray, tally: np.ndarray) -> np.ndarray:
    """Chance that a context is next followed by a byte not seen there yet, as after contexts of its kind.

    Where these are few, half a count for each different follower decides.
    """
    new, seen = tally[:, _kind(total, different)]
    return (new + 2 * different / total) / (new + seen + 4)


def _rare_chances(grams: DataFrame, unseen: DataFrame, trie: list[Level]) -> DataFrame:
    """(item, log): log10 chances of all counted ``grams`` and ``unseen`` items whose context the ``trie`` lacks.

    Contexts that end in the same shortest context missing from the trie meet in one task. All their
    counts are there, and they are few, since that context is rare.
    """
    def rooted(batch: pa.RecordBatch) -> dict:
        roots = _roots(batch["item"].to_numpy(), trie)
        own = np.flatnonzero(roots)
        return {"root": roots[own], "item": batch["item"].take(pa.array(own)), "n": batch["n"].take(pa.array(own))}

    def chances(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for items, counts in _whole_roots(batches):
            items, place = np.unique(items, return_inverse=True)
            counts = np.bincount(place, counts, len(items))
            rare = _rare_levels(items[counts > 0], counts[counts > 0], trie)
            yield {"item": items, "log": _distinct_logs(items, rare, trie)}

    rows = map_arrow(grams.union(unseen.select("item", F.lit(0).cast("long"))), rooted, "root long, item long, n long")
    return map_stream(rows.repartition("root").sortWithinPartitions("root"), chances, "item long, log double")


def _roots(grams: np.ndarray, trie: list[Level]) -> np.ndarray:
    """The shortest end of each gram's context that the trie lacks, with its length above it; 0 if it lacks none."""
    roots, open_ = np.zeros(len(grams), np.int64), np.arange(len(grams))
    for length in range(1, ORDER + 1):
        own = (grams[open_] >> 8) & (256 ** length - 1)
        known, _ = _lookup(trie[length].contexts, own)
        roots[open_[~known]] = own[~known] | length << 8 * ORDER
        open_ = open_[known]
    return roots


def _whole_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Items and counts of many roots at a time, none of them cut; the rows are sorted by root."""
    held, rows = [], 0
    for batch in batches:
        held.append(np.stack([batch[c].to_numpy() for c in ("root", "item", "n")]))
        rows += batch.num_rows
        if rows > _ROOTED:
            whole = np.concatenate(held, axis=1)
            cut = int(np.searchsorted(whole[0], whole[0, -1]))
            if cut:
                yield whole[1, :cut], whole[2, :cut]
            held, rows = [whole[:, cut:]], 0
    if held:
        whole = np.concatenate(held, axis=1)
        yield whole[1], whole[2]


def _rare_levels(grams: np.ndarray, counts: np.ndarray, trie: list[Level]) -> list[Level]:
    """Levels of the contexts that the trie lacks, from all counted grams that end in them."""
    levels: list[Level] = []
    for length, frequent in enumerate(trie):
        own, place = np.unique(grams & (256 ** (length + 1) - 1), return_inverse=True)
        rare = ~_lookup(frequent.contexts, own >> 8)[0]
        n = np.bincount(place, counts, len(own))
        levels.append(_level(own[rare], n[rare], [*trie[:length][-1:], *levels[-1:]], length, frequent.tally, False))
    return levels


def _lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether and where ``wanted`` values are in sorted ``keys``."""
    if not len(keys):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return keys[at] == wanted, at


def byte_logs(grams: np.ndarray, trie: list[Level]) -> np.ndarray:
    """log10 chance of each byte after the ORDER bytes before it, both given as one number.

    It is NaN where the trie lacks the context and does not hold all contexts.
    """
    logs = np.zeros(len(grams))
    for i in range(0, len(grams), 1 << 16):
        # Sorted with their places below them, equal grams are looked up once, and neighbours fast.
        own = grams[i:i + (1 << 16)].astype(np.uint64)
        own = np.sort(own << np.uint64(16) | np.arange(len(own), dtype=np.uint64))
        values = (own >> np.uint64(16)).astype(np.int64)
        new = np.concatenate(([True], values[1:] != values[:-1]))
        logs[i + (own & np.uint64(0xFFFF)).astype(np.int64)] = _distinct_logs(values[new], trie)[np.cumsum(new) - 1]
    return logs


def _distinct_logs(grams: np.ndarray, *tries: list[Level]) -> np.ndarray:
    """log10 chances by tries that hold different contexts."""
    logs = np.zeros(len(grams))
    open_ = np.arange(len(grams))
    for length in range(ORDER, -1, -1):
        for level in (trie[length] for trie in tries):
            own = grams[open_] & (256 ** (length + 1) - 1)
            hit, at = _lookup(level.grams, own)
            logs[open_[hit]] += level.chances[at[hit]]
            open_, own = open_[~hit], own[~hit]
            known, at = _lookup(level.contexts, own >> 8)
            logs[open_[known]] += level.escapes[at[known]]
            if length == ORDER and len(tries) == 1 and not level.whole:
                logs[open_[~known]] = np.nan
                open_ = open_[known]
    logs[open_] -= np.log10(256)
    return logs


def _score(batch: pa.RecordBatch, trie: list[Level], known: tuple[np.ndarray, np.ndarray], texts: int) -> dict:
    rows = batch.num_rows
    score, known_log, n_known, n_tokens = np.zeros(rows), np.zeros(rows), np.zeros(rows, np.int64), np.ones(rows, np.int64)
    rare_grams: list[np.ndarray] = []
    body, bounds = flat_text(batch["text"])
    for first, end in row_slices(bounds, SLICE_BYTES):
        text, starts = _padded(body[bounds[first]:bounds[end]], bounds[first:end + 1] - bounds[first])
        grams = _grams(text)
        logs = byte_logs(grams, trie)
        begin, stop = starts - ORDER, starts - ORDER + np.diff(bounds[first:end + 1]) + 1
        apart = np.flatnonzero(np.isnan(logs))
        logs[apart] = 0
        rare_grams += [grams[apart[a:b]] for a, b in zip(np.searchsorted(apart, begin), np.searchsorted(apart, stop))]
        sums = np.zeros(len(logs) + 1)
        np.cumsum(logs, dtype=float, out=sums[1:])
        score[first:end] = sums[stop] - sums[begin]
    words, counts = known
    logs = np.log10(counts + 0.5)
    rare: list[np.ndarray] = []
    for first, hashes, cuts in word_hashes(batch["text"]):
        hashes = hashes.view(np.int64)
        at = np.minimum(np.searchsorted(words, hashes), max(0, len(words) - 1))
        hit = words[at] == hashes if len(words) else np.zeros(len(hashes), bool)
        found, value = np.zeros(len(hashes) + 1, np.int64), np.zeros(len(hashes) + 1)
        np.cumsum(hit, out=found[1:])
        if len(words):
            np.cumsum(np.where(hit, logs[at], 0), out=value[1:])
        own = slice(first, first + len(cuts) - 1)
        n_tokens[own] += np.diff(cuts)
        n_known[own] = np.diff(found[cuts])
        known_log[own] = np.diff(value[cuts])
        rare += [hashes[a:b][~hit[a:b]] for a, b in zip(cuts[:-1], cuts[1:])]
    return {"doc_id": batch["doc_id"], "held_out": batch["held_out"], "n_tokens": n_tokens,
            "n_known": n_known + (texts > 0), "known_log": known_log + np.log10(texts + 0.5), "score": score, "rare": rare,
            "rare_grams": rare_grams}
