"""Find documents that hold benchmark items, in DataFrame functions alone."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from camwatch.llm.common import stored

SHINGLE = 5
RADIUS = 3
# Windows are at least this wide; items of fewer than 2 * NARROWEST - 1 words are matched as they stand.
NARROWEST = 5
# At similarity 0.8 an item of 49 words may have one word changed amid it, which leaves a run of 24 as it was. Such a
# run contains a whole window of this width wherever the windows start; longer items keep longer runs.
WIDEST = 12
# The item windows' fingerprints are broadcast up to this many rows, and joined by shuffle beyond.
BROADCAST_WINDOWS = 1_000_000

_LANES = 0x0101010101010101
_WHITE = " \t\n\x0b\x0c\r"


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(doc_id, item_id, similarity, start_word) for every benchmark item that a document holds.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. A document holds an item if some
    window of the item's length has a weighted similarity of at least ``similarity`` to it: shared
    weight over all weight of both multisets of five-word shingles, each weighing more the fewer
    items have it. The best window found is returned. Case and white space make no difference.

    - Documents are cut into successive windows, so narrow that a copy of an item contains a whole
      unedited one, also if words were changed. Items are cut at every word. All windows get 64-bit SimHashes.
    - Fingerprints within Hamming distance 3 agree in at least one of four 16-bit blocks, so an
      equi-join on blocks finds all of them.
    - A match fixes where the item would lie in the document; that item-sized window is compared
      exactly.

    Items of five to eight words have too few shingles for one to differ: they match where their words
    stand as they are. Items of fewer words have no shingle and match nothing, nor do null texts and
    rows without an id. Repeated documents and items are reported once per pair of ids. No match gives
    an empty result.
    """
    known = stored(benchmark.where("item_id is not null").select("item_id", _words("text").alias("words"))
                   .where(F.size("words") >= SHINGLE).distinct(), "benchmark-items")
    items = known.where(F.size("words") >= 2 * NARROWEST - 1)
    shortest = items.agg(F.min(F.size("words"))).first()[0] or 0
    # Short items can only be edited near an end: a fifth of the shingles may go, and the rest must hold a window.
    intact = shortest - max(0, shortest - SHINGLE + 1) // 5
    width = min(WIDEST, max(NARROWEST, (intact + 1) // 2))
    item_windows = stored(_windows(items, "item_id", _hashes("words"), width, 1)
                          .select("item_id", F.col("start").alias("place"), F.col("print").alias("item_print")),
                          "benchmark-windows")
    blocks = item_windows.select("*", F.explode(_blocks("item_print")).alias("block"))
    if item_windows.count() <= BROADCAST_WINDOWS:
        blocks = F.broadcast(blocks)
    windows = _windows(docs.where("doc_id is not null"), "doc_id", _hashes(_words("text")), width, width)
    near = stored(windows.select("*", F.explode(_blocks("print")).alias("block")).join(blocks, "block")
                  .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
                  .select("doc_id", "item_id", (F.col("start") - F.col("place")).alias("start")).distinct(),
                  "benchmark-candidates")
    short = known.where(F.size("words") < 2 * NARROWEST - 1)
    return _verified(near, docs, items, similarity).unionByName(_as_they_stand(docs, short))


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with their columns unchanged."""
    held = stored(find_benchmark_items(docs, benchmark, similarity).select("doc_id").distinct(), "contaminated")
    return docs.join(held, "doc_id", "left_anti").select(docs.columns)


def _words(text: str) -> Column:
    """Lower-cased words; a blank or null text has none."""
    trimmed = F.btrim(F.lower(text), F.lit(_WHITE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))


def _hashes(words: Column | str) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once per row, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _exploded(rows: DataFrame, kept: list[str], structs: Column) -> DataFrame:
    """``kept`` columns and the fields of each struct in an array."""
    # A plain explode would first filter by the array's size, and so work the array out twice.
    return rows.select(*kept, F.explode_outer(structs).alias("each")).where("each is not null").select(*kept, "each.*")


def _windows(rows: DataFrame, id_column: str, hashes: Column, width: int, step: int) -> DataFrame:
    """(id, start, print): SimHash of each ``width`` successive hashes, starting every ``step`` words.

    A SimHash bit is set if most words' hashes have it. Eight sums count all 64 bits: sum k has a
    byte for each of bits k, k + 8, ..., k + 56, and no window has so many words that a byte overflows.
    """
    lanes = F.lit(_LANES)
    zero = F.struct(*[F.lit(0).cast("long").alias(f"s{k}") for k in range(8)])

    def add(sums: Column, word: Column) -> Column:
        return F.struct(*[(sums[f"s{k}"] + F.shiftrightunsigned(word, k).bitwiseAND(lanes)).alias(f"s{k}")
                          for k in range(8)])

    def majority(sums: Column) -> Column:
        out = None
        for k in range(8):
            # Adding 63 - width // 2 to a byte sets its second highest bit if its count is over half the width.
            over = (sums[f"s{k}"] + F.lit(_LANES * (63 - width // 2))).bitwiseAND(F.lit(_LANES << 6))
            bit = F.shiftleft(F.shiftrightunsigned(over, 6), k)
            out = bit if out is None else out.bitwiseOR(bit)
        return out

    def prints(of: Column) -> Column:
        places = F.when(F.size(of) >= width, F.sequence(F.lit(0), F.size(of) - width, F.lit(step)))
        return F.transform(places, lambda place: F.struct(
            place.alias("start"), F.aggregate(F.slice(of, place + 1, width), zero, add, majority).alias("print")))

    return _exploded(rows, [id_column], _once(hashes, prints))


def _blocks(fingerprint: str) -> Column:
    """The four 16-bit blocks, each with its number above it."""
    return F.array(*[F.shiftrightunsigned(fingerprint, 16 * b).bitwiseAND(F.lit(0xFFFF)) + F.lit(b << 16)
                     for b in range(4)])


def _as_they_stand(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Items whose words a document holds one after the other, found by an equi-join on these words."""
    lengths = [row[0] for row in items.select(F.size("words")).distinct().collect()]  # at most four

    def runs_of(n: int) -> DataFrame:
        return _exploded(docs.where("doc_id is not null"), ["doc_id"], _once(_words("text"), lambda words: F.transform(
            F.when(F.size(words) >= n, F.sequence(F.lit(0), F.size(words) - n)),
            lambda at: F.struct(F.array_join(F.slice(words, at + 1, n), " ").alias("run"), at.alias("start")))))

    none = docs.select("doc_id", F.lit("").alias("run"), F.lit(0).alias("start")).limit(0)
    runs = reduce(DataFrame.unionByName, map(runs_of, lengths), none)
    return (runs.join(items.select("item_id", F.array_join("words", " ").alias("run")), "run")
            .groupBy("doc_id", "item_id").agg(F.lit(1.0).alias("similarity"), F.min("start").alias("start_word")))


def _shingles(words: str) -> Column:
    return F.transform(F.sequence(F.lit(1), F.size(words) - SHINGLE + 1),
                       lambda i: F.xxhash64(F.slice(words, i, SHINGLE)))


def _verified(near: DataFrame, docs: DataFrame, items: DataFrame, similarity: float) -> DataFrame:
    item_counts = items.select("item_id", F.explode(_shingles("words")).alias("shingle")).groupBy(
        "item_id", "shingle").agg(F.count("*").alias("item_n"))
    rarity = item_counts.groupBy("shingle").agg((1 / F.count("*")).alias("weight"))
    item_counts = stored(item_counts.join(rarity, "shingle"), "benchmark-shingles")
    weights = item_counts.select("shingle", "weight").distinct()
    lengths = items.groupBy("item_id").agg(F.max(F.size("words")).alias("length"))
    item_weight = item_counts.groupBy("item_id").agg(F.sum(F.col("weight") * F.col("item_n")).alias("item_weight"))

    begin = F.greatest(F.col("start"), F.lit(0))
    # A document's candidates come in one row, so its text is split once for all of them.
    candidates = near.join(lengths, "item_id").select("doc_id", F.struct(
        "item_id", "start", begin.alias("begin"), (F.col("start") + F.col("length") - begin).alias("size")).alias("c"))
    candidates = candidates.groupBy("doc_id").agg(F.collect_list("c").alias("candidates"))
    placed = _exploded(docs.select("doc_id", "text").join(candidates, "doc_id"), ["doc_id"], _once(
        _words("text"), lambda words: F.transform("candidates", lambda c: F.struct(
            c["item_id"].alias("item_id"), c["start"].alias("start"),
            F.slice(words, c["begin"] + 1, c["size"]).alias("part"))))).where(F.size("part") >= SHINGLE)
    at = ["doc_id", "item_id", "start"]
    parts = (placed.distinct().select(*at, F.explode(_shingles("part")).alias("shingle"))
             .groupBy(*at, "shingle").agg(F.count("*").alias("n")))
    scored = (parts.join(weights, "shingle", "left")
              .join(item_counts.select("item_id", "shingle", "item_n"), ["item_id", "shingle"], "left")
              .withColumn("weight", F.coalesce("weight", F.lit(1.0)))
              .groupBy(*at).agg(F.sum(F.col("weight") * F.least("n", F.coalesce("item_n", F.lit(0)))).alias("shared"),
                                F.sum(F.col("weight") * F.col("n")).alias("part_weight"))
              .join(item_weight, "item_id")
              .withColumn("similarity", F.col("shared") / (F.col("part_weight") + F.col("item_weight") - F.col("shared"))))
    return (scored.where(F.col("similarity") >= similarity - 1e-9).groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"))).alias("best"))
            .select("doc_id", "item_id", "best.similarity", (-F.col("best.back")).alias("start_word")))
