"""Near-copies of texts: the Jaccard join of their word-shingle sets."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from camwatch.llm.common import groups, map_arrow, map_stream, stored
from camwatch.llm.components import connected_components
from camwatch.llm.tiles import TILE_ROWS, key_members, pivot_tiles, remaining_tiles
from camwatch.llm.words import _PLACE, mix, shingle_sets

_U = np.uint64
ROWS_PER_BAND = 4
MISS = 1e-7
BITS_PER_ELEMENT = 4
# Shingles that the sets of a tile hold together, about; 32 MB.
TILE_SHINGLES = 1 << 22


def near_copy_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` per cent of their union.

    ``docs`` has doc_id and text; other columns are ignored. Returns one row per input row:
    doc_id, n_shingles (size of the set of distinct ``words``-word shingles) and component_id
    (smallest doc_id reachable over links, the row's own included).

    - Equal sets become one node first, so exact copies cost nothing further.
    - Nodes are dealt into size-banded tiles: sets that can link differ in size by a bounded
      ratio, so each set enters the band of its size and, near the upper edge, the next.
      Within a band, tiles are keyed by agreeing minima of hashed shingles; the number of keys
      is chosen so that a pair exactly at the threshold misses all of them with probability
      below 1e-7.
    - In a tile, hashed bitmaps bound each pair's overlap from above by bit counts; pairs that
      could still link are settled by intersecting the sorted sets. Tiles return a spanning
      forest, never all pairs.
    - A group too large for one tile is first compared with a few pivots. Only members that this
      leaves outside the group's largest component are then compared with all others.

    A null or blank text has an empty set and links with nothing. A row without doc_id gets a
    null component_id and takes no part. Repeated rows each get their row back.
    """
    sketch = stored(map_arrow(
        docs.select("doc_id", "text"), lambda b: _sketch(b, words, percent),
        "doc_id long, n_shingles long, node binary, keys array<long>"), "shingle-sketch")
    known = sketch.where("doc_id is not null and node is not null")
    nodes = known.groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    members = stored(key_members(known.dropDuplicates(["node"]).withColumn("weight", F.col("n_shingles")),
                                 TILE_ROWS, TILE_SHINGLES), "tile-keys")

    # Kept for both comparisons, so that the texts are read and dealt out once.
    wanted = members.select("node").distinct().join(nodes, "node").select("doc_id").distinct()
    sets = stored(map_arrow(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").select("text"),
                            lambda b: _sets(b, words), "node binary, items binary"), "shingle-sets")

    def links_in(tiles: DataFrame) -> DataFrame:
        met = tiles.join(sets, "node").repartition("key", "a", "b").sortWithinPartitions("key", "a", "b")
        return map_stream(met, lambda batches: _links(batches, percent), "a binary, b binary")

    components = connected_components(links_in(pivot_tiles(members)))
    remaining = stored(remaining_tiles(members, components), "remaining-tiles")
    if not remaining.isEmpty():
        known_links = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
        components = connected_components(known_links.unionByName(links_in(remaining)))
    linked = nodes.join(components, "node")
    smallest = linked.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = linked.join(smallest, "component").select("node", "component_id")
    named = nodes.join(named, "node", "left").select("node", F.coalesce("component_id", "doc_id").alias("component_id"))
    return (sketch.join(named, "node", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                    .alias("component_id")))


def keep_one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` whose doc_id names their group of near-copies; rows without doc_id stay.

    Columns are those of ``docs``. Rows that repeat a kept doc_id all stay.
    """
    copies = (near_copy_groups(docs, words, percent).where("doc_id <> component_id").select("doc_id").distinct())
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def bands_for(percent: int) -> int:
    """Keys needed for a pair at the threshold to share one with probability 1 - MISS."""
    agree = (percent / 100) ** ROWS_PER_BAND
    return 1 if agree >= 1 else math.ceil(math.log(MISS) / math.log1p(-agree))


def _sketch(batch: pa.RecordBatch, words: int, percent: int) -> dict:
    bands = bands_for(percent)
    random = np.random.Generator(np.random.PCG64(7))
    factors = random.integers(0, 2**64, bands * ROWS_PER_BAND, dtype=_U) | _U(1)
    number = np.arange(bands, dtype=_U)
    step = 4 * math.log(100 / percent) if percent < 100 else 1.0
    sizes, nodes, keys = [], [], []
    for items in shingle_sets(batch["text"], words):
        sizes.append(len(items))
        if not len(items):
            nodes.append(None)
            keys.append(None)
            continue
        nodes.append(xxhash.xxh3_128_digest(items.tobytes()))
        low = np.full(len(factors), 2**64 - 1, _U)
        for i in range(0, len(items), 4096):
            np.minimum(low, (items[i:i + 4096, None] * factors).min(axis=0), out=low)
        agreed = mix((low.reshape(bands, ROWS_PER_BAND) * _PLACE[:ROWS_PER_BAND]).sum(axis=1, dtype=_U) + number)
        size_bands = {int(math.log(n) / step) for n in (len(items), len(items) * 100 // percent)}
        keys.append(np.concatenate([mix(agreed + _U(s)) for s in size_bands]).view(np.int64))
    return {"doc_id": batch["doc_id"], "n_shingles": sizes, "node": nodes, "keys": keys}


def _sets(batch: pa.RecordBatch, words: int) -> dict:
    items = [s.tobytes() for s in shingle_sets(batch["text"], words) if len(s)]
    return {"node": [xxhash.xxh3_128_digest(s) for s in items], "items": items}


def _links(batches, percent: int):
    for tile in groups(batches, ["key", "a", "b"]):
        nodes = tile["node"].to_pylist()
        sets = [np.frombuffer(x, _U) for x in tile["items"].to_pylist()]
        side = tile["side"].to_numpy() if tile["a"][0].as_py() != tile["b"][0].as_py() else None
        pairs = spanning_links(sets, percent, side)
        if pairs:
            yield {"a": [nodes[i] for i, _ in pairs], "b": [nodes[j] for _, j in pairs]}


def spanning_links(sets: list[np.ndarray], percent: int, side: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect the same sets as all links would; with ``side``, links across sides alone."""
    size = np.array([len(s) for s in sets])
    width = max(256, 1 << int(BITS_PER_ELEMENT * size.max() - 1).bit_length())
    maps = np.zeros((len(sets), width // 64), _U)
    for row, items in zip(maps, sets):
        bits = np.zeros(width, bool)
        bits[items & _U(width - 1)] = True
        row[:] = np.packbits(bits).view(_U)
    filled = np.bitwise_count(maps).sum(axis=1, dtype=np.int64)
    links, left = [], np.ones(len(sets), bool)
    for start in range(len(sets)):
        if not left[start]:
            continue
        left[start] = False
        reached = [start]
        for i in reached:
            open_ = left if side is None else left & (side != side[i])
            others = np.flatnonzero(open_ & (100 * np.minimum(size, size[i]) >= percent * np.maximum(size, size[i])))
            if not len(others):
                continue
            common = np.bitwise_count(maps[others] & maps[i]).sum(axis=1, dtype=np.int64)
            # A bit that only one of two sets has stands for at least one element the other lacks.
            bound = np.minimum(size[i] - filled[i], size[others] - filled[others]) + common
            others = others[100 * bound >= percent * (size[i] + size[others] - bound)]
            for j in others.tolist():
                place = np.searchsorted(sets[i], sets[j])
                shared = np.count_nonzero(sets[i][np.minimum(place, size[i] - 1)] == sets[j])
                if 100 * shared >= percent * (size[i] + size[j] - shared):
                    links.append((i, j))
                    left[j] = False
                    reached.append(j)
    return links
