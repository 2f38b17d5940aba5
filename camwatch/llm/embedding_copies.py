"""Near-duplicate embedding vectors by cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from camwatch.llm.common import groups, map_arrow, map_stream, stored
from camwatch.llm.components import connected_components
from camwatch.llm.tiles import tile_members

# Chance that a pair exactly at the threshold shares no table's bucket; closer pairs miss far more rarely.
MISS = 1e-3
# Signs by which vectors are compared before they are fetched whole; whole tables are taken up to this many.
SKETCH_BITS = 512


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Link vectors (vec_id, embedding) whose cosine is at least ``cosine``.

    Returns one row per input row: vec_id, n_links (other rows linked directly), component_id
    (smallest vec_id reachable over links, its own included) and kept (vec_id = component_id).

    Each table hashes a vector to the signs of its products with random directions; vectors that
    agree in all signs of a table meet there. Signs per table follow the logarithm of the number
    of vectors, so that unrelated vectors seldom meet at any size, and the number of tables
    follows from the chance to miss a pair. Vectors first meet as short sketches of signs. Only
    those whose sketch differs from another one's in few enough signs are fetched whole, and the
    exact cosine in double precision settles their pairs. Each pair is counted in the first table
    in which it meets. Equal vectors are one node, weighted by their number.

    A vector that is null, empty or zero, or holds a null or non-finite component, links with
    nothing; vectors of different lengths do not link. Rows without vec_id come back with null
    component_id and kept, and no links.
    """
    bits = max(8, math.ceil(math.log2(max(2, vectors.count())))) + 2
    agree = (1 - math.acos(cosine) / math.pi) ** bits
    tables = 1 if agree >= 1 else math.ceil(math.log(MISS) / math.log1p(-agree))
    rows = stored(map_arrow(vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")),
                            _named, "vec_id long, name binary, vector binary"), "vectors")
    known = rows.where("vec_id is not null and name is not null")
    nodes = known.groupBy("name").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("n"),
                                      F.first("vector").alias("vector"))
    # Nodes meet under small numbers, which take a fraction of their names' room in a shuffle.
    keyed = stored(map_arrow(nodes, lambda b: _keyed(b, bits, tables),
                             "name binary, vec_id long, n long, vector binary, keys array<long>, sketch binary")
                   .withColumn("node", F.monotonically_increasing_id()), "vector-keys")
    sketches = tile_members(keyed).join(keyed.select("node", "sketch"), "node")
    close = stored(map_stream(_by_tile(sketches), lambda batches: _close(batches, bits, cosine),
                              "key long, a int, b int, side int, node long"), "close-vectors")
    whole = close.join(keyed.select("node", "n", "vector", "keys"), "node")
    found = stored(map_stream(_by_tile(whole), lambda batches: _links(batches, cosine),
                              "node long, other long, links long"), "vector-links")

    components = connected_components(found.where("other is not null").selectExpr("node as a", "other as b"))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = keyed.select("node", "name", "vec_id", "n").join(components, "node", "left").join(counts, "node", "left")
    smallest = named.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("least"))
    named = (named.join(smallest, "component", "left")
             .select("name", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("least", "vec_id").alias("component_id")))
    usable = F.when(F.col("vec_id").isNotNull(), F.col("name"))
    return (rows.select("vec_id", usable.alias("name")).join(named, "name", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def _by_tile(members: DataFrame) -> DataFrame:
    return members.repartition("key", "a", "b").sortWithinPartitions("key", "a", "b")


def _named(batch: pa.RecordBatch) -> dict:
    """Unit vectors as bytes, and a name that equal input vectors share; null where a vector cannot link."""
    names, vectors = [], []
    for value in batch["embedding"]:
        row = np.array(value.as_py() or [], dtype=np.float64)  # null components become NaN
        largest = np.abs(row).max() if len(row) and np.isfinite(row).all() else 0.0
        if not largest:
            names.append(None)
            vectors.append(None)
            continue
        names.append(xxhash.xxh3_128_digest((row + 0.0).tobytes()))
        row = row / largest  # keeps squares of huge and tiny components in range
        vectors.append((row / np.sqrt(row @ row)).tobytes())
    return {"vec_id": batch["vec_id"], "name": names, "vector": vectors}


def _keyed(batch: pa.RecordBatch, bits: int, tables: int) -> dict:
    """Each vector's key in every table (the table's number above its signs) and the first tables' signs as its sketch."""
    keys, sketches, directions = [], [], {}
    weights = np.int64(1) << np.arange(bits, dtype=np.int64)
    number = np.arange(tables, dtype=np.int64) << np.int64(bits)
    for value in batch["vector"].to_pylist():
        row = np.frombuffer(value, np.float64)
        if len(row) not in directions:
            random = np.random.Generator(np.random.PCG64(len(row)))
            directions[len(row)] = random.standard_normal((len(row), tables * bits))
        signs = (row @ directions[len(row)] >= 0).reshape(tables, bits)
        keys.append((signs * weights).sum(axis=1) + number)
        sketches.append(np.packbits(signs[:SKETCH_BITS // bits]).tobytes())
    return {name: batch[name] for name in ("name", "vec_id", "n", "vector")} | {"keys": keys, "sketch": sketches}


def most_different_signs(signs: int, cosine: float) -> float:
    """Signs in which vectors at the threshold differ at most, but for a chance below 1e-6."""
    share = math.acos(cosine) / math.pi
    return 1 + signs * share + 6 * math.sqrt(signs * share * (1 - share))


def _close(batches, bits: int, cosine: float):
    """Members of a tile that may be near another one which they have not met in an earlier table of the sketch."""
    for tile in groups(batches, ["key", "a", "b"]):
        packed = np.array([np.frombuffer(x, np.uint8) for x in tile["sketch"].to_pylist()])
        tables = packed.shape[1] * 8 // bits
        signs = np.unpackbits(packed, axis=1, count=tables * bits)
        split = signs.astype(np.float32) * 2 - 1
        differ = (tables * bits - split @ split.T) / 2
        near = differ <= most_different_signs(tables * bits, cosine)
        if tile["a"][0].as_py() != tile["b"][0].as_py():
            side = tile["side"].to_numpy()
            near &= side[:, None] != side
        np.fill_diagonal(near, False)
        for table in range(min(tables, tile["key"][0].as_py() >> bits)):
            own = split[:, table * bits:(table + 1) * bits]
            near &= own @ own.T < bits
        if near.any():
            kept = tile.filter(pa.array(near.any(axis=1)))
            yield {name: kept[name] for name in ("key", "a", "b", "side", "node")}


def _links(batches, cosine: float):
    for tile in groups(batches, ["key", "a", "b"]):
        key, within = tile["key"][0].as_py(), tile["a"][0].as_py() == tile["b"][0].as_py()
        vectors = [np.frombuffer(v, np.float64) for v in tile["vector"].to_pylist()]
        length = np.array([len(v) for v in vectors])
        side = tile["side"].to_numpy()
        nodes, n = tile["node"].to_pylist(), tile["n"].to_numpy()
        keys = np.array(tile["keys"].to_pylist(), np.int64)
        links, joins = np.zeros(len(nodes), np.int64), []
        for size in np.unique(length):
            own = np.flatnonzero(length == size)
            matrix = np.array([vectors[i] for i in own])
            left, right = np.nonzero(np.triu(matrix @ matrix.T >= cosine, 1))
            left, right = own[left], own[right]
            if not within:
                across = side[left] != side[right]
                left, right = left[across], right[across]
            # A pair counts in the first table that both share, and this tile is of one table.
            for i in range(0, len(left), 4096):
                a, b = left[i:i + 4096], right[i:i + 4096]
                first = (keys[a] == keys[b]).argmax(axis=1)
                here = keys[a, first] == key
                np.add.at(links, a[here], n[b[here]])
                np.add.at(links, b[here], n[a[here]])
                joins += _forest(a[here], b[here])
        if links.any():
            linked = np.flatnonzero(links).tolist()
            yield {"node": [nodes[i] for i in linked] + [nodes[i] for i, _ in joins],
                   "other": [None] * len(linked) + [nodes[j] for _, j in joins],
                   "links": [int(links[i]) for i in linked] + [0] * len(joins)}


def _forest(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of ``a`` and ``b`` that connect the same members as all of them do."""
    root: dict[int, int] = {}

    def find(i: int) -> int:
        while root.setdefault(i, i) != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    kept = []
    for i, j in zip(a.tolist(), b.tolist()):
        x, y = find(i), find(j)
        if x != y:
            root[x] = y
            kept.append((i, j))
    return kept
