"""Bounded comparison tiles: which rows must meet, without ever forming their pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_ROWS = 512
# Nodes of a large group that all of its members are compared with first.
PIVOTS = 4


def tile_members(nodes: DataFrame, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Deal rows (node, keys) into tiles in which any two nodes that share a key meet.

    Returns (key, a, b, side, node), one row per node and tile. A key held by one node gives
    no tile. A key held by more than ``tile_rows`` nodes is cut into parts by hash, and each
    pair of parts (a, b) is a tile of its own, so no task ever holds a whole hot group; where
    a < b only nodes of different ``side`` need comparing.
    """
    keyed = nodes.select("node", F.explode("keys").alias("key"))
    held = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    parts = held.select("key", F.ceil(F.col("n") / tile_rows).cast("int").alias("parts"))
    return (keyed.join(parts, "key")
            .withColumn("mine", F.pmod(F.xxhash64("node", "key"), F.col("parts")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select("key", F.least("mine", "other").alias("a"), F.greatest("mine", "other").alias("b"),
                    (F.col("mine") > F.col("other")).cast("int").alias("side"), "node"))


def key_members(nodes: DataFrame, tile_rows: int, tile_weight: int) -> DataFrame:
    """(key, parts, node) for each key that several of the rows (node, keys, weight) hold.

    ``parts`` says into how many parts a key must be cut for each to have about ``tile_rows``
    nodes and ``tile_weight`` in sum. Of keys held by exactly the same nodes, one is kept.
    """
    keyed = nodes.select("node", "weight", F.explode("keys").alias("key"))
    held = keyed.groupBy("key").agg(
        F.count("*").alias("n"), F.sum("weight").alias("weight"), F.bit_xor(F.xxhash64("node")).alias("x"),
        F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y")).where("n > 1")
    held = held.groupBy("n", "x", "y").agg(F.min("key").alias("key"), F.max("weight").alias("weight"))
    parts = F.ceil(F.greatest(F.col("n") / tile_rows, F.col("weight") / tile_weight)).cast("int")
    return keyed.select("node", "key").join(held.select("key", parts.alias("parts")), "key").select("key", "parts", "node")


def pivot_tiles(members: DataFrame) -> DataFrame:
    """Tiles (key, a, b, side, node) in which each part of a key meets itself and the key's few pivots.

    Their number grows with the members, not with its square. Nodes near a pivot are linked by
    them, whatever their part.
    """
    own = members.select("key", _part("parts").alias("a"), "node")
    chosen = F.array(*[F.min(F.struct(F.xxhash64("node", F.lit(i)).alias("h"), "node")) for i in range(PIVOTS)])
    pivots = (members.where("parts > 1").groupBy("key", "parts").agg(chosen.alias("p"))
              .select("key", "parts", F.explode(F.array_distinct("p.node")).alias("node"))
              .select("key", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("a"), "node"))
    return own.unionByName(pivots).select("key", "a", F.col("a").alias("b"), F.lit(0).alias("side"), "node")


def remaining_tiles(members: DataFrame, components: DataFrame) -> DataFrame:
    """Tiles (key, a, b, side, node) for what ``pivot_tiles`` left open: nodes outside a key's largest component.

    These meet each other and that component's nodes. Nodes of the largest component, joined
    already, need not meet again, and a key whose nodes are all in one gives no tile.
    """
    placed = (members.where("parts > 1").join(components, "node", "left")
              .select("key", "parts", "node", F.coalesce("component", "node").alias("component")))
    largest = (placed.groupBy("key", "component").agg(F.count("*").alias("size"))
               .groupBy("key").agg(F.sum("size").alias("n"), F.max(F.struct("size", "component")).alias("top"))
               .where("top.size < n").select("key", "n", "top.*").withColumnRenamed("component", "main"))
    cut = lambda size: F.ceil(size * F.col("parts") / F.col("n")).cast("int")
    mine, joined = F.col("mine"), F.col("component") == F.col("main")
    return (placed.join(largest, "key")
            .select("key", "node", joined.alias("joined"), cut(F.col("n") - F.col("size")).alias("open"),
                    cut(F.col("size")).alias("closed"))
            .withColumn("mine", F.when(F.col("joined"), F.col("open") + _part("closed")).otherwise(_part("open")))
            .withColumn("other", F.explode(F.sequence(
                F.lit(0), F.when(F.col("joined"), F.col("open")).otherwise(F.col("open") + F.col("closed")) - 1)))
            .select("key", F.least("mine", "other").alias("a"), F.greatest("mine", "other").alias("b"),
                    (mine > F.col("other")).cast("int").alias("side"), "node"))


def _part(parts: str):
    return F.pmod(F.xxhash64("node", "key"), F.col(parts)).cast("int")
