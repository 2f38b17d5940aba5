"""Merkle manifest of a data set: for every row, a proof that it belongs to one root digest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from camwatch.operators.ordering import with_gapless_index

FANOUT = 8
# A part of the tree holds FANOUT ** PART_LEVELS successive leaves.
PART_LEVELS = 3
# Successive leaves that learn together how large their tree is.
STRETCH = 10_000
_PROOF = "array<struct<before: string, after: string>>"


def row_digest(*values: Column | str) -> Column:
    """SHA-256 of a row's values, each as its byte count, a colon and its text, or ``-`` for null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root to which ``leaf`` leads through its proof; the row is unchanged if that is the known root."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings in a proof, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def dataset_manifest(rows: DataFrame) -> DataFrame:
    """Subroot, root and proof for every row of ``rows`` (id, tree, leaf, and others, which are kept).

    Leaves of one ``tree`` (null is a tree of its own) form a subtree in the order of their ids. The
    subtrees' roots, ordered by tree with null first, form the tree above them. In both, every 8
    successive nodes become the digest of their joined digests (the last run may be shorter, even a
    single node) until one node is left. A lone leaf is its own subroot.

    Returns id, tree, leaf, subroot, root, proof and ``kept``, a struct of all other columns. A proof
    lists, level by level, the joined digests before and after the node; ``folded_root`` applies it.

    Rows without an id come first in their tree. Rows that repeat an id are ordered by leaf; where
    that is equal too, the place of any proves all of them. An empty table gives no rows.

    - A tree is cut into parts of 512 successive leaves, so one that holds most rows spans many tasks.
    - Each part hashes its own lower levels, and the parts' roots meet in a butterfly exchange. So a
      part learns its whole upper proof on the way up, and nothing is passed down again.
    """
    others = [F.col(f"`{c}`") for c in rows.columns if c not in ("id", "tree", "leaf")]
    # Text that sorts as the trees do, null first, and can be joined on.
    name = F.coalesce(F.concat(F.lit("="), F.col("tree").cast("string")), F.lit(""))
    leaves = _placed(rows.select(
        name.alias("name"), F.struct("id", "leaf").alias("order"), F.col("leaf").alias("digest"),
        F.struct("id", "tree", "leaf", F.struct(*others or [F.lit(None).alias("none")]).alias("kept")).alias("row")))
    subtrees = _exchanged(leaves)
    tops = _placed(subtrees.where("part = 0").select(
        F.lit("").alias("name"), F.col("name").alias("order"), F.col("node").alias("digest"), F.lit(None).alias("row")))
    tops = _climbed(tops).drop("node").join(_exchanged(tops).withColumnRenamed("proof", "upper"), ["name", "part"]).select(
        F.col("order").alias("name"), F.col("node").alias("root"), F.concat("proof", "upper").alias("top"))
    above = subtrees.join(tops, "name").select(
        "name", "part", F.col("node").alias("subroot"), "root", F.concat("proof", "top").alias("upper"))
    return _climbed(leaves).join(above, ["name", "part"]).select(
        "row.id", "row.tree", "row.leaf", "subroot", "root", F.concat("proof", "upper").alias("proof"), "row.kept")


def _placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` (name, order, digest, row) with their tree's size, their part of it and place in the part."""
    stretch = F.floor(F.col("number") / STRETCH).alias("stretch")
    ordered = with_gapless_index(leaves, ["name", "order"], "number").select("*", stretch)
    # A tree's bounds reach its leaves stretch by stretch, so no task joins a whole tree.
    tree = Window.partitionBy("name")
    trees = ordered.groupBy("name", "stretch").agg(F.min("number").alias("first"), F.count("*").alias("leaves")).select(
        "name", "stretch", F.min("first").over(tree).alias("first"), F.sum("leaves").over(tree).alias("leaves"))
    at, size = F.col("number") - F.col("first"), FANOUT ** PART_LEVELS
    return ordered.join(trees, ["name", "stretch"]).select(
        "name", "leaves", F.floor(at / size).alias("part"), (at % size).alias("at"), "order", "digest", "row")


def _climbed(leaves: DataFrame) -> DataFrame:
    """``leaves`` with the root of their part (node) and the proof that leads to it."""
    leaves = leaves.repartition("name", "part").withColumn("node", F.col("digest")).withColumn("proof", F.array().cast(_PROOF))
    for level in range(PART_LEVELS):
        step = FANOUT ** level
        run = (Window.partitionBy("name", "part", F.floor(F.col("at") / (step * FANOUT))).orderBy("at")
               .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        # A node of this level is known to all leaves under it; the first of them speaks for it.
        nodes = F.collect_list(F.when(F.col("at") % step == 0, F.col("node"))).over(run)
        leaves = _joined(leaves.withColumn("nodes", nodes), F.floor(F.col("at") / step), F.col("leaves") > step)
    return leaves


def _joined(df: DataFrame, number: Column, unfinished: Column) -> DataFrame:
    """Replace each ``node`` by the parent of its run, ``nodes``, and lengthen ``proof`` by the others in it."""
    place = (number % FANOUT).cast("int")
    others = F.struct(F.array_join(F.slice("nodes", F.lit(1), place), "").alias("before"),
                      F.array_join(F.slice("nodes", place + 2, F.lit(FANOUT)), "").alias("after"))
    return (df.withColumn("proof", F.when(unfinished, F.concat("proof", F.array(others))).otherwise(F.col("proof")))
            .withColumn("node", F.when(unfinished, F.sha2(F.array_join("nodes", ""), 256)).otherwise(F.col("nodes")[0]))
            .drop("nodes"))


def _exchanged(leaves: DataFrame) -> DataFrame:
    """(name, part, node, proof): the root of each part's whole tree, and the proof from the part to it.

    In each round, 8 neighbouring groups of parts swap their nodes: a part sends its group's node to
    the parts at the same place in the other groups. All of them hash the parent, which is the next
    round's node of the joined group. Where the last group is short, its messages also go to places
    that no part fills, and these pass them on, so no part ever sends or gets more than 8.
    """
    size = FANOUT ** PART_LEVELS
    parts = (_climbed(leaves.select("name", "leaves", "part", "at", "digest")).where("at = 0")
             .select("name", F.ceil(F.col("leaves") / size).alias("parts"), "part", "node", F.array().cast(_PROOF).alias("proof")))
    most = leaves.agg(F.max("part")).first()[0] or 0
    spans = [1]
    while spans[-1] <= most:
        spans.append(spans[-1] * FANOUT)
    # Places end with the last of the groups that meet in the tree's last round.
    last = F.lit(1)
    for span in spans[1:]:
        last = F.when(F.col("parts") > span, span).otherwise(last)
    places = F.ceil(F.col("parts") / last) * last
    for span in spans[:-1]:
        own = F.floor(F.col("part") / span) % FANOUT
        to = F.when(F.col("parts") > span, F.filter(
            F.transform(F.sequence(F.lit(0), F.lit(FANOUT - 1)), lambda i: F.col("part") + (i - own) * span),
            lambda place: place < places)).otherwise(F.array("part"))
        parts = (parts.select("name", "parts", F.explode(to).alias("to"), F.struct(own.alias("place"), "node").alias("sent"),
                              "part", "proof")
                 .groupBy("name", "parts", F.col("to").alias("part"))
                 .agg(F.array_sort(F.collect_list("sent"))["node"].alias("nodes"),
                      F.first(F.when(F.col("to") == F.col("part"), F.col("proof")), ignorenulls=True).alias("proof")))
        parts = _joined(parts, F.floor(F.col("part") / span), F.col("parts") > span)
    return parts.where("part < parts").select("name", "part", "node", "proof")
