"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from camwatch.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by one of its nodes.

    Randomised contraction: in each pass every node merges into the neighbour (or itself)
    with the smallest hash under that pass's seed, and the edges are rewritten between the
    survivors. The expected number of nodes falls by a constant factor per pass, whatever
    the shape of the graph, so chains take no longer than stars. No pass gathers a node's
    neighbours: it needs their minimum alone.
    """
    edges = stored(_distinct(edges), "edges")
    merges: list[DataFrame] = []
    while not edges.isEmpty():
        seed = F.lit(len(merges))
        ends = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
            edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
        nearest = ends.groupBy("node").agg(F.min(F.struct(F.xxhash64("other", seed).alias("h"), "other")).alias("m"))
        own = F.struct(F.xxhash64("node", seed).alias("h"), F.col("node").alias("other"))
        merge = stored(nearest.select("node", F.least(own, F.col("m"))["other"].alias("into")), "merges")
        merges.append(merge)
        edges = (edges.join(merge.select(F.col("node").alias("a"), F.col("into").alias("to_a")), "a")
                 .join(merge.select(F.col("node").alias("b"), F.col("into").alias("to_b")), "b")
                 .select(F.col("to_a").alias("a"), F.col("to_b").alias("b")))
        edges = stored(_distinct(edges), "edges")
    if not merges:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = merges[-1].select("node", F.col("into").alias("component"))
    for merge in reversed(merges[:-1]):
        later = labels.select(F.col("node").alias("into"), "component")
        labels = merge.join(later, "into", "left").select("node", F.coalesce("component", "into").alias("component"))
    return stored(labels, "components")


def _distinct(edges: DataFrame) -> DataFrame:
    return (edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
