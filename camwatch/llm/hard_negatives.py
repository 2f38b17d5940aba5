"""Hard negatives for contrastive training: near vectors of other labels, found in packed R-trees."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from camwatch.llm.common import map_stream, stored
from camwatch.operators.ordering import with_gapless_index

SCALE = 256
# Rows in one R-tree and the components they may have in all, anchors that search it together, rows in a leaf
# and boxes under a node.
TREE_ROWS = 16384
TREE_COMPONENTS = 2 ** 20
ANCHORS = 1024
LEAF_ROWS = 128
FANOUT = 8
LEAST, MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        low: int = 30, high: int = 90) -> DataFrame:
    """For each anchor and each of its positives, the nearest vectors of other labels that are not too near.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` picks anchors by vec_id and label. Components
    are scored as floor(256 * x), so inner products are whole numbers; higher scores come first, ties by
    smaller vec_id. Positives are an anchor's first rows of its own label. Negatives are the first rows of
    other labels whose score lies between ``low`` and ``high`` per cent of the positive's, both included.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    - Rows are sorted by label and their first component and packed into R-trees of a fixed size, in each
      of which they are sorted and tiled further. A label that holds most rows spans many trees.
    - Blocks of anchors meet every tree that may hold rows for them and search it together. The bounding boxes
      give each anchor an interval of scores. Boxes are opened best first, each for the anchors that it concerns:
      not those whose wanted scores lie outside, or whose list ends strictly above it.

    Rows without id, label or vector, or with a null or non-finite component, take no part. Of rows that
    share a vec_id, the one with the smallest label and vector does. Shorter vectors count as ending in
    zeros. Scores must fit into 64 bits. Other columns are ignored.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = (vectors.where("vec_id is not null and label is not null and embedding is not null").where(finite)
            .select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"))
            .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"))
    rows = with_gapless_index(rows, ["label", F.get("vector", F.lit(0)), "vec_id"], "number")
    size = rows.agg(F.max(F.size("vector")).alias("dims"), F.count("*").alias("rows")).first()
    dims = size.dims or 0
    tree_rows = max(1, min(TREE_ROWS, TREE_COMPONENTS // max(dims, 1)))
    trees = -(-size.rows // tree_rows)
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(dims) - F.size("vector"))))
    index = stored(_blocks(rows, tree_rows, F.struct("vec_id", "label", "vector")), "vector-trees").withColumnsRenamed(
        {"block": "tree", "members": "rows", "first": "first_label", "last": "last_label"})

    anchors = with_gapless_index(rows.where(is_anchor).drop("number"), ["label", "vec_id"], "number")
    none = F.array().cast("array<struct<positive_id: long, positive_score: long>>")
    found = _search(anchors.withColumn("positives", none), index, trees, F.expr("first <= last_label and last >= first_label"),
                    dims, positives)
    best = stored(_first(found.drop("positive_id", "positive_score"), ["anchor_id"], positives), "positives").groupBy(
        F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(
            F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))).alias("positives"))
    found = _search(anchors.join(best, "vec_id"), index, trees,
                    F.expr("first < last or first_label < last_label or first <> first_label"), dims, negatives, (low, high))
    return _first(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def _blocks(rows: DataFrame, size: int, member: Column) -> DataFrame:
    """Every ``size`` successive rows as one, with their first and last label."""
    return rows.groupBy(F.floor((F.col("number") - 1) / size).alias("block")).agg(
        F.min("label").alias("first"), F.max("label").alias("last"), F.collect_list(member).alias("members"))


def _first(found: DataFrame, keys: list[str], most: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _search(anchors: DataFrame, index: DataFrame, trees: int, may_hold: Column, dims: int, most: int,
            band: tuple[int, int] | None = None) -> DataFrame:
    """The first ``most`` rows of every tree: of each anchor's label or, with ``band``, of others for each positive."""
    blocks = _blocks(anchors, ANCHORS, F.struct("vec_id", "label", "vector", "positives"))
    visits = blocks.withColumn("tree", F.explode(F.expr(f"sequence(0L, {max(trees - 1, 0)}L)")))
    # A partition a tree, so that few but large rows still spread over all tasks.
    visits, index = (side.repartition(max(trees, 1), "tree") for side in (visits, index))
    met = visits.join(index.hint("merge"), "tree").where(may_hold).select("members", "rows")
    return map_stream(met, lambda batches: _visit(batches, dims, most, band),
                      "anchor_id long, positive_id long, positive_score long, found_id long, score long")


def _visit(batches: Iterator[pa.RecordBatch], dims: int, most: int, band: tuple[int, int] | None) -> Iterator[dict]:
    for batch in batches:
        for members, rows in zip(batch["members"], batch["rows"]):
            anchors, tree = members.values, Tree(*_columns(rows.values, dims))
            names, own, vectors = _columns(anchors, dims)
            if band is None:
                lists = Lists(np.ones(len(names), np.int64), np.full(len(names), LEAST), np.full(len(names), MOST), most)
                tree.search(vectors, lists, lambda ids, labels, a: (labels == own[a]) & (ids != names[a]))
                positive = score = np.zeros(len(names), np.int64)
            else:
                positives = anchors.field("positives")
                positive, score = (positives.flatten().field(c).to_numpy() for c in ("positive_id", "positive_score"))
                lists = Lists(positives.value_lengths().to_numpy(), -_share(-score, band[0]), _share(score, band[1]), most)
                tree.search(vectors, lists, lambda ids, labels, a: labels != own[a])
            which, place = np.nonzero(lists.ids != MOST)
            if len(which):
                yield {"anchor_id": names[lists.anchor[which]], "positive_id": positive[which], "positive_score": score[which],
                       "found_id": lists.ids[which, place], "score": lists.scores[which, place]}


def _columns(members: pa.StructArray, dims: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = members.field("vector").flatten().to_numpy(zero_copy_only=False)
    return (members.field("vec_id").to_numpy(), members.field("label").to_numpy(), vectors.reshape(len(members), dims))


def _share(scores: np.ndarray, per_cent: int) -> np.ndarray:
    """``per_cent`` of whole scores, rounded down, without products beyond 64 bits."""
    return scores // 100 * per_cent + scores % 100 * per_cent // 100


class Lists:
    """The best rows found so far: each anchor has one or more lists, each with its own range of wanted scores."""

    def __init__(self, per_anchor: np.ndarray, low: np.ndarray, high: np.ndarray, most: int):
        self.per_anchor, self.low, self.high = per_anchor, low, high
        self.first = np.cumsum(per_anchor) - per_anchor
        self.anchor = np.repeat(np.arange(len(per_anchor)), per_anchor)
        self.scores = np.full((len(low), most), LEAST)
        self.ids = np.full((len(low), most), MOST)
        self.highest = np.maximum.reduceat(high, self.first)
        self._set_lowest()

    def _set_lowest(self) -> None:
        """The lowest score that each anchor still has use for."""
        self.lowest = np.minimum.reduceat(np.maximum(self.low, self.scores[:, -1]), self.first)

    def add(self, anchors: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Offer rows to all lists of their anchors."""
        times = self.per_anchor[anchors]
        row = np.repeat(np.arange(len(anchors)), times)
        to = self.first[anchors[row]] + np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
        ids, scores = ids[row], scores[row]
        last = self.scores[to, -1]
        better = (scores > last) | (scores == last) & (ids < self.ids[to, -1])
        keep = better & (scores >= self.low[to]) & (scores <= self.high[to])
        if not keep.any():
            return
        to, ids, scores = to[keep], ids[keep], scores[keep]
        changed, most = np.unique(to), self.ids.shape[1]
        to = np.concatenate([np.repeat(changed, most), to])
        ids, scores = np.concatenate([self.ids[changed].ravel(), ids]), np.concatenate([self.scores[changed].ravel(), scores])
        order = np.lexsort((ids, ~scores, to))  # ~ turns the order round, also that of the least number
        starts = np.searchsorted(to[order], changed)
        best = order[starts[:, None] + np.arange(most)]
        self.ids[changed], self.scores[changed] = ids[best], scores[best]
        self._set_lowest()


class Tree:
    """An R-tree packed by sorting and tiling: rows in leaves of equal size, bounding boxes above them."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray):
        spread = np.argsort(-np.ptp(points, axis=0), kind="stable")[:3] if points.size else []
        order = _tiled(points, np.arange(len(points)), list(spread))
        self.ids, self.labels, self.points = ids[order], labels[order], points[order]
        cuts = np.arange(0, len(points), LEAF_ROWS)
        self.boxes = [(np.minimum.reduceat(self.points, cuts), np.maximum.reduceat(self.points, cuts))]
        while len(self.boxes[-1][0]) > 1:
            low, high = self.boxes[-1]
            cuts = np.arange(0, len(low), FANOUT)
            self.boxes.append((np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts)))

    def search(self, vectors: np.ndarray, lists: Lists, wanted) -> None:
        """Fill the anchors' ``lists`` with the rows that are ``wanted(ids, labels, anchors)``."""
        # No sum in a score exceeds this product of lengths. Floats are exact and fast while it is small enough.
        corner = np.maximum(*(np.abs(box[0].astype(float)) for box in self.boxes[-1]))
        largest = np.linalg.norm(corner) * np.linalg.norm(vectors.astype(float), axis=1).max()
        kind = np.float32 if largest < 2 ** 23 else np.float64 if largest < 2 ** 52 else np.int64
        points, vectors = self.points.astype(kind), vectors.astype(kind).T
        boxes = [(low.astype(kind), high.astype(kind)) for low, high in self.boxes]
        up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
        everyone = np.arange(vectors.shape[1])
        queue = [(0, len(boxes) - 1, 0, everyone, np.full(len(everyone), MOST))]
        while queue:
            _, level, node, anchors, bound = heappop(queue)
            anchors = anchors[bound >= lists.lowest[anchors]]
            if not len(anchors):
                continue
            if level:
                below = slice(node * FANOUT, (node + 1) * FANOUT)
                low, high = (side[below] for side in boxes[level - 1])
                most = (high @ up[:, anchors] + low @ down[:, anchors]).astype(np.int64)
                least = (low @ up[:, anchors] + high @ down[:, anchors]).astype(np.int64)
                concerned = (most >= lists.lowest[anchors]) & (least <= lists.highest[anchors])
                for child, those in enumerate(concerned):
                    if those.any():
                        bounds = most[child, those]
                        heappush(queue, (-int(bounds.max()), level - 1, below.start + child, anchors[those], bounds))
                continue
            rows = slice(node * LEAF_ROWS, (node + 1) * LEAF_ROWS)
            scores = points[rows] @ vectors[:, anchors]
            if kind is not np.int64:
                scores = scores.astype(np.int64)
            keep = (scores >= lists.lowest[anchors]) & (scores <= lists.highest[anchors])
            row, column = np.nonzero(keep)
            ids, found = self.ids[rows][row], anchors[column]
            use = wanted(ids, self.labels[rows][row], found)
            lists.add(found[use], ids[use], scores[row, column][use])


def _tiled(points: np.ndarray, rows: np.ndarray, axes: list[int]) -> np.ndarray:
    """``rows`` sorted by the first axis and cut into slabs, each of them tiled by the other axes."""
    if len(rows) <= LEAF_ROWS or not axes:
        return rows
    rows = rows[np.argsort(points[rows, axes[0]], kind="stable")]
    leaves = -(-len(rows) // LEAF_ROWS)
    slabs = int(np.ceil(leaves ** (1 / len(axes))))
    size = LEAF_ROWS * -(-leaves // slabs)
    return np.concatenate([_tiled(points, rows[i:i + size], axes[1:]) for i in range(0, len(rows), size)])
