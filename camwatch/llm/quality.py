"""Text quality by a generalised additive model with pairwise interactions."""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from camwatch.llm.common import flat_text
from camwatch.llm.words import SPACE, word_hashes

FEATURES = ["bytes", "words", "word_length", "line_length", "capitals", "digits", "pauses", "symbols", "bars",
            "distinct_words", "commonest_word", "repeated_neighbours", "symbol_ends"]
# The model is fitted on at most this many labelled documents, those with the smallest hashes of doc_id.
MOST_LABELS = 20_000
BINS = 32
ROUNDS = 120
PAIRS = 6
PAIR_ROUNDS = 40
RATE = 0.15
LEAST_ROWS = 15  # in each leaf

_CLASS = np.zeros(256, np.uint8)  # 1 capital, 2 digit, 3 pause, 4 symbol, 5 bar, 6 line end
_CLASS[65:91] = 1
_CLASS[48:58] = 2
_CLASS[[ord(c) for c in ".,;:'\"-?()"]] = 3
_CLASS[[ord(c) for c in "!#$%&*+/<=>@[\\]^_`{}~"]] = 4
_CLASS[ord("|")] = 5
_CLASS[10] = 6


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES per text; null and blank texts have zeros. Whole texts count."""
    body, bounds = flat_text(texts)
    size = np.diff(bounds).astype(float)
    kinds = _CLASS[body]

    def count(mask: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(body) + 1, np.int64)
        np.cumsum(mask, out=sums[1:])
        return (sums[bounds[1:]] - sums[bounds[:-1]]).astype(float)

    capital, digit, pause, symbol, bar, line = (count(kinds == k) for k in range(1, 7))
    before_space = np.zeros(len(body), bool)
    before_space[:-1] = SPACE[body[1:]] & (kinds[:-1] >= 4) & (kinds[:-1] != 6)
    ends = count(before_space)
    words, distinct, commonest, repeated = (np.zeros(len(texts)) for _ in range(4))
    for first, hashes, cuts in word_hashes(texts):
        for i, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist()), start=first):
            if b > a:
                own = hashes[a:b]
                repeated[i] = np.count_nonzero(own[1:] == own[:-1])
                own = np.sort(own)
                edges = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1], [True])))
                words[i], distinct[i], commonest[i] = b - a, len(edges) - 1, np.diff(edges).max()
    some, full = np.maximum(words, 1), np.maximum(size, 1)
    return np.column_stack([
        np.log1p(size), np.log1p(words), size / some, np.log1p(size / (line + 1)), capital / full, digit / full,
        pause / full, symbol / full, bar / full, distinct / some ** 0.8, commonest / some, repeated / some, ends / some])


@dataclass
class QualityModel:
    """Score tables over binned features; a text's logit is the base plus one entry of each table."""

    cuts: list[np.ndarray]
    base: float = 0.0
    single: list[np.ndarray] = field(default_factory=list)
    double: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(c, f, side="right") for c, f in zip(self.cuts, features.T)])

    def logits(self, bins: np.ndarray) -> np.ndarray:
        out = np.full(len(bins), self.base)
        for table, own in zip(self.single, bins.T):
            out += table[own]
        for (a, b), table in self.double.items():
            out += table[bins[:, a], bins[:, b]]
        return out

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-self.logits(self.bins(text_features(texts)))))


def fit(features: np.ndarray, good: np.ndarray) -> QualityModel:
    """Boost one small tree per feature in turn, then trees on the pairs that still explain most.

    Trees on one feature have up to three leaves, on a pair up to four (a cut of each). Their
    leaves are added to lookup tables, so the model stays readable: one curve per feature and
    one grid per pair. Without rows all scores are one half.
    """
    model = QualityModel([np.unique(np.quantile(f, np.linspace(0, 1, BINS + 1)[1:-1])) if len(f) else np.zeros(0)
                          for f in features.T])
    model.single = [np.zeros(len(c) + 1) for c in model.cuts]
    if not len(good):
        return model
    model.base = float(np.log((good.sum() + 1) / (len(good) - good.sum() + 1)))
    bins = model.bins(features)
    logit = np.full(len(good), model.base)

    def steps() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-logit))
        return good - p, p * (1 - p)

    for _ in range(ROUNDS):
        for table, own in zip(model.single, bins.T):
            leaves = _curve(*(np.bincount(own, x, len(table)) for x in (*steps(), np.ones(len(own)))))
            table += leaves
            logit += leaves[own]
    grids = {}
    for a, b in combinations(range(bins.shape[1]), 2):
        shape = len(model.single[a]), len(model.single[b])
        grids[a, b] = bins[:, a] * shape[1] + bins[:, b], shape
    gains = {pair: _grid(*_sums(*grids[pair], *steps()))[1] for pair in grids}
    for pair in sorted(gains, key=gains.get, reverse=True)[:PAIRS]:
        model.double[pair] = np.zeros(grids[pair][1])
    for _ in range(PAIR_ROUNDS):
        for pair, table in model.double.items():
            leaves, _ = _grid(*_sums(*grids[pair], *steps()))
            table += leaves
            logit += leaves.ravel()[grids[pair][0]]
    return model


def _sums(place: np.ndarray, shape: tuple[int, int], slope: np.ndarray, bend: np.ndarray) -> list[np.ndarray]:
    return [np.bincount(place, x, shape[0] * shape[1]).reshape(shape) for x in (slope, bend, np.ones(len(place)))]


def _gain(slope, bend, rows):
    return np.where(rows >= LEAST_ROWS, slope ** 2 / (bend + 1.0), -np.inf)


def _best_cut(slope, bend, rows) -> tuple[int, float]:
    """Where to cut successive bins in two, and what that gains; 0 for nowhere."""
    s, h, n = np.cumsum(slope), np.cumsum(bend), np.cumsum(rows)
    gains = (_gain(s, h, n) + _gain(s[-1] - s, h[-1] - h, n[-1] - n))[:-1] - s[-1] ** 2 / (h[-1] + 1.0)
    best = int(np.argmax(gains)) if len(gains) else 0
    return (best + 1, float(gains[best])) if len(gains) and gains[best] > 0 else (0, 0.0)


def _curve(slope, bend, rows) -> np.ndarray:
    cuts = [0, len(slope)]
    for _ in range(2):
        options = [(gain, a + at) for a, b in zip(cuts[:-1], cuts[1:])
                   for at, gain in [_best_cut(slope[a:b], bend[a:b], rows[a:b])] if at]
        if not options:
            break
        cuts = sorted([*cuts, max(options)[1]])
    out = np.zeros(len(slope))
    for a, b in zip(cuts[:-1], cuts[1:]):
        out[a:b] = RATE * slope[a:b].sum() / (bend[a:b].sum() + 1.0)
    return out


def _grid(slope, bend, rows) -> tuple[np.ndarray, float]:
    """Leaves of the best tree that cuts the first feature and then each side by the second."""
    at, gain = _best_cut(slope.sum(1), bend.sum(1), rows.sum(1))
    out = np.zeros(slope.shape)
    for part in (slice(0, at), slice(at, None)) if at else (slice(None),):
        s, h, n = slope[part].sum(0), bend[part].sum(0), rows[part].sum(0)
        cut, more = _best_cut(s, h, n)
        gain += more
        for side in (slice(0, cut), slice(cut, None)) if cut else (slice(None),):
            out[part, side] = RATE * s[side].sum() / (h[side].sum() + 1.0)
    return out, gain


def train(docs: DataFrame, labels: DataFrame, most_labels: int = MOST_LABELS) -> QualityModel:
    """Fit on documents whose doc_id has a quality label (0 or 1) in ``labels``.

    At most ``most_labels`` labels are used, by hash of doc_id; only their documents' features
    reach the driver. Labels without a document or value are passed over; of a repeated label
    the smallest counts.
    """
    picked = (labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id")
              .agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels))
    features = F.arrow_udf(lambda t: pa.array(text_features(t).tolist(), pa.list_(pa.float64())), "array<double>")
    rows = (docs.select("doc_id", "text").join(F.broadcast(picked.withColumnRenamed("quality", "is_good")), "doc_id")
            .select("doc_id", "is_good", features("text").alias("features")).orderBy("doc_id").limit(2 * most_labels).toPandas())
    matrix = np.array(rows["features"].tolist(), float).reshape(-1, len(FEATURES))
    return fit(matrix, rows["is_good"].to_numpy(float))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Chance from 0 to 1 that a text is good; null and empty texts get a score too."""
    return F.arrow_udf(lambda texts: pa.array(model.score(texts), pa.float64()), "double")(text)
