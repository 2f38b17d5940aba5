"""The quality model tells made-up junk from plain text on held-out rows."""

import random

import numpy as np
import pyarrow as pa

from camwatch.llm.quality import fit, text_features, train
from tests.llm.odd import ODD_TEXTS


def made_up(seed, n):
    r = random.Random(seed)
    texts, good = [], []
    for i in range(n):
        words = ["".join(r.choice("etaoinshrdlu") for _ in range(r.randrange(2, 9))) for _ in range(r.randrange(20, 200))]
        junk = i % 4
        if junk == 1:
            words = [w + r.choice(["$$$", "%%%"]) for w in words]
        elif junk == 2:
            words = [words[0]] * len(words)
        texts.append(" ".join(words) + ".")
        good.append(int(junk not in (1, 2)))
    return texts, np.array(good)


def test_held_out_accuracy(spark, documents):
    texts, good = made_up(1, 600)
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good)] + [(9999, 1), (None, 0), (3, None)],
                                   "doc_id long, quality int")
    model = train(documents(list(enumerate(texts))), labels)
    texts, good = made_up(2, 400)
    assert ((model.score(pa.array(texts)) >= 0.3) == good).mean() > 0.97


def test_pairs_explain_what_single_features_cannot():
    r = np.random.default_rng(0)
    x = r.random((4000, 13))
    good = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = fit(x[:3000], good[:3000])
    assert (0, 1) in model.double
    assert ((model.logits(model.bins(x[3000:])) > 0) == good[3000:]).mean() > 0.9


def test_odd_texts_and_no_labels(spark, documents):
    features = text_features(pa.array(ODD_TEXTS))
    assert features.shape == (len(ODD_TEXTS), 13) and np.isfinite(features).all()
    none = spark.createDataFrame([], "doc_id long, quality int")
    model = train(documents(list(enumerate(ODD_TEXTS))), none)
    assert (model.score(pa.array(ODD_TEXTS)) == 0.5).all()
